"""Evaluate stored scores against delayed labels, which arrive days to months later."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.metrics import OUTCOMES, outcome_aggregates, with_rates
from tillwatch.features.names import LABEL
from tillwatch.functions.statistics import named
from tillwatch.operators.bloom import might_match
from tillwatch.sources.stores import BatchLog
from tillwatch.streaming.job import InitialState, StreamJob, deduplicate_stream
from tillwatch.workspace import materialize

RUN_AND_DATE = ("run_id", "known_date")
# The state for this many scores takes a few hundred MB on disk.
SCORES_PER_PARTITION = 5_000_000


class LabelFeedback(StreamJob):
    """Maintain a report of each run's outcomes, grouped by the date their labels were first reported.

    Keyed state holds each transaction's scores (one per run) and distinct label dates. Scores are loaded in the first
    micro-batch, so later batches read only their own labels and the latest totals per run and date. If a label arrives
    with an earlier date than the one recorded, the transaction is retracted from the old date and added to the new one.
    """

    output_mode = "update"

    def __init__(self, folder: str, scored_df: DataFrame):
        super().__init__(scored_df.sparkSession, folder)
        # Use decimal amounts so that retractions leave no rounding error.
        amount = F.col("tx_amount").cast("decimal(38, 12)").alias("tx_amount")
        score = F.struct("run_id", "score", "score_threshold", LABEL, amount).alias(
            "score"
        )
        self.scored = InitialState(
            f"{folder}/scores",
            scored_df.select(F.col("transaction_id").cast("bigint"), score),
        )
        self.n_scores = self.scored.read().count()
        self.may_be_scored = might_match(self.scored.read().select("transaction_id"))
        self.daily_totals = BatchLog(self.spark, f"{folder}/daily_totals")
        self.reports = BatchLog(self.spark, f"{folder}/reports")

    def state_partitions(self, spark: SparkSession) -> int:
        """Use one state partition per core, or more if the scores require it, up to the shuffle partition count.

        In every micro-batch, each partition sends the driver metrics listing all partitions, so the cost is quadratic.
        """
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            self.n_scores // SCORES_PER_PARTITION + 1,
        )
        return min(n_partitions, super().state_partitions(spark))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return ``scores``, ``known_date`` and its previous value ``was`` where the date is new or has changed."""
        dates = stream.select(
            F.col("transaction_id").cast("bigint"),
            F.to_date("labelled_at").alias("known_date"),
        )
        new_dates = deduplicate_stream(
            dates.dropna().where(self.may_be_scored), *dates.columns
        )
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_ts = F.current_timestamp()
        reports = new_dates.select(
            "transaction_id",
            F.struct("known_date", batch_ts.alias("heard_at")).alias("report"),
        )
        grouped = self.scored.ahead_of(reports).groupBy("transaction_id")
        state_df = grouped.agg(
            F.collect_list("score").alias("scores"),
            F.collect_list("report").alias("reports"),
        )
        previous_reports = F.filter(
            "reports", lambda report: report["heard_at"] != batch_ts
        )
        known_dates_df = state_df.where(F.size("scores") > 0).select(
            "scores",
            F.array_min("reports.known_date").alias("known_date"),
            F.array_min(previous_reports["known_date"]).alias("was"),
        )
        return known_dates_df.where("NOT known_date <=> was")

    def process(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        scores = materialize(batch_df).select(F.inline("scores"), "known_date", "was")
        deltas = scores.selectExpr(
            "*", "stack(2, known_date, true, was, false) AS (date, added)"
        ).dropna(subset="date")
        aggs = outcome_aggregates(F.col("score_threshold"))
        signed_aggs = {
            name: F.when(F.col("added"), total).otherwise(-total)
            for name, total in aggs.items()
        }
        by_date = deltas.groupBy("run_id", F.col("date").alias("known_date"), "added")
        partial_totals = by_date.agg(*named(signed_aggs)).drop("added")
        if previous_batch_ids := self.daily_totals.batches(before=batch_id):
            partial_totals = partial_totals.unionByName(
                self.daily_totals.read(previous_batch_ids[-1:])
            )
        totals = partial_totals.groupBy(*RUN_AND_DATE).agg(
            *(F.sum(name).alias(name) for name in aggs)
        )
        report = self.reports.append(
            batch_id,
            _compute_cumulative_metrics(self.daily_totals.append(batch_id, totals)),
        )
        # Retain the previous version for active readers and for retries of this micro-batch.
        for log in (self.daily_totals, self.reports):
            log.expire(before=batch_id - 1)
        return report

    def report(self) -> DataFrame:
        """Return the latest report."""
        return self.reports.read(self.reports.batches()[-1:])


def _compute_cumulative_metrics(df: DataFrame) -> DataFrame:
    window = Window.partitionBy("run_id").orderBy("known_date")
    cumulative = {
        name: F.sum(name).over(window)
        for name in df.columns
        if name not in RUN_AND_DATE
    }
    metrics = with_rates(
        df.withColumn("n_new", sum(map(F.col, OUTCOMES)))
        .where("n_new > 0")
        .withColumns(cumulative)
    )
    return metrics.select(
        *RUN_AND_DATE,
        "n_new",
        *OUTCOMES,
        "precision",
        "recall",
        "f1",
        F.col("loss").cast("double"),
    )

"""Tables maintained incrementally from a stream of transactions that may arrive out of order.

Duplicates can arrive arbitrarily late, so no watermark is set and Spark's state store retains every ID it has seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.formulas import amount_windows, feature
from tillwatch.features.names import window_column
from tillwatch.functions.clock import DAY
from tillwatch.functions.statistics import nonzero_std
from tillwatch.operators.moments import summarize
from tillwatch.operators.skew import lookup_join
from tillwatch.operators.timeline import Layout, with_timeline_columns
from tillwatch.operators.trailing import CUSTOMER, WANTED, TrailingWindow
from tillwatch.sources import schemas
from tillwatch.sources.stores import KeyedTable, PartitionedLog
from tillwatch.sources.tables import create_local_table
from tillwatch.streaming.job import InitialState, StreamJob, deduplicate_stream
from tillwatch.streaming.retries import earliest_per_micro_batch
from tillwatch.workspace import materialize

TRACKED_SCHEMA = {
    name: schemas.TRANSACTIONS[name]
    for name in ("transaction_id", CUSTOMER, "tx_datetime", "tx_amount")
}
ACTIVITY_SCHEMA = {
    window_column(statistic, hours): dtype
    for hours in (1, 24)
    for statistic, dtype in (
        ("count", "bigint"),
        ("total", "double"),
        ("max", "double"),
    )
}


class TrailingActivity(StreamJob):
    """Maintain trailing 1-hour and 24-hour aggregates per transaction, recomputing rows affected by late data.

    Transactions are also stored by date, so a micro-batch reads only its own dates and the adjacent ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = PartitionedLog(
            spark,
            f"{folder}/days",
            TRACKED_SCHEMA | {"tx_date": "date"},
            F.unix_date("tx_date"),
        )
        self.table = KeyedTable(spark, f"{folder}/trailing_activity", "transaction_id")
        self.table.create(
            create_local_table(spark, [], TRACKED_SCHEMA | ACTIVITY_SCHEMA)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select(*TRACKED_SCHEMA), "transaction_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_df = materialize(batch_df.select("*", feature("tx_date")))
        self.days.append(batch_id, new_df)
        self.days.compact_if_due(before=batch_id)
        # A new row can affect windows ending on its own date or the next, and recomputing them needs the previous date.
        offsets_df = new_df.select(
            CUSTOMER, "tx_date", F.explode(F.lit([-1, 0, 1])).alias("offset")
        )
        dates = offsets_df.groupBy(
            CUSTOMER, F.date_add("tx_date", "offset").alias("tx_date")
        ).agg(F.max(F.col("offset") >= 0).alias("_may_change"))
        stored = lookup_join(
            self.days.read(dates, batch_id), dates, [CUSTOMER, "tx_date"]
        ).dropna(subset="_may_change")
        df = stored.unionByName(
            new_df.withColumn("_new_amount", F.col("tx_amount")),
            allowMissingColumns=True,
        )
        df = with_timeline_columns(materialize(df)).withColumn(
            WANTED, F.coalesce("_may_change", F.lit(True))
        )

        windows = [
            *amount_windows(ACTIVITY_SCHEMA),
            TrailingWindow("_new_amount", DAY, {"count": "_n_new"}),
        ]
        activity_df = Layout.estimate(df, windows).apply(
            df, lambda timeline: timeline.trailing(windows)
        )
        changed_df = activity_df.where("_may_change IS NULL OR _n_new > 0")
        return self.table.upsert(
            changed_df.select(*TRACKED_SCHEMA, *ACTIVITY_SCHEMA), version=batch_id
        )


class RunningBaselines(StreamJob):
    """Maintain per-customer amount statistics as keyed state. IDs already in ``history`` are not counted again.

    History is loaded into state in the first micro-batch. Later batches read only their own rows and upsert only the
    affected customers. Each task partially aggregates its rows before the shuffle, so customer skew is not a problem.
    """

    output_mode = "update"

    def __init__(self, folder: str, history: DataFrame):
        super().__init__(history.sparkSession, folder)
        self.history = InitialState(
            f"{folder}/history",
            history.select(*TRACKED_SCHEMA, F.lit(False).alias("is_new")),
        )
        self.table = KeyedTable(self.spark, f"{folder}/customer_baselines", CUSTOMER)
        self.table.create(
            self._summaries(create_local_table(self.spark, [], TRACKED_SCHEMA))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        combined_df = self.history.ahead_of(
            stream.select(*TRACKED_SCHEMA, F.lit(True).alias("is_new"))
        )
        # The state store keeps the first row it sees for each ID, so prioritize history rows before deduplicating.
        return self._summaries(
            earliest_per_micro_batch(combined_df, ["is_new"]).dropDuplicates(
                ["transaction_id"]
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.table.upsert(materialize(batch_df), version=batch_id)

    def baselines(self) -> DataFrame:
        std = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))
        return self.table.read().select(
            CUSTOMER,
            "n_tx",
            F.col("n").alias("n_amounts"),
            F.try_divide("total", "n").alias("mean_amount"),
            nonzero_std(std).alias("std_amount"),
            "last_tx_datetime",
        )

    @staticmethod
    def _summaries(transactions: DataFrame) -> DataFrame:
        return transactions.groupBy(CUSTOMER).agg(
            *summarize(F.col("tx_amount")),
            F.count("*").alias("n_tx"),
            F.max("tx_datetime").alias("last_tx_datetime"),
        )

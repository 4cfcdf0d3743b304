"""Significance tests for two runs on the same transactions: DeLong's test for AUC and a paired test for loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.metrics import predict_label
from tillwatch.features.names import LABEL
from tillwatch.functions.statistics import TOLERANCE, named
from tillwatch.models.labels import is_fraud
from tillwatch.operators.skew import lookup_join
from tillwatch.workspace import materialize

RUN_PAIR_KEYS = ("run_a", "run_b")
SIDES = ("a", "b")
CLASS_COUNT_COLUMNS = ("n_fraud", "n_legit")
# Differences within this many standard errors are not significant at the 95% confidence level.
CRITICAL_Z_SCORE = 1.96


def compare_run_pairs(scored: DataFrame) -> DataFrame:
    """Compare AUC and loss for each pair of runs that share a transaction, using each run's own ``score_threshold``."""
    paired = materialize(_side_by_side(scored))
    placements = materialize(_compute_placement_values(paired))
    df = paired
    for side in SIDES:
        # Tied scores can skew the join, so lead with an integer join key whose hot values can be salted.
        hash_key = {"step": F.xxhash64(*RUN_PAIR_KEYS, f"score_{side}")}
        lookup = (
            placements.where(F.col("side") == side)
            .withColumnRenamed("score", f"score_{side}")
            .withColumns(hash_key)
        )
        joined = lookup_join(
            df.withColumns(hash_key),
            lookup,
            ["step", *RUN_PAIR_KEYS, f"score_{side}"],
            paired.withColumns(hash_key),
        )
        placement = F.when(is_fraud(), F.col("of_fraud")).otherwise(F.col("of_legit"))
        df = joined.select(*df.columns, placement.alias(side))

    def sampling_variance(in_class: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(in_class, F.col("a") - F.col("b"))), F.count_if(in_class)
        )

    def z_test(
        metric: str, a: Column, b: Column, variance: Column
    ) -> dict[str, Column]:
        is_tied = F.abs(a - b) <= CRITICAL_Z_SCORE * F.sqrt(variance) + TOLERANCE
        return {
            f"{metric}_a": a,
            f"{metric}_b": b,
            f"{metric}_se": F.sqrt(variance),
            f"{metric}_tied": is_tied,
        }

    aucs = (F.avg(F.when(is_fraud(), F.col(side))) for side in SIDES)
    loss_variance = F.count("*") * F.var_samp(F.col("loss_a") - F.col("loss_b"))
    aggregates = _class_count_aggregates() | z_test(
        "auc", *aucs, sampling_variance(is_fraud()) + sampling_variance(~is_fraud())
    )
    return df.groupBy(*RUN_PAIR_KEYS).agg(
        *named(
            aggregates | z_test("loss", F.sum("loss_a"), F.sum("loss_b"), loss_variance)
        )
    )


def _class_count_aggregates() -> dict[str, Column]:
    return dict(
        zip(CLASS_COUNT_COLUMNS, (F.count_if(is_fraud()), F.count_if(~is_fraud())))
    )


def _side_by_side(scored: DataFrame) -> DataFrame:
    """Self-join scores into one row per transaction and run pair. Assumes few runs per transaction."""
    is_misclassified = predict_label(F.col("score_threshold")) != F.col(LABEL)
    loss = F.coalesce(F.when(is_misclassified, F.col("tx_amount")), F.lit(0.0)).alias(
        "loss"
    )
    df = materialize(
        scored.select(
            "transaction_id",
            LABEL,
            "run_id",
            (F.col("score") + 0.0).alias("score"),
            loss,
        )
    )
    a, b = (
        df.toDF("transaction_id", LABEL, f"run_{side}", f"score_{side}", f"loss_{side}")
        for side in SIDES
    )
    return a.join(b, ["transaction_id", LABEL]).where("run_a < run_b")


def _compute_placement_values(paired: DataFrame) -> DataFrame:
    """Compute DeLong placement values per run pair, side and score.

    ``of_fraud`` is the fraction of legitimate rows scoring lower and ``of_legit`` the fraction of frauds scoring
    higher, with ties counting as half. As in the AUC computation, the count below a score is a running sum within its
    range partition plus the totals of all lower partitions.
    """
    group_cols = [*RUN_PAIR_KEYS, "side"]
    unpivoted = paired.unpivot(
        [*RUN_PAIR_KEYS, LABEL],
        [F.col(f"score_{side}").alias(side) for side in SIDES],
        "side",
        "score",
    )
    counts = (
        unpivoted.groupBy(*group_cols, "score")
        .agg(*named(_class_count_aggregates()))
        .repartitionByRange(*group_cols, "score")
    )
    counts = materialize(counts.withColumn("score_range", F.spark_partition_id()))

    group_window = Window.partitionBy(*group_cols)
    totals = {
        f"all_{name}": F.sum(name).over(group_window) for name in CLASS_COUNT_COLUMNS
    }
    offsets = {
        f"lower_{name}": F.sum(name).over(group_window.orderBy("score_range"))
        - F.col(name)
        for name in CLASS_COUNT_COLUMNS
    }
    range_counts = counts.groupBy(*group_cols, "score_range").agg(
        *(F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS)
    )
    with_offsets = counts.join(
        range_counts.withColumns(totals | offsets).drop(*CLASS_COUNT_COLUMNS),
        [*group_cols, "score_range"],
    )

    def fraction_below(name: str) -> Column:
        local_count = (
            F.sum(name).over(
                Window.partitionBy(*group_cols, "score_range").orderBy("score")
            )
            - F.col(name) / 2
        )
        return F.try_divide(F.col(f"lower_{name}") + local_count, f"all_{name}")

    placements = {
        "of_fraud": fraction_below("n_legit"),
        "of_legit": 1 - fraction_below("n_fraud"),
    }
    return with_offsets.select(*group_cols, "score", *named(placements))

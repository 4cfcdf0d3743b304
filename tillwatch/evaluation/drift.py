"""Feature distribution drift between two DataFrames."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.features.catalog import one_row_per_feature
from tillwatch.functions.statistics import TOLERANCE
from tillwatch.operators.quantiles import exact_quantiles

DECILES = [i / 10 for i in range(1, 10)]
# Lower bound on bin fractions, which keeps the logarithm finite for empty bins.
MIN_BIN_FRACTION = 1e-4
# Conventional PSI threshold for significant drift.
PSI_DRIFT_THRESHOLD = 0.25


def compute_psi(
    expected: DataFrame, actual: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (``psi``) of ``actual`` and a ``drifted`` flag for each ``feature``.

    Bin edges are the exact deciles of ``expected``. Nulls get their own bin, as does any value that spans several
    deciles, since a shift to lower values would otherwise go undetected. Both results are null if either input is empty.
    """
    deciles = exact_quantiles(
        one_row_per_feature(expected, features), F.col("value"), DECILES, ["nome"]
    )
    bins = {}
    for name in features:
        edge_counts = Counter(map(float, deciles.get((name,), [0])))
        edges = [edge + TOLERANCE for edge in edge_counts] + [
            edge - TOLERANCE for edge in edge_counts if edge_counts[edge] > 1
        ]
        bins[name] = F.expr(
            " + ".join(f"INT(DOUBLE({name}) > {edge}D)" for edge in edges)
        )

    def assign_bins(df: DataFrame, is_actual: bool) -> DataFrame:
        return one_row_per_feature(df.withColumns(bins), features).withColumn(
            "is_actual", F.lit(is_actual)
        )

    by_bin = (
        assign_bins(expected, False)
        .union(assign_bins(actual, True))
        .groupBy(F.col("nome").alias("feature"), "value")
    )
    counts = by_bin.agg(
        F.count_if(~F.col("is_actual")).alias("before"),
        F.count_if("is_actual").alias("after"),
    )
    feature_window = Window.partitionBy("feature")
    fractions = {
        side: F.try_divide(side, F.sum(side).over(feature_window))
        for side in ("before", "after")
    }
    clipped = {
        side: F.when(frac < MIN_BIN_FRACTION, MIN_BIN_FRACTION).otherwise(frac)
        for side, frac in fractions.items()
    }
    psi = F.expr("sum((after - before) * ln(after / before))").alias("psi")
    psi_by_feature = counts.withColumns(clipped).groupBy("feature").agg(psi)
    return psi_by_feature.withColumn("drifted", F.col("psi") > PSI_DRIFT_THRESHOLD)

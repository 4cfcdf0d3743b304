"""Numerically stable, mergeable summary statistics.

A summary has the columns ``n`` (count), ``total`` (sum), ``squares`` (sum of squared deviations from its mean, or M2),
``low`` (min) and ``high`` (max).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize(value: Column) -> list[Column]:
    """Return the aggregate expressions that summarize the non-null values."""
    return [
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.when(F.min(value) == F.max(value), 0.0)
        .otherwise(F.var_pop(value) * F.count(value))
        .alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def merge_summaries(
    partials: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial summaries into one per key, also computing any ``extra_aggregates``.

    Assumes few partial summaries per key. Constant values have a variance of exactly 0.
    """
    key_window = Window.partitionBy(*keys)
    group_mean = F.try_divide(
        F.sum("total").over(key_window), F.sum("n").over(key_window)
    )
    with_deltas = partials.withColumn("_shift", F.try_divide("total", "n") - group_mean)
    m2 = F.sum(F.col("squares") + F.col("n") * F.col("_shift") * F.col("_shift"))
    return with_deltas.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.when(F.min("low") == F.max("high"), 0.0).otherwise(m2).alias("squares"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *extra_aggregates,
    )

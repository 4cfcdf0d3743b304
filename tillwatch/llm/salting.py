"""Salted aggregations and lookups that handle data skew without knowing the hot keys in advance.

A row's salt is a hash of the whole row. Only the (key, salt) pairs present in the data are generated: a rare key adds
no overhead, and even a key with a third of all rows is reduced to one row per salt before it reaches a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.session import get_shuffle_partitions


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the number of rows that have the same non-null ``keys``."""
    return _with_group_aggregate(df, keys, output_col, F.count("*"), F.sum)


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the minimum of ``value`` over the rows that have the same non-null ``keys``."""
    return _with_group_aggregate(df, keys, output_col, F.min(value), F.min)


def with_group_sum(
    df: DataFrame, keys: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over the rows that have the same non-null ``keys``."""
    return _with_group_aggregate(df, keys, output_col, F.sum(value), F.sum)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` on salted keys to ``lookup_df``, which should have few rows per key. ``df`` is read twice."""
    salted_df = _with_salt(df)
    replicated_lookup_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "salt"], "left").drop("salt")


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "salt",
        F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))),
    )


def _with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    partial_agg: Column,
    final_agg: Callable[[str], Column],
) -> DataFrame:
    salted_df = _with_salt(df)
    partials_df = salted_df.groupBy(*keys, "salt").agg(partial_agg.alias(output_col))
    totals_df = partials_df.withColumn(
        output_col, final_agg(output_col).over(Window.partitionBy(*keys))
    )
    return salted_df.join(totals_df, [*keys, "salt"]).drop("salt")

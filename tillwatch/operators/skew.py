"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.bloom import might_match
from tillwatch.session import get_rows_per_task, get_shuffle_partitions
from tillwatch.sources.tables import create_local_table
from tillwatch.workspace import materialize

# Any key outside the top MAX_HOT_KEYS has under 1/MAX_HOT_KEYS of the rows and is treated as a regular key.
MAX_HOT_KEYS = 20_000
# Expected sample size for a key at the per-task row limit, which estimates its row count to within about 10%.
SAMPLES_PER_TASK = 100
SALT = "_salt"
# Target number of transactions sorted per shuffle join task (about 50 MB).
ROWS_PER_JOIN = 250_000


@dataclass(frozen=True)
class HotKeys:
    """Values of an integer column that exceed the per-task row limit, with their estimated row counts.

    ``all_rows`` is the row count across all keys, or 0 if the input fits in one task. The estimates only affect
    partitioning, never results.
    """

    column: str
    sizes: dict[int | None, int]
    all_rows: int = 0

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> "HotKeys":
        limit = get_rows_per_task(rows.sparkSession)
        fraction = min(1.0, SAMPLES_PER_TASK / limit)
        sample = rows.select(column).sample(fraction, seed=0)
        counts = sample.rollup(column).agg(
            F.grouping(column).alias("is_total"), F.count("*").alias("count")
        )
        top_keys = (
            counts.where(F.col("count") > limit * fraction)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS + 1)
        )
        sizes = {
            (key, is_total): math.ceil(count / fraction)
            for key, is_total, count in top_keys.collect()
        }
        all_rows = sizes.pop((None, 1), 0)
        return cls(column, {key: size for (key, _), size in sizes.items()}, all_rows)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def total_rows(self) -> int:
        return sum(self.sizes.values())

    def contains(self) -> Column:
        """Return a predicate matching rows with a non-null hot key."""
        return F.expr(
            f"{self.column} IN ({', '.join(f'{key}L' for key in self.sizes if key is not None)})"
        )

    def with_fan_out(self, rows: DataFrame) -> DataFrame:
        """Add ``_fan_out``, the number of salt buckets for the row's key."""
        spark = rows.sparkSession
        limit = get_rows_per_task(spark)
        max_fan_out = 4 * get_shuffle_partitions(spark)
        fan_outs = [
            (key, min(max_fan_out, math.ceil(size / limit)))
            for key, size in self.sizes.items()
        ]
        fan_out_df = create_local_table(
            spark, fan_outs, {"_hot_key": "bigint", "_fan_out": "int"}
        )
        joined = rows.join(
            F.broadcast(fan_out_df),
            F.col(self.column).eqNullSafe(F.col("_hot_key")),
            "left",
        )
        return joined.drop("_hot_key").fillna({"_fan_out": 1})


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def bounded_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str, n_rows: int
) -> DataFrame:
    """Join with enough partitions for the estimated ``n_rows`` in ``rows``, unless ``other`` can be broadcast.

    By default, Spark sizes partitions by compressed bytes and caps their number.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(n_rows / ROWS_PER_JOIN)
    if n_tasks > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ) and not fits_broadcast(other):
        # Spark would reshuffle both sides if they had fewer partitions than spark.sql.shuffle.partitions.
        rows, other = (
            df.repartition(max(n_tasks, get_shuffle_partitions(spark)), *on)
            for df in (rows, other)
        )
    return rows.join(other, list(on), how)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    keys_from: DataFrame | None = None,
    salt_by: Sequence[str] = ("transaction_id",),
) -> DataFrame:
    """Left-join transactions to ``lookup_df``, which must have at most one row per join key.

    Spark broadcasts a small lookup table automatically. A large one is prefiltered to the input's keys if those can be
    broadcast. Rows whose first join key is hot (including frequent nulls) are then salted, and only their lookup rows
    are replicated. ``keys_from`` is an optional, cheaper DataFrame with the same values of that key as ``rows``.
    """
    if fits_broadcast(lookup_df):
        return salted_join(rows, lookup_df, on, None)
    keys = (rows if keys_from is None else keys_from).select(on[0])
    lookup_df = (
        prefilter_by_keys(lookup_df, keys) if fits_broadcast(keys) else lookup_df
    )
    hot_keys = HotKeys.find(keys, on[0])
    return salted_join(rows, lookup_df, on, hot_keys, salt_by, hot_keys.all_rows)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    salt_by: Sequence[str] = ("transaction_id",),
    n_rows: int = 0,
) -> DataFrame:
    """Like ``lookup_join``, but with precomputed ``hot_keys``. The ``salt_by`` columns distinguish rows within a key.

    ``n_rows`` is the estimated row count of ``rows``. If it is omitted, Spark chooses the number of partitions.
    """
    columns = [*rows.columns, *(name for name in lookup_df.columns if name not in on)]
    if not hot_keys:
        return bounded_join(rows, lookup_df, on, "left", n_rows).select(columns)
    salted = hot_keys.with_fan_out(rows).withColumn(
        SALT, F.pmod(F.hash(*salt_by), F.col("_fan_out"))
    )
    replicated = hot_keys.with_fan_out(lookup_df).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.col("_fan_out") - 1))
    )
    return bounded_join(salted, replicated, [*on, SALT], "left", n_rows).select(columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys`` before any shuffle.

    Uses an exact semi join if ``keys`` can be broadcast and a Bloom filter otherwise, so callers must tolerate false
    positives.
    """
    if fits_broadcast(keys):
        return rows.join(keys, keys.columns, "left_semi").select(rows.columns)
    return rows.where(
        might_match(
            keys.select(
                *(F.col(key).cast(rows.schema[key].dataType) for key in keys.columns)
            )
        )
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the transactions whose key is in ``keys``, with no false positives."""
    joined = lookup_join(
        rows, keys.distinct().withColumn("_matched", F.lit(True)), keys.columns
    )
    return joined.where(F.col("_matched")).drop("_matched")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the materialized ``rows`` whose key is not in the single column of ``keys``.

    A Bloom filter passes most rows during the scan, so very few full rows are shuffled. Its false positives are
    identified by a key-only join and recovered in a second scan.
    """
    (key,) = keys.columns
    if fits_broadcast(keys):
        return rows.join(keys, key, "left_anti")
    is_candidate = F.col(key).isNotNull() & might_match(
        keys.select(F.col(key).cast(rows.schema[key].dataType))
    )
    candidates = rows.where(is_candidate)
    false_positives = materialize(candidates.select(key).join(keys, key, "left_anti"))
    return (
        prefilter_by_keys(candidates, false_positives)
        .join(false_positives, key, "left_semi")
        .unionByName(rows.where(~is_candidate))
    )

"""Sharding by consistent hashing with bounded loads (Mirrokni et al., 2018), with rows processed entirely in Spark SQL.

Every shard owns many points on a hash ring. A row maps to the first point at or after the hash of its key, and probes
clockwise while that point's shard is full. All rows between two points (an *arc*) share a probe sequence, so the
assignment is computed from per-arc row counts, and each row only needs its rank within its arc.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.rows import unused_column_name

VIRTUAL_NODES = 128
# Limits everything that is collected or broadcast: the ring, one count per arc, and each arc's shard segments.
MAX_RING_POINTS = 1 << 18
# Each arc is ranked in 2 ** SUBRANGE_BITS subranges, so even a hot key with a third of all rows overloads no task.
SUBRANGE_BITS = 12


class ShardSegment(NamedTuple):
    """Maps an arc's rows with ranks in ``[first_rank, end_rank)`` to consecutive slots of a shard."""

    arc: int
    first_rank: int
    end_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id", "text"),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    With no ``slack``, shard sizes differ by at most one row. Otherwise a shard holds up to ``1 + slack`` times the
    mean, rounded up, and fewer rows move when shards or rows are added. A hash of the ``identity`` columns decides which
    rows of an arc overflow, so the result does not depend on input order or partitioning. Null keys are treated like
    any other key, rows with the same key may span shards, duplicate rows each get a slot, and empty input gives empty
    output. Load is measured in rows, whether the text is null, empty or very long. Existing ``shard`` and ``slot``
    columns are replaced, and all others are preserved. ``df`` is read three times and must not change between reads.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_POINTS} points, and slack must not be negative"
        )
    spark = df.sparkSession
    points, owners = zip(*_build_hash_ring(spark, n_shards, virtual_nodes))
    hash_cols = F.xxhash64(key).alias("position"), F.xxhash64(*identity).alias("order")
    with_arc_df = _with_arc(df.select(F.struct("*").alias("row"), *hash_cols), points)
    arc_counts = dict(sorted(with_arc_df.groupBy("arc").count().collect()))
    segments = _walk(
        arc_counts, owners, _shard_capacities(sum(arc_counts.values()), n_shards, slack)
    )
    assigned_df = _with_arc_rank(with_arc_df).join(
        F.broadcast(_literal_table(spark, list(segments), ShardSegment._fields)), "arc"
    )
    assignment_col = unused_column_name(df, "place")
    assigned_df = assigned_df.where(
        "rank >= first_rank AND rank < end_rank"
    ).selectExpr(
        "row.*",
        f"struct(int(shard) AS shard, first_slot + rank - first_rank AS slot) AS {assignment_col}",
    )
    return assigned_df.withColumns(
        {name: F.col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(assignment_col)


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot.

    Rows are repartitioned in ranges of ``rows_per_file`` slots, so a shard can be far larger than one task can handle.
    """
    partitioned_df = assigned_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return (point, shard) pairs in clockwise order. A shard's points do not depend on the number of shards."""
    nodes_df = spark.range(n_shards).select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("node")
    )
    return sorted(nodes_df.select(F.xxhash64("id", "node"), "id").collect())


def _with_arc(df: DataFrame, points: Sequence[int]) -> DataFrame:
    """Add ``arc``, the index of the first point at or after ``position``. Binning makes the range join an equi-join."""
    bounds = pairwise([-(1 << 63) - 1, *points, (1 << 63) - 1])
    arc_ranges = [
        (index % len(points), lower + 1, upper)
        for index, (lower, upper) in enumerate(bounds)
        if lower < upper
    ]
    to_bin = partial(F.shiftright, numBits=64 - len(points).bit_length())
    arcs_df = _literal_table(df.sparkSession, arc_ranges, ("arc", "first", "last"))
    bins_df = F.broadcast(
        arcs_df.withColumn(
            "cell", F.explode(F.sequence(to_bin("first"), to_bin("last")))
        )
    )
    return (
        df.withColumn("cell", to_bin("position"))
        .join(bins_df, "cell")
        .where("position BETWEEN first AND last")
    )


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _walk(
    arc_counts: dict[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[ShardSegment]:
    """Allocate each arc's pending rows to the next shard with spare capacity, until all rows are assigned.

    An oversubscribed shard splits its remaining capacity proportionally among the requesting arcs and is then full.
    """
    pending, cursors, loads = (
        Counter(arc_counts),
        {arc: arc for arc in arc_counts},
        [0] * len(capacities),
    )
    while pending := +pending:
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            while loads[owners[cursors[arc]]] == capacities[owners[cursors[arc]]]:
                cursors[arc] = (cursors[arc] + 1) % len(owners)
            arcs_by_shard[owners[cursors[arc]]].append(arc)
        for shard, arcs in arcs_by_shard.items():
            n_requested = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                n_allocated = (
                    pending[arc]
                    * min(n_requested, capacities[shard] - loads[shard])
                    // n_requested
                )
                first_rank = arc_counts[arc] - pending[arc]
                if n_allocated:
                    yield ShardSegment(
                        arc, first_rank, first_rank + n_allocated, shard, loads[shard]
                    )
                n_requested -= pending[arc]
                pending[arc] -= n_allocated
                loads[shard] += n_allocated


def _literal_table(
    spark: SparkSession, records: Sequence[Sequence[int]], column_names: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame of integers, embedded in the query plan as a single literal."""
    records_df = spark.range(1).select(
        F.explode(F.from_json(F.lit(json.dumps(records)), "array<array<bigint>>"))
    )
    return records_df.select(
        *(F.col("col")[index].alias(name) for index, name in enumerate(column_names))
    )


def _with_arc_rank(df: DataFrame) -> DataFrame:
    """Add ``rank`` by ``order`` within the arc: the rank in a subrange (``lane``) plus the sizes of earlier subranges."""
    with_subrange_df = df.withColumn("lane", F.shiftright("order", 64 - SUBRANGE_BITS))
    offset = F.sum("count").over(Window.partitionBy("arc").orderBy("lane")) - F.col(
        "count"
    )
    offsets_df = (
        with_subrange_df.groupBy("arc", "lane")
        .count()
        .select("arc", "lane", offset.alias("ahead"))
    )
    numbered_df = with_subrange_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("arc", "lane").orderBy("order")),
    )
    return numbered_df.join(offsets_df.hint("merge"), ["arc", "lane"]).withColumn(
        "rank", F.expr("ahead + number - 1")
    )

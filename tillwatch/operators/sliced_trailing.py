"""Exact trailing window aggregates for hot customers, where even a single window may not fit in one task.

A row enters each window at its timestamp and expires one window span later. The customer's timeline is range
partitioned into slices with equal numbers of these entry and expiry events. For a given slice and window, an earlier
row is one of:

* expired, if it left the window before the slice starts;
* an *edge* row, if it expires during the slice. There are few of these, so they are replicated to the slice;
* a *core* row, if it stays in the window for the whole slice. The slice receives only a summary of its core rows.

For medians, the slice also receives the core's median candidates (``middle``). A slice with ``m`` rows, including edge
rows, can shift the median at most ``m / 2`` ranks from the core's median, so all other core values can be pruned. Each
task therefore holds a bounded number of rows, and total work is linear in the input regardless of window size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.cut_points import CutPoints
from tillwatch.operators.frames import FrameCore
from tillwatch.operators.moments import merge_summaries, summarize
from tillwatch.operators.trailing import (
    CUSTOMER,
    MICROS,
    WANTED,
    RowOrder,
    TrailingWindow,
    measure_window,
    result_schema,
    with_statistics,
)
from tillwatch.session import (
    run_concurrently,
    get_rows_per_task,
    get_shuffle_partitions,
)
from tillwatch.workspace import materialize

SLICE = "_slice"
# Key of a slot: one window within one of a customer's slices.
SLOT = [CUSTOMER, "window", SLICE]
# Key of a run: the rows that are core rows for the same range of consecutive slices.
RUN = [CUSTOMER, "window", "first", "last"]


def event_key(span: Column, order: RowOrder) -> list[Column]:
    """Build the sort key for a row's expiry from a window of length ``span``, or for its entry if ``span`` is 0.

    Expiries sort before entries with the same timestamp.
    """
    return [F.col(CUSTOMER), F.col(MICROS) + span, -span, *map(F.col, order.ties)]


def estimate_slice_boundaries(
    rows: DataFrame, total_rows: int, windows: Sequence[TrailingWindow], order: RowOrder
) -> CutPoints:
    spans = sorted({0, *(window.span for window in windows)})
    events = rows.withColumn("_span", F.explode(F.lit(spans))).select(
        event_key(F.col("_span"), order)
    )
    return CutPoints.estimate(
        events,
        total_rows * len(spans),
        get_rows_per_task(rows.sparkSession) * len(spans),
    )


def repartition_by_slice(rows: DataFrame, n_partitions: int | None) -> DataFrame:
    """Repartition by customer and slice into at least ``n_partitions``, if given.

    By default, Spark coalesces partitions based on their compressed size.
    """
    if n_partitions is None:
        return rows
    # Spark would reshuffle both sides of a join if they had fewer partitions than spark.sql.shuffle.partitions.
    return rows.repartition(
        max(n_partitions, get_shuffle_partitions(rows.sparkSession)), CUSTOMER, SLICE
    )


def aggregate_across_slices(
    rows: DataFrame,
    materialized_df: DataFrame,
    boundaries: CutPoints,
    windows: Sequence[TrailingWindow],
    order: RowOrder,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return the target rows with their window statistics.

    ``materialized_df`` contains the same rows as ``rows`` and is cheap to rescan.
    """
    crossing_rows = materialize(
        _crossing_rows(materialized_df, boundaries, windows, order)
    )
    # A new row's visibility depends on arrival order, so it is an edge row in every slice it spans.
    is_new = F.col(WANTED) if order.as_arrived else F.lit(False)
    first_edge_slice = F.when(is_new, F.col("first")).otherwise(F.col("last") + 1)
    edges = crossing_rows.withColumn(
        SLICE, F.explode(F.sequence(first_edge_slice, F.col("last") + 1))
    )
    core_rows = crossing_rows.where(~is_new & (F.col("first") <= F.col("last")))

    slots, runs = run_concurrently(
        rows.sparkSession,
        [
            lambda: materialize(_target_slots(materialized_df, edges, len(windows))),
            lambda: materialize(core_rows.groupBy(RUN).agg(*summarize(F.col("value")))),
        ],
    )
    edge = F.struct(CUSTOMER, *order.columns, WANTED, "value").alias("edge")
    context = edges.join(slots, SLOT, "left_semi").select(*SLOT, edge)
    if not runs.isEmpty():
        slot_runs = _explode_slices(runs, F.col("first"), F.col("last")).join(
            slots, SLOT, "left_semi"
        )
        context = context.unionByName(
            _core_summaries(slot_runs), allowMissingColumns=True
        )
        median_windows = [
            index for index, window in enumerate(windows) if "median" in window.outputs
        ]
        if median_windows:
            candidates = _core_median_candidates(
                core_rows.where(F.col("window").isin(median_windows)), slot_runs, slots
            )
            context = context.unionByName(candidates, allowMissingColumns=True)

    def aggregate_slice(slice_rows: pa.Table, history: pa.Table) -> pa.Table:
        slice_rows = _sort_rows(slice_rows, order)
        window_stats = [
            _compute_slot_statistics(
                slice_rows, history.filter(pc.field("window") == index), window, order
            )
            for index, window in enumerate(windows)
        ]
        return with_statistics(slice_rows, window_stats)

    slices, contexts = (
        repartition_by_slice(df, n_partitions).groupBy(CUSTOMER, SLICE)
        for df in (rows, context)
    )
    return slices.cogroup(contexts).applyInArrow(
        aggregate_slice, result_schema(rows, windows)
    )


def _crossing_rows(
    rows: DataFrame,
    boundaries: CutPoints,
    windows: Sequence[TrailingWindow],
    order: RowOrder,
) -> DataFrame:
    """Return one row per non-null value and window where the value expires in a later slice.

    The value stays in the window throughout slices ``first`` to ``last``.
    """
    window_structs = [
        F.struct(
            F.lit(index).alias("window"),
            F.lit(window.span).alias("span"),
            F.col(window.value).alias("value"),
        )
        for index, window in enumerate(windows)
    ]
    values = rows.select(
        CUSTOMER, SLICE, WANTED, *order.columns, F.inline(F.array(*window_structs))
    )
    expiry_slice = boundaries.range_of(*event_key(F.col("span"), order))
    ranges = values.where(F.col("value").isNotNull()).withColumns(
        {"first": F.col(SLICE) + 1, "last": expiry_slice - 1}
    )
    return ranges.where(F.col("last") >= F.col(SLICE)).drop(SLICE, "span")


def _target_slots(rows: DataFrame, edges: DataFrame, n_windows: int) -> DataFrame:
    """Return the slots of slices containing a target row, with their count of slice and edge rows as ``listed``."""
    slices = rows.groupBy(CUSTOMER, SLICE).agg(
        F.count("*").alias("own"), F.max(WANTED).alias(WANTED)
    )
    slots = slices.where(F.col(WANTED)).withColumn(
        "window", F.explode(F.lit(list(range(n_windows))))
    )
    slot_counts = slots.join(edges.groupBy(SLOT).count(), SLOT, "left")
    return slot_counts.select(
        *SLOT, (F.col("own") + F.coalesce("count", F.lit(0))).alias("listed")
    )


def _explode_slices(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Replicate each row for every slice from ``first`` to ``last``.

    The optimizer cannot estimate how much the explode expands the small input, so repartition beforehand and add a
    sort-merge join hint to keep the result from being broadcast.
    """
    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *rows.columns
    )
    return repartitioned.withColumn(SLICE, F.explode(F.sequence(first, last))).hint(
        "merge"
    )


def _core_summaries(slot_runs: DataFrame) -> DataFrame:
    mean = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        F.col("total") / F.col("n")
    )
    core = F.struct("n", "total", mean.alias("mean"), "squares", "high")
    return merge_summaries(slot_runs, SLOT).select(*SLOT, core.alias("core"))


def _core_median_candidates(
    core_rows: DataFrame, slot_runs: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return the distinct values near each slot's core median, with their counts and their bucket's rank offset."""
    counts = materialize(
        core_rows.groupBy(*RUN, "value").agg(F.count("*").alias("repeats"))
    )
    sort_key = [F.col(CUSTOMER), F.col("window"), F.col("value")]
    boundaries = CutPoints.estimate(
        counts.select(sort_key), counts.count(), get_rows_per_task(counts.sparkSession)
    )
    bucketed = counts.withColumn("bucket", boundaries.range_of(*sort_key))

    by_bucket = Window.partitionBy(SLOT).orderBy("bucket")
    histograms = _core_histograms(bucketed).join(slots, SLOT)
    histograms = histograms.withColumns(
        {
            "below": F.sum("held").over(by_bucket) - F.col("held"),
            "size": F.sum("held").over(
                by_bucket.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    median_buckets = histograms.where(
        "2 * (below + held) >= size - listed AND 2 * below <= size + listed"
    )
    candidates = median_buckets.join(
        slot_runs.select(*RUN, SLICE).hint("merge"), SLOT
    ).join(bucketed.hint("merge"), [*RUN, "bucket"])
    candidate_struct = F.struct(
        "value", F.sum("repeats").alias("repeats"), F.min("below").alias("below")
    )
    return (
        candidates.groupBy(*SLOT, "value")
        .agg(candidate_struct.alias("middle"))
        .drop("value")
    )


def _core_histograms(bucketed: DataFrame) -> DataFrame:
    """Count each slot's core values per bucket (``held``) with a cumulative sum of deltas at run boundaries."""
    keys = [CUSTOMER, "window", "bucket"]
    deltas = bucketed.selectExpr(
        *keys, "stack(2, first, repeats, last + 1, -repeats) AS (since, change)"
    )
    deltas = deltas.groupBy(*keys, "since").agg(F.sum("change").alias("change"))
    by_slice = Window.partitionBy(keys).orderBy("since")
    counts = deltas.withColumns(
        {
            "held": F.sum("change").over(by_slice),
            "until": F.lead("since").over(by_slice) - 1,
        }
    )
    return _explode_slices(
        counts.where("held > 0"), F.col("since"), F.col("until")
    ).select(*SLOT, "bucket", "held")


def _compute_slot_statistics(
    slice_rows: pa.Table, history: pa.Table, window: TrailingWindow, order: RowOrder
) -> dict[str, np.ndarray]:
    """Compute one window's output columns for the sorted ``slice_rows``.

    ``history`` contains the slot's edge rows, core summary and median candidates.
    """
    tables = {
        kind: history.select([kind]).drop_null().flatten()
        for kind in history.column_names
        if kind not in SLOT
    }
    core = FrameCore()
    if summary := tables.get("core"):
        core = FrameCore(*(column[0].as_py() for column in summary.columns))
    if candidates := tables.get("middle"):
        values, counts, rank_offsets = (
            column.to_numpy() for column in candidates.columns
        )
        core = core._replace(
            below_middle=rank_offsets.min(), middle=values, middle_counts=counts
        )

    column_names = [CUSTOMER, *order.columns, WANTED, window.value]
    edges = _sort_rows(tables["edge"].rename_columns(column_names), order)
    combined = pa.concat_tables(
        [edges, slice_rows.select(column_names)], promote_options="default"
    )
    target_mask = pa.chunked_array(
        [pa.repeat(False, len(edges)), *slice_rows[WANTED].chunks]
    )
    return measure_window(combined, target_mask, window, order, core)


def _sort_rows(rows: pa.Table, order: RowOrder) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in order.columns])

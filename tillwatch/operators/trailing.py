"""Exact trailing time-window statistics, computed in Arrow batches over rows sorted by Spark."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tillwatch.operators.frames import (
    FrameCore,
    build_arrival_frames,
    frame_statistics,
    build_frames,
)

CUSTOMER = "customer_id"
# Event time in microseconds.
MICROS = "_micros"
# False for lookback rows, which contribute to other rows' windows but are excluded from the output.
WANTED = "_wanted"
# Span of an effectively unbounded window.
FOREVER = 1 << 60
ROWS_PER_CHUNK = 30_000


@dataclass(frozen=True)
class TrailingWindow:
    """A window over the current row and the same customer's preceding rows less than ``span`` microseconds older.

    ``outputs`` maps statistics of the non-null ``value`` (count, total, mean, std, median, max) to column names.
    """

    value: str
    span: int
    outputs: dict[str, str]


@dataclass(frozen=True)
class RowOrder:
    """Sort order by event time, then by the non-null integer tie-breaker columns ``ties``.

    With ``as_arrived``, the tie-breakers also define arrival order, and an output row's window excludes output rows
    that arrived after it, regardless of their event time.
    """

    ties: tuple[str, ...] = ("transaction_id",)
    as_arrived: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (MICROS, *self.ties)


def aggregate_within_partitions(
    rows: DataFrame, windows: Sequence[TrailingWindow], order: RowOrder
) -> DataFrame:
    """Return the ``WANTED`` rows with their window statistics. Each customer's rows must be in a single partition."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_customer(batches):
            window_stats = [
                measure_window(chunk, chunk[WANTED], window, order, FrameCore())
                for window in windows
            ]
            yield from with_statistics(chunk, window_stats).to_batches()

    return rows.sortWithinPartitions(CUSTOMER, *order.columns).mapInArrow(
        aggregate_batches, result_schema(rows, windows)
    )


def rebatch_by_customer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by customer into chunks, splitting only at customer boundaries."""
    buffered = []
    for batch in batches:
        customers = batch[CUSTOMER].to_numpy()
        last_customer_start = int(np.searchsorted(customers, customers[-1]))
        if (
            last_customer_start
            and sum(map(len, buffered)) + last_customer_start >= ROWS_PER_CHUNK
        ):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, last_customer_start)]
            )
            buffered = []
            batch = batch.slice(last_customer_start)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def measure_window(
    chunk: pa.Table,
    targets: pa.ChunkedArray,
    window: TrailingWindow,
    order: RowOrder,
    core: FrameCore,
) -> dict[str, np.ndarray]:
    """Compute one window's output columns for the rows of the sorted ``chunk`` selected by the ``targets`` mask."""
    target_indices = np.flatnonzero(targets.to_numpy())
    starts = _window_starts(
        chunk[CUSTOMER].to_numpy(),
        chunk[MICROS].to_numpy(),
        target_indices,
        window.span,
    )
    values = chunk[window.value].to_numpy()
    if order.as_arrived:
        frames = build_arrival_frames(
            values, starts, target_indices + 1, arrival_numbers(chunk, order)
        )
    else:
        frames = build_frames(values, starts, target_indices + 1)
    return {
        window.outputs[name]: column
        for name, column in frame_statistics(frames, window.outputs, core).items()
    }


def arrival_numbers(chunk: pa.Table, order: RowOrder) -> np.ndarray:
    """Return the zero-based arrival rank of each ``WANTED`` row, and -1 for lookback rows."""
    indices = np.flatnonzero(chunk[WANTED].to_numpy())
    ranks = np.full(len(chunk), -1)
    ranks[
        indices[
            np.lexsort([chunk[key].to_numpy()[indices] for key in reversed(order.ties)])
        ]
    ] = np.arange(len(indices))
    return ranks


def with_statistics(
    chunk: pa.Table, window_stats: Iterable[dict[str, np.ndarray]]
) -> pa.Table:
    result = chunk.filter(chunk[WANTED])
    for columns in window_stats:
        for name, column in columns.items():
            result = result.append_column(name, pa.array(column, from_pandas=True))
    return result


def result_schema(rows: DataFrame, windows: Sequence[TrailingWindow]) -> StructType:
    stat_fields = [
        StructField(name, LongType() if statistic == "count" else DoubleType())
        for window in windows
        for statistic, name in window.outputs.items()
    ]
    return StructType([*rows.schema, *stat_fields])


def _window_starts(
    customers: np.ndarray, times: np.ndarray, rows: np.ndarray, span: int
) -> np.ndarray:
    """For each index in ``rows``, return the index of the same customer's first row less than ``span`` older."""
    is_customer_start = np.concatenate([[True], customers[1:] != customers[:-1]])
    if span > np.ptp(times):
        return np.flatnonzero(is_customer_start)[np.cumsum(is_customer_start)[rows] - 1]
    unique_times, time_ranks = np.unique(times, return_inverse=True)
    offset = np.cumsum(is_customer_start) * len(unique_times)
    start_ranks = np.searchsorted(unique_times, unique_times - span, side="right")
    return np.searchsorted(
        offset + time_ranks, offset[rows] + start_ranks[time_ranks[rows]]
    )

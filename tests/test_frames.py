"""Test the task-local window frame helpers against a brute-force reference."""

import math
import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.operators import trailing
from tillwatch.operators.frames import (
    FrameCore,
    build_arrival_frames,
    frame_statistics,
    build_frames,
)

STATISTICS = ("count", "total", "mean", "std", "median", "max")
amounts = st.sampled_from([math.nan, 0.0, 0.1, 0.1, 5e4]) | st.integers(-500, 5000).map(
    lambda cents: cents / 100
)


def reference_statistics(values) -> list[float]:
    non_nan = [float(value) for value in values if not math.isnan(value)]
    if not non_nan:
        return [0, *[math.nan] * 5]
    std = statistics.stdev(non_nan) if len(non_nan) > 1 else math.nan
    return [
        len(non_nan),
        math.fsum(non_nan),
        statistics.fmean(non_nan),
        std,
        statistics.median(non_nan),
        max(non_nan),
    ]


def assert_frame_statistics(stats: dict, expected_frames: list) -> None:
    actual = np.column_stack([stats[name] for name in STATISTICS])
    np.testing.assert_allclose(
        actual,
        [reference_statistics(frame) for frame in expected_frames],
        rtol=1e-10,
        atol=1e-10,
    )


@st.composite
def trailing_frames(draw):
    values = np.array(draw(st.lists(amounts, min_size=1, max_size=40)))
    starts = np.array(
        [draw(st.integers(0, row_index)) for row_index in range(len(values))]
    )
    return values, starts, np.arange(1, len(values) + 1)


@settings(deadline=None)
@given(trailing_frames())
def test_frame_statistics_match_reference(case):
    values, starts, stops = case
    stats = frame_statistics(
        build_frames(values, starts, stops), STATISTICS, FrameCore()
    )
    assert_frame_statistics(
        stats, [values[start:stop] for start, stop in zip(starts, stops)]
    )


@settings(deadline=None)
@given(trailing_frames(), st.data())
def test_frames_exclude_later_arriving_rows(case, data):
    values, starts, stops = case
    n_history = data.draw(st.integers(0, len(values) - 1))
    arrival_order = np.maximum(
        np.array(data.draw(st.permutations(range(len(values))))) - n_history, -1
    )
    starts, stops = starts[arrival_order >= 0], stops[arrival_order >= 0]
    stats = frame_statistics(
        build_arrival_frames(values, starts, stops, arrival_order),
        STATISTICS,
        FrameCore(),
    )
    assert_frame_statistics(
        stats,
        [
            values[a:b][arrival_order[a:b] <= arrival_order[b - 1]]
            for a, b in zip(starts, stops)
        ],
    )


@settings(deadline=None)
@given(
    trailing_frames(),
    st.lists(st.integers(-5, 60).map(float), min_size=1, max_size=200),
)
def test_core_summary_and_median_candidates_give_exact_statistics(case, core_values):
    values, starts, stops = case
    core_values, n_values = np.sort(core_values), len(values)
    first_rank = max(0, (len(core_values) - 1 - n_values) // 2)
    last_rank = (len(core_values) + n_values) // 2
    summary = (
        len(core_values),
        core_values.sum(),
        core_values.mean(),
        core_values.var() * len(core_values),
        core_values.max(),
    )
    core = FrameCore(
        *summary,
        first_rank,
        *np.unique(core_values[first_rank : last_rank + 1], return_counts=True)
    )
    stats = frame_statistics(build_frames(values, starts, stops), STATISTICS, core)
    assert_frame_statistics(
        stats,
        [[*core_values, *values[start:stop]] for start, stop in zip(starts, stops)],
    )


def test_large_amount_causes_no_precision_loss_in_later_frames():
    values = np.array([1e15, *[0.1] * 11])
    stats = frame_statistics(
        build_frames(values, np.array([1]), np.array([12])), STATISTICS, FrameCore()
    )
    assert stats["std"][0] == 0.0
    assert stats["total"][0] == pytest.approx(1.1, abs=1e-15)


def test_rebatching_keeps_each_customer_in_one_chunk(monkeypatch):
    monkeypatch.setattr(trailing, "ROWS_PER_CHUNK", 4)
    customer_ids = [1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 5, 5, 6, 7, 7]
    batches = pa.table({"customer_id": customer_ids}).to_batches(max_chunksize=3)
    chunks = [
        chunk["customer_id"].to_pylist()
        for chunk in trailing.rebatch_by_customer(batches)
    ]
    assert len(chunks) > 1
    assert sum(chunks, []) == customer_ids
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(customer_ids))

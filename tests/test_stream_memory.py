"""Tests for per-task Python memory usage when computing features for streaming messages."""

import tracemalloc

import numpy as np
import pyarrow as pa
from tillwatch.operators.frames import FrameCore, build_arrival_frames, frame_statistics


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_median_peak_memory_is_bounded_for_message_burst():
    rng = np.random.default_rng(0)
    stops = np.arange(1, 10_001)
    frames = build_arrival_frames(
        rng.integers(500, size=10_000) / 4, stops // 2, stops, rng.permutation(10_000)
    )
    assert measure_peak_memory(
        lambda: frame_statistics(frames, ["median"], FrameCore())
    ) < 6 * sum(array.nbytes for array in frames)

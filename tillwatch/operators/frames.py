"""Vectorized statistics over overlapping window frames of an array, in logarithmic time per frame.

Spark recomputes a sliding frame's aggregate for every row, which costs O(rows * frame size). These NumPy helpers
replace that step inside a task, after Spark has partitioned and sorted the rows.
"""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np


class Frames(NamedTuple):
    """Window frames, where frame ``i`` contains ``values[starts[s, i]:stops[s, i]]`` for each segment ``s``."""

    values: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class FrameCore(NamedTuple):
    """Summary statistics and median candidates for values shared by all frames but too numerous to load."""

    n: int = 0
    total: float = 0.0
    mean: float = 0.0
    squares: float = 0.0
    high: float = -np.inf
    below_middle: int = 0
    middle: np.ndarray = np.empty(0)
    middle_counts: np.ndarray = np.empty(0, np.int64)


def build_frames(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Frames:
    """Build one frame per index range of ``values``, excluding NaNs."""
    is_valid = ~np.isnan(values)
    offsets = _running_total(is_valid)
    return Frames(values[is_valid], offsets[starts][None], offsets[stops][None])


def build_arrival_frames(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, arrival_idx: np.ndarray
) -> Frames:
    """Like ``build_frames``, but exclude from each frame the rows that arrived after its last row.

    ``arrival_idx`` is the zero-based arrival order of new rows, or -1 for existing rows. Any prefix of the arrivals
    decomposes into at most one block of each power-of-two size, and each block becomes one segment of the frame.
    """
    segments = [build_frames(np.where(arrival_idx < 0, values, np.nan), starts, stops)]
    new_idx = np.flatnonzero((arrival_idx >= 0) & ~np.isnan(values))
    n_arrived = arrival_idx[stops - 1] + 1
    for level in range(int(n_arrived.max(initial=0)).bit_length()):
        keys = np.sort((arrival_idx[new_idx] >> level) * len(values) + new_idx)
        block_base = ((n_arrived >> level) - 1) * len(values)
        first = np.searchsorted(keys, block_base + starts)
        last = np.where(
            (n_arrived >> level) & 1, np.searchsorted(keys, block_base + stops), first
        )
        offset = sum(len(segment.values) for segment in segments)
        segments.append(
            Frames(
                values[keys % len(values)], offset + first[None], offset + last[None]
            )
        )
    return Frames(*(np.concatenate(field) for field in zip(*segments)))


def frame_statistics(
    frames: Frames, stat_names: Collection[str], core: FrameCore
) -> dict[str, np.ndarray]:
    """Compute the requested statistics (count, total, mean, std, median, max) per frame, with NaN where undefined."""
    count, total, m2, maximum = _frame_moments(frames, core)
    nan_if_empty = np.where(count == 0, np.nan, 0.0)
    stats = {
        "count": count,
        "total": total + nan_if_empty,
        "max": maximum + nan_if_empty,
        "mean": total / (count + nan_if_empty),
    }
    stats["std"] = np.sqrt(m2 / np.where(count < 2, np.nan, count - 1))
    if "median" in stat_names:
        stats["median"] = _frame_medians(frames, core, count, stats["mean"])
    return {name: stats[name] for name in stat_names}


def _running_total(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _frame_moments(frames: Frames, core: FrameCore) -> tuple[np.ndarray, ...]:
    """Compute each frame's count, sum, sum of squared deviations (M2) and max by merging power-of-two blocks.

    Values are never subtracted from a running sum, so a very large value causes no rounding error in later frames, and
    constant values have a variance of exactly 0.
    """
    n_frames = frames.starts.shape[1]
    count, total, mean, m2, maximum = (
        np.full(n_frames, initial) for initial in core[:5]
    )
    cursors = frames.starts.copy()
    lengths = frames.stops - frames.starts
    block_total = frames.values
    block_m2 = np.zeros(len(frames.values))
    block_max = frames.values
    for level in range(int(lengths.max(initial=0)).bit_length()):
        width = 1 << level
        for cursor, length in zip(cursors, lengths):
            frame_idx = np.flatnonzero(length & width)
            block_idx = cursor[frame_idx]
            prev_count = count[frame_idx]
            delta = block_total[block_idx] / width - mean[frame_idx]
            weight = width / (prev_count + width)
            m2[frame_idx] += block_m2[block_idx] + prev_count * weight * delta * delta
            mean[frame_idx] += delta * weight
            total[frame_idx] += block_total[block_idx]
            maximum[frame_idx] = np.maximum(maximum[frame_idx], block_max[block_idx])
            count[frame_idx] += width
            cursor[frame_idx] += width
        left = slice(None, -width)
        right = slice(width, None)
        between_m2 = (block_total[right] - block_total[left]) ** 2 / (2 * width)
        block_m2 = block_m2[left] + block_m2[right] + between_m2
        block_total = block_total[left] + block_total[right]
        block_max = np.maximum(block_max[left], block_max[right])
    return count, total, m2, maximum


def _frame_medians(
    frames: Frames, core: FrameCore, count: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Compute each frame's median, using the mean for up to two values and rank selection for larger frames."""
    large_idx = np.flatnonzero(count > 2)
    even_idx = large_idx[count[large_idx] % 2 == 0]
    query_idx = np.concatenate([large_idx, even_idx])
    ranks = (
        np.concatenate([(count[large_idx] - 1) // 2, count[even_idx] // 2])
        - core.below_middle
    )
    values = np.concatenate([frames.values, core.middle])
    weights = np.concatenate(
        [np.ones(len(frames.values), np.int64), core.middle_counts]
    )
    segments = [
        np.stack([starts[query_idx], stops[query_idx]])
        for starts, stops in zip(frames.starts, frames.stops)
    ]
    segments.append(
        np.repeat([[len(frames.values)], [len(values)]], len(query_idx), axis=1)
    )
    selected = _select_by_rank(
        values,
        weights,
        [bounds for bounds in segments if (bounds[1] > bounds[0]).any()],
        ranks,
    )
    median = mean.copy()
    median[large_idx] = selected[: len(large_idx)]
    median[even_idx] = (median[even_idx] + selected[len(large_idx) :]) / 2
    return median


def _select_by_rank(
    values: np.ndarray,
    weights: np.ndarray,
    segments: list[np.ndarray],
    ranks: np.ndarray,
) -> np.ndarray:
    """Select the value at a zero-based rank in each frame, one bit at a time as in a wavelet matrix.

    ``segments`` holds the frames' start and stop indices. Segments are updated in place, one at a time, to keep
    temporary copies small.
    """
    distinct, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        is_lower = (codes >> bit) & 1 == 0
        prefix_sum = _running_total(weights * is_lower)
        lower_count = sum(
            prefix_sum[stops] - prefix_sum[starts] for starts, stops in segments
        )
        in_upper = ranks >= lower_count
        ranks = ranks - lower_count * in_upper
        result_codes = 2 * result_codes + in_upper
        prefix_sum = _running_total(is_lower)
        for bounds in segments:
            lower_offsets = prefix_sum[bounds]
            bounds[:] = np.where(
                in_upper, prefix_sum[-1] + bounds - lower_offsets, lower_offsets
            )
        permutation = np.argsort(~is_lower, kind="stable")
        codes = codes[permutation]
        weights = weights[permutation]
    return distinct[result_codes]

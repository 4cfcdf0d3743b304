"""Pack training rows into blocks of binned features and compute per-block histograms for each fit."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.features.names import LABEL
from tillwatch.models.labels import SEED, shuffle_key
from tillwatch.models.settings import FitSpec
from tillwatch.models.trees import BINS, RESOLUTION, HistogramRequest, Tree, pick
from tillwatch.session import get_rows_per_task
from tillwatch.sources.schemas import quote_identifier

BLOCKS = "bins binary, labels binary, folds binary, lots binary"
# Bin edges are quantiles of approximately this many rows, sampled by id.
EDGE_SAMPLE_ROWS = 25_000
NO_FOLD = -1
# Number of packed blocks a task processes at a time, and the maximum training rows per partition.
BLOCKS_AT_ONCE = 8
MAX_HELD_ROWS = 2_000_000
# Minimum rows in a leaf for a joint histogram of two features to be faster than separate ones.
PAIRED_ROWS = 20_000
# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
MIXER = np.uint64(0x9E3779B97F4A7C15)


def input_array(inputs: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'DOUBLE({quote_identifier(name)})' for name in inputs)})"
    )


def input_columns(arrays: pa.Array, n_features: int) -> np.ndarray:
    """Convert a batch of ``input_array`` values to a (features, rows) matrix, with nulls as NaN."""
    return np.ascontiguousarray(
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T
    )


def bin_edges(
    rows: DataFrame, inputs: Sequence[str], n_rows: int, n_bins: int = BINS
) -> np.ndarray:
    """Compute each feature's upper bin edges. Bin 0 holds missing values so that a split can isolate them."""
    sample_df = rows.where(
        F.pmod(shuffle_key(SEED - 1), F.lit(n_rows)) < EDGE_SAMPLE_ROWS
    )
    finite_df = sample_df.select(F.posexplode(input_array(inputs))).where(
        F.abs("col") < float("inf")
    )
    sorted_df = finite_df.groupBy("pos").agg(
        F.sort_array(F.collect_list("col")).alias("ordered")
    )
    edges = np.full((len(inputs), BINS + 1), np.inf)
    edges[:, 0] = -np.inf
    for feature, quantiles in sorted_df.select(
        "pos", _percentiles("ordered", n_bins - 2)
    ).collect():
        distinct = np.unique(quantiles)
        edges[feature, 1 : 1 + len(distinct)] = distinct
    return edges


def _percentiles(sorted_col: str, n_quantiles: int) -> Column:
    """Compute evenly spaced quantiles of a sorted array, starting at 0. Equivalent to ``percentile`` but faster."""
    probabilities = ", ".join(
        f"{probability}D"
        for probability in np.linspace(0, 1, n_quantiles, endpoint=False)
    )
    positions = (
        f"transform(array({probabilities}), level -> (size({sorted_col}) - 1) * level)"
    )
    low, high = (f"{sorted_col}[INT({round_fn}(at))]" for round_fn in ("floor", "ceil"))
    interpolated = f"(ceil(at) - at) * {low} + (at - floor(at)) * {high}"
    return F.expr(
        f"transform({positions}, at -> if({low} = {high}, {low}, {interpolated}))"
    )


def pack_blocks(rows: DataFrame, inputs: Sequence[str], edges: np.ndarray) -> DataFrame:
    """Pack labelled ``rows`` into one ``BLOCKS`` row per Arrow batch, one byte per feature value, without a shuffle."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.fmax(input_columns(batch["inputs"], len(inputs)), -np.inf)
            bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
            other_fields = {
                name: [batch[name].to_numpy().tobytes()] for name in Block._fields[1:]
            }
            yield pa.record_batch({"bins": [bins.tobytes()]} | other_fields)

    return rows.select(
        input_array(inputs).alias("inputs"),
        F.col(LABEL).cast("tinyint").alias("labels"),
        (F.col("fold") if "fold" in rows.columns else F.lit(NO_FOLD))
        .cast("smallint")
        .alias("folds"),
        shuffle_key(SEED - 2).alias("lots"),
    ).mapInArrow(pack_batches, BLOCKS)


def unpack_matrices(
    values: Iterable[pa.BinaryScalar], dtype: type, height: int = 1
) -> np.ndarray:
    """Deserialise packed matrices of the same ``height`` and stack them horizontally."""
    return np.hstack(
        [
            np.frombuffer(value.as_buffer(), dtype).reshape(height, -1)
            for value in values
        ]
    )


class Block(NamedTuple):
    """Binned training rows. ``bins`` has shape (features, rows); ``lots`` are row id hashes for per-tree sampling."""

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    lots: np.ndarray

    @classmethod
    def of(cls, packed: pa.RecordBatch | pa.Table, n_features: int) -> "Block":
        dtypes = {"labels": np.int8, "folds": np.int16, "lots": np.uint64}
        return cls(
            unpack_matrices(packed["bins"], np.uint8, n_features),
            *(
                unpack_matrices(packed[name], dtype)[0]
                for name, dtype in dtypes.items()
            ),
        )

    def row_hashes(self) -> np.ndarray:
        """Hash each row's sampling key, label, fold and binned features."""
        hashes = self.lots
        for column in (self.labels, self.folds, *self.bins):
            hashes = (hashes ^ column.astype(np.uint64)) * MIXER
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def lots_for(self, tree_idx: int) -> np.ndarray:
        """Return uniformly distributed sampling keys for tree ``tree_idx``, uncorrelated with those of other trees."""
        return self.lots * _sampling_multiplier(tree_idx)


def is_sampled(lots: np.ndarray, tree_idx: int, row_share: float) -> np.ndarray:
    """Return a mask of the rows sampled for tree ``tree_idx``, given their sampling keys ``lots``."""
    return lots * _sampling_multiplier(tree_idx) <= np.uint64(
        int(row_share * 2**64) - 1
    )


def _sampling_multiplier(tree_idx: int) -> np.ndarray:
    return np.random.SeedSequence([SEED, tree_idx]).generate_state(
        1, np.uint64
    ) | np.uint64(1)


def distribute_blocks(blocks_df: DataFrame, n_features: int, n_rows: int) -> RDD[Block]:
    """Repartition blocks evenly across cores and unpack them into an RDD that the caller can persist and reuse."""
    spark = blocks_df.sparkSession
    n_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / get_rows_per_task(spark)),
    )

    def unpack_partition(rows: Iterable[Row]) -> Iterator[Block]:
        for group in batched(rows, BLOCKS_AT_ONCE):
            yield Block.of(
                pa.Table.from_pylist([row.asDict() for row in group]), n_features
            )

    return blocks_df.repartition(
        n_cores * math.ceil(n_rows / (n_cores * MAX_HELD_ROWS))
    ).rdd.mapPartitions(unpack_partition)


class BlockFitState:
    """Training state of one fit on one block: each row's accumulated log-odds and its node in the current tree."""

    def __init__(self, block: Block, fit: FitSpec, margins: np.ndarray | float):
        self.block, self.fit = block, fit
        self.margins = np.broadcast_to(
            np.asarray(margins, np.float32), len(block.labels)
        )
        self._weights = np.array([1.0, fit.settings.fraud_weight]) / RESOLUTION
        self._number = self._drawn = self._nodes = self._depth = None

    def histograms(
        self, request: HistogramRequest, sums: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum sampled rows' gradients and Hessians by feature, leaf and bin, accumulating into ``sums`` if given."""
        node_slots = np.zeros(len(request.tree.left), np.int64)
        node_slots[request.leaves] = 1 + np.arange(len(request.leaves))
        if request.number == self._number:
            row_slots = pick(node_slots, self._follow(request.number, request.tree))
            sample_mask = self._drawn
        else:
            row_slots = request.tree.sift(self.block.bins, node_slots)
            sample_mask = self._draw(request.number)
        rows = np.flatnonzero((row_slots > 0) & sample_mask)
        columns = [self.block.bins[feature] for feature in request.inputs.tolist()]
        grad_hess = self.slopes(rows)
        if sums is None:
            sums = np.zeros((len(columns), BINS * len(request.leaves)), complex)
        if len(request.leaves) == 1 and len(rows) >= PAIRED_ROWS:
            _add_joint_histograms(columns, rows, [_HistogramTarget(sums, grad_hess)])
        else:
            leaf_offsets = BINS * (pick(row_slots, rows).astype(np.int64) - 1)
            for histogram, column in zip(sums, columns):
                np.add.at(histogram, leaf_offsets + pick(column, rows), grad_hess)
        return sums

    def sizes(self, tree_idx: int, tree: Tree) -> np.ndarray:
        """Count the sampled rows that end in each node of ``tree``."""
        nodes = self._follow(tree_idx, tree)
        return np.bincount(nodes, self._drawn, len(tree.left)).astype(np.int64)

    def add(self, tree: Tree) -> None:
        """Add a completed tree's predictions to the margins."""
        self.margins = self.margins + pick(
            tree.value.astype(np.float32), tree.sift(self.block.bins)
        )

    def slopes(self, rows: np.ndarray) -> np.ndarray:
        """Return the loss gradients (real part) and Hessians (imaginary part) at the current margins of ``rows``."""
        labels = pick(self.block.labels, rows)
        weights = pick(self._weights, labels)
        probabilities = 0.5 + 0.5 * np.tanh(
            0.5 * pick(self.margins, rows).astype(np.float64)
        )
        grad_hess = np.empty(len(probabilities), complex)
        grad_hess.real = np.rint(weights * (probabilities - labels)) * RESOLUTION
        grad_hess.imag = (
            np.rint(weights * probabilities * (1 - probabilities)) * RESOLUTION
        )
        return grad_hess

    def _draw(self, tree_idx: int) -> np.ndarray:
        mask = is_sampled(self.block.lots, tree_idx, self.fit.settings.row_share)
        return (
            mask
            if self.fit.without_fold is None
            else mask & (self.block.folds != self.fit.without_fold)
        )

    def _follow(self, tree_idx: int, tree: Tree) -> np.ndarray:
        if tree_idx != self._number:
            self._drawn, self._nodes = self._draw(tree_idx), tree.sift(self.block.bins)
        else:
            self._nodes = tree.descend(self.block.bins, self._nodes, self._depth)
        self._number, self._depth = tree_idx, tree.depth[-1]
        return self._nodes


def add_histograms(
    wanted: Iterable[tuple[BlockFitState, HistogramRequest, np.ndarray]],
) -> None:
    """Accumulate the ``histograms`` of several fits on one block into their sums.

    Root nodes that sample the same rows and features, such as the folds of one model, share a single bin lookup.
    """
    roots_by_sample = defaultdict(list)
    for state, request, sums in wanted:
        if len(request.tree.left) == 1 and len(state.block.labels) >= PAIRED_ROWS:
            roots_by_sample[
                request.number, state.fit.settings.row_share, *request.inputs.tolist()
            ].append((state, request, sums))
        else:
            state.histograms(request, sums)
    for roots in roots_by_sample.values():
        if len(roots) == 1:
            BlockFitState.histograms(*roots[0])
        else:
            _add_root_histograms(roots)


class _HistogramTarget(NamedTuple):
    """A fit's output ``sums`` and its gradients and Hessians (``slopes``), which omit held-out rows ``start:stop``."""

    sums: np.ndarray
    slopes: np.ndarray
    start: int = 0
    stop: int = 0


def _add_root_histograms(
    roots: Sequence[tuple[BlockFitState, HistogramRequest, np.ndarray]],
) -> None:
    """Accumulate root histograms, sorting rows by fold so that each fit excludes one contiguous slice."""
    first_state, request, _ = roots[0]
    block, targets = first_state.block, []
    rows = np.flatnonzero(
        is_sampled(block.lots, request.number, first_state.fit.settings.row_share)
    )
    rows = pick(rows, np.argsort(pick(block.folds, rows), kind="stable"))
    folds = pick(block.folds, rows)
    for state, _, sums in roots:
        fold = state.fit.without_fold
        start, stop = (
            (0, 0)
            if fold is None
            else (np.count_nonzero(folds < fold), np.count_nonzero(folds <= fold))
        )
        targets.append(
            _HistogramTarget(
                sums,
                state.slopes(np.concatenate([rows[:start], rows[stop:]])),
                start,
                stop,
            )
        )
    _add_joint_histograms(
        [block.bins[feature] for feature in request.inputs.tolist()], rows, targets
    )


def _add_joint_histograms(
    columns: Sequence[np.ndarray], rows: np.ndarray, targets: Sequence[_HistogramTarget]
) -> None:
    """Accumulate histograms as marginals of pairwise joint histograms, so one addition per row covers two features."""
    n_bins = [BINS] * len(columns)
    for feature_group in batched(range(len(columns)), 2):
        joint_bins = columns[feature_group[0]].astype(np.uint16)
        for feature in feature_group[1:]:
            joint_bins *= n_bins[feature]
            joint_bins += columns[feature]
        joint_bins = pick(joint_bins, rows).astype(np.int64)
        for sums, grad_hess, start, stop in targets:
            joint_hist = np.zeros(
                math.prod(n_bins[feature] for feature in feature_group), complex
            )
            if start:
                np.add.at(joint_hist, joint_bins[:start], grad_hess[:start])
            np.add.at(joint_hist, joint_bins[stop:], grad_hess[start:])
            for feature in feature_group:
                joint_hist = joint_hist.reshape(n_bins[feature], -1)
                sums[feature, : n_bins[feature]] += joint_hist.sum(axis=1)
                joint_hist = joint_hist.sum(axis=0)

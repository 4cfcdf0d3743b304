"""Random forest training on large tables, using class histograms aggregated by Spark.

MLlib stores a bootstrap count and a node ID per row and tree, which is many times the size of the data. Here each row
takes one byte per feature regardless of the number of trees. Every pass recomputes a row's bootstrap count from a hash
of its ID, and its node from its bins. A single pass grows one level of many trees.

With few features, the number of bin combinations (*cells*) is small, and rows in the same cell are indistinguishable to
a tree. In that case Spark counts the rows per cell once, and tasks use those counts to train complete trees of any
depth in parallel.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.blocks import Block, bin_edges, distribute_blocks, pack_blocks
from tillwatch.models.boosting import NODES
from tillwatch.models.labels import SEED, balanced_class_weights
from tillwatch.models.settings import ForestConfig
from tillwatch.models.trees import BINS, HistogramRequest, Tree, pick
from tillwatch.operators.vector_sums import held_sum

# Up to this row count, MLlib's memory overhead is small.
LARGE_TABLE = 1 << 18
# Histogram size doubles with each tree level.
MAX_SUMMED_DEPTH = 10
# Limit the number of counts held in memory by each task and by the driver.
COUNTS_PER_PASS = 4_000_000
MAX_CELLS = 1 << 18
# Gains below this tolerance are rounding error.
LEAST_GAIN = 1e-12
# Lookup table from the top 16 bits of a row's hash to its Poisson(1) bootstrap count.
_AT_MOST = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
DRAWS = np.searchsorted(_AT_MOST, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
    np.uint8
)


def uses_histogram_forest(settings: ForestConfig, n_features: int, n_rows: int) -> bool:
    """Return whether to train the forest with ``grow_forest`` instead of MLlib."""
    histograms_fit = (
        settings.max_depth <= MAX_SUMMED_DEPTH or settings.bins**n_features <= MAX_CELLS
    )
    return (
        n_rows > LARGE_TABLE
        and 2 < settings.bins <= BINS
        and settings.max_depth > 0
        and histograms_fit
    )


def grow_forest(
    rows: DataFrame,
    inputs: Sequence[str],
    settings: ForestConfig,
    class_sizes: dict[int, int],
) -> pa.Table:
    """Train a forest on labelled ``rows``. Return tree indices and ``Tree`` columns, with fraud rates as node values."""
    n_rows = sum(class_sizes.values())
    weights = balanced_class_weights(class_sizes) if settings.balanced else {}
    edges = bin_edges(rows, inputs, n_rows, settings.bins)
    builders = [
        ForestTreeBuilder(settings, tree_idx, edges, weights)
        for tree_idx in range(settings.n_trees)
    ]
    if settings.bins ** len(inputs) <= MAX_CELLS:
        return _side_by_side(pack_blocks(rows, inputs, edges), builders)
    return _in_step(pack_blocks(rows, inputs, edges), n_rows, builders)


class ForestTreeBuilder:
    """Builds one random forest tree level by level from ``class_counts`` histograms, without accessing rows."""

    def __init__(
        self,
        settings: ForestConfig,
        tree_idx: int,
        edges: np.ndarray,
        weights: Mapping[int, float],
    ):
        self.settings, self.edges = settings, edges
        self._weights = [weights.get(label, 1.0) for label in (0, 1)]
        self._random = np.random.default_rng([SEED, tree_idx])
        self._open(
            tree_idx, self._new_leaves(0, 0, np.zeros((2, 1), np.int64)), np.array([0])
        )

    @property
    def n_counts(self) -> int:
        """Number of counts needed for the next ``level``, or zero once the tree is complete."""
        return 2 * self.settings.bins * self.level.inputs.size

    def grow(self, counts: np.ndarray) -> None:
        """Split each active leaf to minimize weighted Gini impurity. Ties go to the first feature and bin."""
        (tree_idx, tree, features, leaves), settings = self.level, self.settings
        left_counts = (
            counts.reshape(*features.shape, 2, -1)
            .cumsum(axis=3)
            .transpose(2, 1, 0, 3)
            .reshape(2, len(leaves), -1)
        )
        right_counts = left_counts[:, :, -1:] - left_counts
        (left_weight, left_rate), (right_weight, right_rate) = self._weighed(
            left_counts
        ), self._weighed(right_counts)
        gains = (
            _safe_divide(left_weight * right_weight, left_weight + right_weight)
            * (left_rate - right_rate) ** 2
        )
        gains[
            np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0))
            < settings.min_leaf_rows
        ] = 0
        leaf_idx = np.flatnonzero(gains.max(axis=1) > LEAST_GAIN)
        split_idx = gains[leaf_idx].argmax(axis=1)
        parents = leaves[leaf_idx]
        depth = tree.depth[-1] + 1

        if depth == 1:
            tree = self._new_leaves(0, 0, left_counts[:, :, -1])
        child_counts = np.stack(
            [left_counts[:, leaf_idx, split_idx], right_counts[:, leaf_idx, split_idx]],
            axis=2,
        ).reshape(2, -1)
        children = self._new_leaves(len(tree.left), depth, child_counts)
        tree = Tree(*map(np.concatenate, zip(tree, children)))
        tree.input[parents], tree.threshold[parents] = (
            features[split_idx // settings.bins, leaf_idx],
            split_idx % settings.bins,
        )
        tree.left[parents], tree.gain[parents] = (
            children.left[::2],
            gains[leaf_idx, split_idx],
        )
        can_split = (
            child_counts.all(axis=0)
            & (children.n_rows >= 2 * settings.min_leaf_rows)
            & (depth < settings.max_depth)
        )
        self._open(tree_idx, tree, children.left[can_split])

    def nodes(self) -> pa.Table:
        """Return the nodes with thresholds as feature values. Gains are normalized so trees weigh equally in importances."""
        tree_idx = self.level.number
        tree = self.level.tree
        tree = tree._replace(
            threshold=self.edges[tree.input, tree.threshold],
            gain=_safe_divide(tree.gain, tree.gain.sum()),
        )
        return pa.table({"tree": np.full(len(tree.left), tree_idx)} | tree._asdict())

    def _open(self, tree_idx: int, tree: Tree, leaves: np.ndarray) -> None:
        """Prepare the next histogram request. Features are sampled per leaf, so ``inputs`` has one column per leaf."""
        shuffled = self._random.random((len(self.edges), len(leaves))).argsort(axis=0)
        self.level = HistogramRequest(
            tree_idx,
            tree,
            np.sort(shuffled[: math.ceil(math.sqrt(len(self.edges)))], axis=0),
            leaves,
        )

    def _new_leaves(self, first: int, depth: int, counts: np.ndarray) -> Tree:
        zeros = np.zeros(counts.shape[1], np.int64)
        fraud_rates = self._weighed(counts)[1]
        node_ids = first + np.arange(len(zeros))
        return Tree(
            zeros + depth,
            zeros,
            zeros + BINS,
            node_ids,
            fraud_rates,
            np.zeros(len(zeros)),
            counts.sum(axis=0),
        )

    def _weighed(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and weighted fraud rate for the given class counts."""
        fraud_weight = self._weights[1] * counts[1]
        total_weight = self._weights[0] * counts[0] + fraud_weight
        return total_weight, _safe_divide(fraud_weight, total_weight)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)


def class_counts(
    request: HistogramRequest,
    n_bins: int,
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    node_ids: np.ndarray,
) -> np.ndarray:
    """Sum the ``sample_counts`` of rows assigned to ``node_ids`` by candidate feature, active leaf, class and bin."""
    leaf_idx_by_node = np.full(len(request.tree.left), -1)
    leaf_idx_by_node[request.leaves] = np.arange(len(request.leaves))
    leaf_idx = pick(leaf_idx_by_node, node_ids)
    row_idx = np.flatnonzero((leaf_idx >= 0) & (sample_counts > 0))
    leaf_idx = pick(leaf_idx, row_idx)
    sample_counts = pick(sample_counts, row_idx).astype(np.int64)
    bin_offsets = (2 * leaf_idx + pick(labels, row_idx)) * n_bins
    counts = np.zeros((len(request.inputs), 2 * n_bins * len(request.leaves)), np.int64)
    for feature_counts, feature_offsets in zip(counts, request.inputs * len(labels)):
        np.add.at(
            feature_counts,
            bin_offsets + pick(bins, pick(feature_offsets, leaf_idx) + row_idx),
            sample_counts,
        )
    return counts


def _in_step(
    blocks: DataFrame, n_rows: int, builders: Sequence[ForestTreeBuilder]
) -> pa.Table:
    cached_blocks = distribute_blocks(blocks, len(builders[0].edges), n_rows).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        while active_builders := [builder for builder in builders if builder.n_counts]:
            cumulative_sizes = np.cumsum(
                [builder.n_counts for builder in active_builders]
            )
            batch_size = max(1, np.count_nonzero(cumulative_sizes <= COUNTS_PER_PASS))
            levels = [builder.level for builder in active_builders[:batch_size]]
            count_partition = partial(
                _count_blocks, levels, active_builders[0].settings.bins
            )
            for tree_idx, counts in held_sum(
                cached_blocks, count_partition, int(cumulative_sizes[batch_size - 1])
            ).items():
                builders[tree_idx].grow(counts)
    finally:
        cached_blocks.unpersist()
    return pa.concat_tables(builder.nodes() for builder in builders).combine_chunks()


def _count_blocks(
    levels: Sequence[HistogramRequest], n_bins: int, blocks: Iterable[Block]
) -> Counter:
    totals = Counter()
    for block in blocks:
        for request in levels:
            sample_counts = pick(
                DRAWS, (block.lots_for(request.number) >> np.uint64(48)).view(np.int64)
            )
            node_ids = request.tree.sift(block.bins)
            totals[request.number] += class_counts(
                request, n_bins, block.bins, block.labels, sample_counts, node_ids
            )
    return totals


def _side_by_side(blocks: DataFrame, builders: Sequence[ForestTreeBuilder]) -> pa.Table:
    n_bins = builders[0].settings.bins
    n_features = len(builders[0].edges)
    n_tasks = min(len(builders), blocks.sparkSession.sparkContext.defaultParallelism)
    shape = (2, *[n_bins] * n_features)

    def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = Block.of(batch, n_features)
            cells, sizes = np.unique(
                np.ravel_multi_index((block.labels, *block.bins), shape),
                return_counts=True,
            )
            yield pa.record_batch({"cell": cells, "n_rows": sizes})

    def grow_assigned_trees(cell_counts: pa.Table) -> pa.Table:
        cell_counts = cell_counts.sort_by("cell")
        labels, *bins = np.unravel_index(cell_counts["cell"].to_numpy(), shape)
        task_builders = builders[cell_counts["task"][0].as_py() :: n_tasks]
        sizes = cell_counts["n_rows"].to_numpy()
        return pa.concat_tables(
            grow_tree_from_groups(builder, np.array(bins, np.uint8), labels, sizes)
            for builder in task_builders
        )

    by_cell = blocks.mapInArrow(count_cells, "cell bigint, n_rows bigint").groupBy(
        "cell"
    )
    replicated_df = by_cell.agg(F.sum("n_rows").alias("n_rows")).withColumn(
        "task", F.explode(F.lit(list(range(n_tasks))))
    )
    nodes_df = (
        replicated_df.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(grow_assigned_trees, NODES)
    )
    # Downcast to save memory: deep trees have many nodes, and every scoring task loads all of them.
    compact_types = {
        "tree": "int",
        "depth": "tinyint",
        "input": "int",
        "left": "int",
        "gain": "float",
    }
    nodes_table = nodes_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in compact_types.items()}
    ).toArrow()
    return nodes_table.sort_by("tree").combine_chunks()


def grow_tree_from_groups(
    builder: ForestTreeBuilder,
    bins: np.ndarray,
    labels: np.ndarray,
    group_sizes: np.ndarray,
) -> pa.Table:
    """Grow a complete tree from row counts grouped by ``bins`` and ``labels``."""
    sample_counts = bootstrap_counts(builder.level.number, group_sizes)
    node_ids = np.zeros(len(group_sizes), np.int64)
    while builder.n_counts:
        depth = builder.level.tree.depth[-1]
        builder.grow(
            class_counts(
                builder.level,
                builder.settings.bins,
                bins,
                labels,
                sample_counts,
                node_ids,
            )
        )
        node_ids = builder.level.tree.descend(bins, node_ids, depth)
    return builder.nodes()


def bootstrap_counts(tree_idx: int, group_sizes: np.ndarray) -> np.ndarray:
    """Sample a tree's bootstrap count for each group. The sum of n per-row Poisson(1) counts is Poisson(n)."""
    return np.random.default_rng([SEED + 1, tree_idx]).poisson(group_sizes)

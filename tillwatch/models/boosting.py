"""Gradient boosting that trains multiple models with shared passes over a single binned table.

MLlib runs one Spark job per level, tree and fit: about 250,000 jobs for a search of 150 fits, regardless of cluster
size. Here the fits train in lockstep. In a single job, each task computes histograms for all fits on its blocks and
Spark aggregates them. Only the aggregates are collected to the driver, which selects the splits. The blocks remain on
the executors between jobs.

A table within ``rows_per_fitting_task`` needs no distributed aggregation. Its blocks are replicated to one task per
fit, and the fits run in parallel in a single job. Sums are exact, so both strategies produce identical trees.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.blocks import (
    Block,
    BlockFitState,
    bin_edges,
    distribute_blocks,
    pack_blocks,
)
from tillwatch.models.journal import NumberedTrees, TreeCheckpoint
from tillwatch.models.passes import Passes
from tillwatch.models.settings import FitSpec
from tillwatch.models.trees import Sapling, Tree
from tillwatch.session import get_rows_per_task
from tillwatch.workspace import materialize

NODES = "tree bigint, depth bigint, input bigint, threshold double, left bigint, value double, gain double, n_rows bigint"
# Rows-per-task multiplier, since a binned row is much smaller than a transaction with its features.
PACKING = 4
# Limits the memory used by margins in each task and by histograms on the driver.
FITS_PER_PASS = 15


def rows_per_fitting_task(spark: SparkSession) -> int:
    return PACKING * get_rows_per_task(spark)


class BinnedTable:
    """Labelled rows, binned and materialised once for all boosted fits. ``sizes`` holds counts by fold and label."""

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        sizes: Mapping[tuple[int, int], int],
    ):
        self.sizes, n_rows = sizes, sum(sizes.values())
        self.edges = bin_edges(rows, inputs, n_rows)
        self.blocks = materialize(pack_blocks(rows, inputs, self.edges))
        self.fits_one_task = n_rows <= rows_per_fitting_task(rows.sparkSession)

    def fit(
        self, fits: Sequence[FitSpec], journal_dir: str | None = None
    ) -> list[pa.Table]:
        """Train the models and return a ``NODES`` table for each. Fits of similar depth and tree count share passes.

        Multi-pass fits checkpoint their trees to ``journal_dir`` and resume from any existing checkpoint.
        """
        sorted_fits = sorted(
            dict.fromkeys(fits),
            key=lambda fit: (-fit.settings.max_depth, -fit.settings.n_trees),
        )
        if self.fits_one_task:
            node_tables = self._side_by_side(sorted_fits)
        else:
            groups = batched(sorted_fits, FITS_PER_PASS)
            node_tables = [
                nodes for group in groups for nodes in self._in_step(group, journal_dir)
            ]
        return [node_tables[sorted_fits.index(fit)] for fit in fits]

    def _prior(self, fit: FitSpec) -> float:
        """Return the weighted prior log-odds of fraud. A pseudocount of 0.5 per class keeps it finite."""
        class_counts = [0.5, 0.5]
        for (fold, label), n_rows in sorted(self.sizes.items()):
            class_counts[label] += n_rows if fold != fit.without_fold else 0
        return math.log(fit.settings.fraud_weight * class_counts[1] / class_counts[0])

    def _in_step(
        self, fits: Sequence[FitSpec], journal_dir: str | None
    ) -> list[pa.Table]:
        checkpoint = (
            TreeCheckpoint(journal_dir, fits, self.blocks, len(self.edges))
            if journal_dir
            else None
        )
        priors = list(map(self._prior, fits))
        ensembles = checkpoint.read() if checkpoint else [[] for _ in fits]
        n_rows = sum(self.sizes.values())
        blocks = distribute_blocks(self.blocks, len(self.edges), n_rows)
        with Passes(self.blocks.sparkSession, blocks, n_rows, fits, priors) as passes:
            for tree_idx in range(
                max(map(len, ensembles)), max(fit.settings.n_trees for fit in fits)
            ):
                builders = {
                    fit_idx: Sapling(fit.settings, tree_idx, len(self.edges))
                    for fit_idx, fit in enumerate(fits)
                    if tree_idx < fit.settings.n_trees
                }
                while requests := {
                    fit_idx: builder.level()
                    for fit_idx, builder in builders.items()
                    if builder.is_growing
                }:
                    for fit_idx, histograms in passes.histograms(
                        ensembles, requests
                    ).items():
                        builders[fit_idx].grow(requests[fit_idx], histograms)
                for fit_idx, builder in builders.items():
                    ensembles[fit_idx].append((tree_idx, builder.tree))
                if checkpoint:
                    checkpoint.record(ensembles)
            leaf_sizes = passes.leaf_sizes(ensembles)
        return [
            _node_table(trees, leaf_sizes[fit_idx], priors[fit_idx], self.edges)
            for fit_idx, trees in enumerate(ensembles)
        ]

    def _side_by_side(self, fits: Sequence[FitSpec]) -> list[pa.Table]:
        priors = list(map(self._prior, fits))
        edges = self.edges

        def fit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fit_idx, fit_batches in groupby(
                batches, lambda batch: batch["fit"][0].as_py()
            ):
                nodes = _fit_block(
                    Block.of(pa.Table.from_batches(fit_batches), len(edges)),
                    fits[fit_idx],
                    priors[fit_idx],
                    edges,
                )
                yield from nodes.append_column(
                    "fit", pa.repeat(fit_idx, len(nodes))
                ).to_batches()

        replicated_df = self.blocks.withColumn(
            "fit", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1)))
        )
        nodes = (
            replicated_df.repartitionById(len(fits), "fit")
            .mapInArrow(fit_partition, f"{NODES}, fit bigint")
            .toArrow()
        )
        fit_indices = nodes["fit"].to_numpy()
        return [
            nodes.drop_columns("fit").filter(fit_indices == fit_idx).combine_chunks()
            for fit_idx in range(len(fits))
        ]


def _fit_block(block: Block, fit: FitSpec, prior: float, edges: np.ndarray) -> pa.Table:
    state = BlockFitState(block, fit, prior)
    trees = []
    leaf_sizes = []
    for tree_idx in range(fit.settings.n_trees):
        builder = Sapling(fit.settings, tree_idx, len(edges))
        while builder.is_growing:
            request = builder.level(state.sizes(tree_idx, builder.tree))
            builder.grow(request, state.histograms(request))
        trees.append((tree_idx, builder.tree))
        leaf_sizes.append(state.sizes(tree_idx, builder.tree))
        state.add(builder.tree)
    return _node_table(trees, np.concatenate(leaf_sizes), prior, edges)


def _node_table(
    trees: NumberedTrees, leaf_sizes: np.ndarray, prior: float, edges: np.ndarray
) -> pa.Table:
    """Build the node table: map bins to threshold values, count rows per node and add the prior to the first tree."""
    tree_indices = np.concatenate(
        [np.full(len(tree.left), tree_idx) for tree_idx, tree in trees]
    )
    nodes = Tree(*map(np.concatenate, zip(*(tree for _, tree in trees))))
    n_rows = leaf_sizes.copy()
    first_child = np.searchsorted(tree_indices, tree_indices) + nodes.left
    for depth in reversed(range(nodes.depth.max())):
        parents = np.flatnonzero(
            (nodes.depth == depth) & (first_child != np.arange(len(tree_indices)))
        )
        n_rows[parents] = (
            n_rows[first_child[parents]] + n_rows[first_child[parents] + 1]
        )
    values = nodes.value + prior * (tree_indices == 0)
    nodes = nodes._replace(
        threshold=edges[nodes.input, nodes.threshold], value=values, n_rows=n_rows
    )
    return pa.table({"tree": tree_indices} | nodes._asdict())

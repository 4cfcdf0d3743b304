"""Run the thousands of short passes that boosting needs over blocks cached on the executors.

Each pass runs over one persisted placeholder record (*ticket*) per partition. Data locality then schedules each task on
the executor holding that partition, where it reads the blocks from ``LocalCopies``. Every pass validates its row count.
If rows are missing because an executor was lost or a task ran elsewhere, the pass is retried on the persisted blocks
and the local cache is rebuilt.
"""

import uuid
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, TaskContext
from pyspark.sql import SparkSession

from tillwatch.models.blocks import Block, BlockFitState, add_histograms
from tillwatch.models.journal import NumberedTrees
from tillwatch.models.local_copies import BlockWithScores, LocalCopies
from tillwatch.models.settings import Boosting, FitSpec
from tillwatch.models.trees import BINS, RESOLUTION, HistogramRequest, Tree
from tillwatch.operators.shared_code import SharedCode, broadcast_with_code
from tillwatch.operators.vector_sums import held_sum
from tillwatch.sources import folders

# Limit how many trees are reapplied after a local cache miss and after an executor loss, respectively.
TREES_PER_STORE = 32
TREES_PER_CHECKPOINT = 32
# Sentinel key for the row count in a pass's results, which are otherwise keyed by fit index.
N_ROWS = -1
# TCP delays small messages to a Python worker by 40 ms, longer than a pass takes. This payload size avoids the delay.
TICKET_BYTES = 1 << 20


class Passes:
    """Runs passes over persisted ``blocks`` and each fit's margins. Use as a context manager to clean up stored data."""

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD[Block],
        n_rows: int,
        fits: Sequence[FitSpec],
        priors: Sequence[float],
    ):
        self.spark = spark
        self.n_rows = n_rows
        self.fits = fits
        self._held = blocks.map(lambda block: (block, priors)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._superseded, self._checkpoint = [], None
        self._stored_trees = self._checkpointed_trees = 0
        self._copy_to(LocalCopies(uuid.uuid4()))

    def histograms(
        self,
        trees_by_fit: Sequence[NumberedTrees],
        levels: Mapping[int, HistogramRequest],
    ) -> dict[int, np.ndarray]:
        """Compute the histograms requested in ``levels``, keyed by fit index, given the trees trained so far."""
        n_trees = max(map(len, trees_by_fit))
        if n_trees - self._stored_trees >= TREES_PER_STORE:
            self._store(trees_by_fit)
        size = sum(
            2 * BINS * len(request.inputs) * len(request.leaves)
            for request in levels.values()
        )
        aggregate_partition = partial(
            _histograms_from_copies,
            self._copies,
            n_trees,
            self._reader(trees_by_fit, n_trees - 1),
            levels,
        )
        sums = held_sum(
            self._tickets,
            _get_shared_code(self.spark.sparkContext).lightened(aggregate_partition),
            size,
        )
        if sums[N_ROWS].item() != self.n_rows:
            self._store(trees_by_fit)
            sums = held_sum(
                self._held, partial(_compute_histograms, self.fits, levels), size
            )
        if self._superseded:
            self._release()
        return {
            fit_idx: (sums[fit_idx] * RESOLUTION).view(complex) for fit_idx in levels
        }

    def leaf_sizes(
        self, trees_by_fit: Sequence[NumberedTrees]
    ) -> dict[int, np.ndarray]:
        """Count the sampled rows that end in each tree node, per fit."""
        size = sum(len(tree.left) for trees in trees_by_fit for _, tree in trees)
        return held_sum(self._held, _Reader(self.fits, trees_by_fit).leaf_sizes, size)

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_: object) -> None:
        try:
            self._tickets.foreach(partial(_remove_local_copy, self._copies))
        finally:
            self._superseded += [self._held, self._tickets]
            self._release()
            self._replace_checkpoint(None)

    def _reader(self, trees_by_fit: Sequence[NumberedTrees], first: int) -> "_Reader":
        return _Reader(self.fits, [trees[first:] for trees in trees_by_fit])

    def _copy_to(self, copies: LocalCopies) -> None:
        """Set up ``copies`` to be written lazily during the next pass."""
        tickets = self._held.mapPartitionsWithIndex(
            partial(_write_local_copy, copies, self._stored_trees)
        )
        self._copies, self._tickets = copies, tickets.persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def _store(self, trees_by_fit: Sequence[NumberedTrees]) -> None:
        """Set up the persisted margins to be updated lazily during the next pass."""
        self._superseded += [self._held, self._tickets]
        n_trees = max(map(len, trees_by_fit))
        readers = self._reader(trees_by_fit, n_trees - 1), self._reader(
            trees_by_fit, self._stored_trees
        )
        update_scores = partial(
            _update_block_scores,
            self._copies,
            n_trees,
            broadcast_with_code(self.spark.sparkContext, readers),
        )
        self._held = self._held.mapPartitionsWithIndex(update_scores).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._stored_trees = n_trees
        if self._stored_trees - self._checkpointed_trees >= TREES_PER_CHECKPOINT:
            self._held.checkpoint()
            self._checkpointed_trees = self._stored_trees
        self._copy_to(self._copies.renewed())

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
        if checkpoint_dir := self._held.getCheckpointFile():
            self._replace_checkpoint(checkpoint_dir)

    def _replace_checkpoint(self, checkpoint_dir: str | None) -> None:
        if self._checkpoint not in (None, checkpoint_dir):
            fs, path = folders.resolve_hadoop_path(self.spark, self._checkpoint)
            fs.delete(path, True)
        self._checkpoint = checkpoint_dir


class _Reader(NamedTuple):
    """Executor-side operations on blocks whose margins do not yet include each fit's ``recent`` trees."""

    fits: Sequence[FitSpec]
    recent: Sequence[NumberedTrees]

    def leaf_sizes(self, blocks: Iterable[BlockWithScores]) -> Counter:
        totals = Counter()
        for block, margins in blocks:
            for fit_idx, fit in enumerate(self.fits):
                state = BlockFitState(block, fit, margins[fit_idx])
                totals[fit_idx] += np.concatenate(
                    [
                        state.sizes(*numbered_tree)
                        for numbered_tree in self.recent[fit_idx]
                    ]
                )
        return totals

    def caught_up(self, held: BlockWithScores) -> BlockWithScores:
        block, margins = held
        states = [
            BlockFitState(block, fit, fit_margins)
            for fit, fit_margins in zip(self.fits, margins)
        ]
        for state, trees in zip(states, self.recent):
            for _, tree in trees:
                state.add(tree)
        return block, [state.margins for state in states]


@lru_cache(maxsize=1)
def _get_shared_code(context: SparkContext) -> SharedCode:
    """Return one code broadcast for all fits, since workers evict broadcasts that their current task does not use."""
    return SharedCode(
        context,
        _histograms_from_copies,
        _Reader,
        LocalCopies,
        FitSpec,
        Boosting,
        HistogramRequest,
        Tree,
    )


def _update_block_scores(
    copies: LocalCopies,
    n_trees: int,
    readers: Broadcast,
    partition: int,
    blocks: Iterable[BlockWithScores],
) -> Iterable[BlockWithScores]:
    """Update margins from the local cache, which is at most one tree behind. On a miss, reapply all recent trees."""
    last_tree_reader, recent_trees_reader = readers.value
    if cached_blocks := copies.read(n_trees, partition, last_tree_reader.caught_up):
        # Drain the iterator, since Spark terminates workers that leave input unread.
        deque(blocks, maxlen=0)
        return cached_blocks
    return map(recent_trees_reader.caught_up, blocks)


def _compute_histograms(
    fits: Sequence[FitSpec],
    levels: Mapping[int, HistogramRequest],
    blocks: Iterable[BlockWithScores],
) -> dict[int, np.ndarray]:
    """Return gradient and Hessian sums in integer units of ``RESOLUTION``, along with the row count."""
    shapes = {
        fit_idx: (len(request.inputs), BINS * len(request.leaves))
        for fit_idx, request in levels.items()
    }
    totals = {fit_idx: np.zeros(shape, complex) for fit_idx, shape in shapes.items()}
    n_rows = 0
    for block, margins in blocks:
        n_rows += len(block.labels)
        states = {
            fit_idx: BlockFitState(block, fits[fit_idx], margins[fit_idx])
            for fit_idx in levels
        }
        add_histograms(
            (state, levels[fit_idx], totals[fit_idx])
            for fit_idx, state in states.items()
        )
    fixed_point_sums = {
        fit_idx: (total.view(np.float64) / RESOLUTION).astype(np.int64)
        for fit_idx, total in totals.items()
    }
    return fixed_point_sums | {N_ROWS: np.array([n_rows])}


def _write_local_copy(
    copies: LocalCopies, n_trees: int, partition: int, blocks: Iterable[BlockWithScores]
) -> list[bytes]:
    copies.write(n_trees, partition, blocks)
    return [bytes(TICKET_BYTES)]


def _remove_local_copy(copies: LocalCopies, _ticket: bytes) -> None:
    copies.remove(TaskContext.get().partitionId())


def _histograms_from_copies(
    copies: LocalCopies,
    n_trees: int,
    last: _Reader,
    levels: Mapping[int, HistogramRequest],
    tickets: Iterator[bytes],
) -> dict[int, np.ndarray]:
    """Compute histograms from the local cache while the ticket is in transit, waiting for it first if nothing is cached."""
    partition = TaskContext.get().partitionId()
    if not copies.exist(partition):
        list(tickets)
    sums = _compute_histograms(
        last.fits, levels, copies.read(n_trees, partition, last.caught_up)
    )
    list(tickets)
    return sums

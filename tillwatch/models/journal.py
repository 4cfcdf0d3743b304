"""Tree checkpoints that let an interrupted training run resume."""

import hashlib
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.models.blocks import Block
from tillwatch.models.settings import FitSpec
from tillwatch.models.trees import Tree
from tillwatch.operators.vector_sums import tree_sum
from tillwatch.sources.stores import BatchLog
from tillwatch.sources.tables import create_local_table

# Checkpoint interval. An interruption loses fewer than this many trees per fit.
TREES_PER_ENTRY = 8
ENTRY = {"fit": "int", "tree": "int"} | {
    name: "array<double>" if name in ("value", "gain") else "array<bigint>"
    for name in Tree._fields
}

NumberedTrees = Sequence[tuple[int, Tree]]


class TreeCheckpoint:
    """Stores the trees trained for ``fits`` on ``blocks``, in a subdirectory named by a fingerprint of both.

    Any number of runs can therefore share a ``checkpoint_dir``. A run never restores trees trained with different
    settings or data. The fingerprint is independent of row order and partitioning.
    """

    def __init__(
        self,
        checkpoint_dir: str,
        fits: Sequence[FitSpec],
        blocks: DataFrame,
        n_inputs: int,
    ):
        data_checksum = tree_sum(blocks, partial(_checksum, n_inputs), np.uint64)[
            0
        ].item()
        fingerprint = hashlib.sha256(
            repr((tuple(fits), data_checksum)).encode()
        ).hexdigest()
        self.fits = fits
        self.entries = BatchLog(
            blocks.sparkSession, f"{checkpoint_dir}/{fingerprint}", schema=ENTRY
        )

    def read(self) -> list[list[tuple[int, Tree]]]:
        """Load each fit's checkpointed trees in order. The result scales with model size, not row count."""
        trees_by_fit = [[] for _ in self.fits]
        for entry in self.entries.read().toArrow().sort_by("tree").to_pylist():
            trees_by_fit[entry["fit"]].append(
                (entry["tree"], Tree(*(np.array(entry[name]) for name in Tree._fields)))
            )
        return trees_by_fit

    def record(self, trees_by_fit: Sequence[NumberedTrees]) -> None:
        """Write the trees added since the last checkpoint if the batch is full or all fits are complete."""
        batch_id, batch_offset = divmod(
            max(map(len, trees_by_fit)) - 1, TREES_PER_ENTRY
        )
        is_complete = all(
            len(trees) == fit.settings.n_trees
            for fit, trees in zip(self.fits, trees_by_fit)
        )
        if is_complete or batch_offset == TREES_PER_ENTRY - 1:
            rows = [
                (fit_idx, tree_idx, *(column.tolist() for column in tree))
                for fit_idx, trees in enumerate(trees_by_fit)
                for tree_idx, tree in trees[batch_id * TREES_PER_ENTRY :]
            ]
            self.entries.append(
                batch_id,
                create_local_table(self.entries.spark, rows, ENTRY).coalesce(1),
            )


def _checksum(
    n_inputs: int, batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    total = np.zeros(1, np.uint64)
    for batch in batches:
        for block_idx in range(len(batch)):
            total += Block.of(batch.slice(block_idx, 1), n_inputs).row_hashes().sum()
    return {0: total}

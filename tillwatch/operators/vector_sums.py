"""Tree aggregation of dense vectors, summed over multiple shuffles so that no single task receives them all."""

import gc
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of vectors per key merged in a task and on the driver, respectively.
FAN_IN = 16
FINAL_FAN_IN = 4
# Up to this total unpacked size, collecting and summing the vectors is faster than a shuffle.
MAX_COLLECTED_BYTES = 96 << 20
# The C allocator retains up to twice the size of the largest block ever freed, counting only blocks under 32 MB.
KEPT_PIECE_BYTES = 30 << 20
# Environment variable that marks a Python worker as already tuned for short tasks.
SETTLED = "TILLWATCH_WORKER_SETTLED"

Summarize = Callable[[Iterable[pa.RecordBatch]], Mapping[int, np.ndarray]]
# Vector length, bitmap of the nonzero entries, and the dtype and bytes of those entries.
PackedVector = tuple[int, bytes, str, bytes]


def tree_sum(
    materialized_df: DataFrame, summarize: Summarize, dtype: type
) -> dict[int, np.ndarray]:
    """Apply ``summarize`` to each partition of ``materialized_df`` and sum the flattened vectors by key.

    Vectors with the same key must have the same length. The sums are collected to the driver, so their size must not
    depend on the row count. Keys that no partition emits are omitted.
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, vector in summarize(batches).items():
            yield pa.record_batch(
                {"key": [key], "vector": [vector.astype(dtype, copy=False).tobytes()]}
            )

    def sum_group(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(vector.as_buffer(), dtype) for vector in group["vector"]
        )
        return (
            group.select(["key", "branch"])
            .slice(0, 1)
            .append_column("vector", pa.array([total.tobytes()]))
        )

    sums = materialized_df.mapInArrow(
        summarize_partition, "key bigint, vector binary"
    ).withColumn("branch", F.spark_partition_id())
    n_branches = materialized_df.rdd.getNumPartitions()
    while n_branches > FINAL_FAN_IN:
        n_branches = math.ceil(n_branches / FAN_IN)
        grouped = sums.withColumn("branch", F.col("branch") % n_branches).groupBy(
            "key", "branch"
        )
        sums = grouped.applyInArrow(sum_group, "key bigint, branch int, vector binary")

    totals, collected = {}, sums.toArrow()
    for key, vector in zip(collected["key"].to_pylist(), collected["vector"]):
        totals[key] = totals.get(key, 0) + np.frombuffer(vector.as_buffer(), dtype)
    return totals


def held_sum(
    held: RDD, summarize: Callable[[Iterable], Mapping[int, np.ndarray]], size: int
) -> dict[int, np.ndarray]:
    """Sum int64 vectors like ``tree_sum``, optimised for many short passes. ``size`` is their length across all keys.

    Avoids query planning and file scans, packs vectors for transfer, and computes small sums in a single stage.
    """

    def summarize_partition(branch: int, items: Iterable) -> list[tuple]:
        _freeze_worker_gc()
        return [
            ((key, branch), _pack_vector(vector))
            for key, vector in summarize(items).items()
        ]

    _keep_freed_memory()
    sums = held.mapPartitionsWithIndex(summarize_partition)
    n_branches = held.getNumPartitions()
    while (
        n_tasks := min(
            n_branches, math.ceil(8 * size * n_branches / MAX_COLLECTED_BYTES)
        )
    ) > 1:
        n_branches = math.ceil(n_branches / FAN_IN)
        grouped = sums.map(partial(_rekey_by_branch, n_branches)).groupByKey(n_tasks)
        sums = grouped.mapValues(
            lambda vectors: _pack_vector(_sum_vectors(list(vectors)))
        )

    vectors_by_key = defaultdict(list)
    for (key, _), vector in sums.collect():
        vectors_by_key[key].append(vector)
    return {key: _sum_vectors(vectors) for key, vectors in vectors_by_key.items()}


def _freeze_worker_gc() -> None:
    """Freeze GC once per Python worker, since scanning all modules after each task takes longer than a short task."""
    if SETTLED not in os.environ:
        os.environ[SETTLED] = "1"
        gc.freeze()
        _keep_freed_memory()


def _keep_freed_memory() -> None:
    """Make malloc retain freed memory, since paging in a temporary array is several times slower than filling it."""
    np.empty(KEPT_PIECE_BYTES, np.uint8)


def _rekey_by_branch(n_branches: int, entry: tuple) -> tuple:
    (key, branch), vector = entry
    return (key, branch % n_branches), vector


def _pack_vector(vector: np.ndarray) -> PackedVector:
    """Encode a vector as a bitmap and downcast values, since deep-tree histograms are sparse and rarely need 64 bits."""
    is_nonzero = vector != 0
    values = vector.take(np.flatnonzero(is_nonzero))
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    return (
        vector.size,
        np.packbits(is_nonzero).tobytes(),
        dtype.str,
        values.astype(dtype).tobytes(),
    )


def _sum_vectors(vectors: Sequence[PackedVector]) -> np.ndarray:
    total = np.zeros(vectors[0][0], np.int64)
    for _, bitmap, dtype, values in vectors:
        is_nonzero = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        np.add.at(
            total,
            np.flatnonzero(is_nonzero),
            np.frombuffer(values, dtype).astype(np.int64),
        )
    return total

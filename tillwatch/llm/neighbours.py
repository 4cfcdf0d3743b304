"""Exact nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantized vectors.

Queries and candidates are partitioned into blocks, and each pair of blocks (a *tile*) is processed in one task. The
product of their int8 codes estimates every similarity, and each code's known quantization error bounds the estimation
error. Only pairs that these bounds cannot prune are rescored in double precision. Each tile emits its top k per query,
and a heap merges the results. The bounds are conservative, so no true neighbour is pruned.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import sizes_to_offsets
from tillwatch.llm.vectors import as_matrix, is_within
from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import materialize

# Vector components per block: at most 32 MB as doubles, and at least enough to justify the task overhead.
BLOCK_COMPONENTS = 4 << 20
LEAST_BLOCK_COMPONENTS = 32 << 10
CELLS_PER_BATCH = 2 << 20
MAX_INT8_CODE = 127
# Integer sums are exact in float32 up to this value, so its fast matrix multiplication can be used for int8 codes.
MAX_EXACT_FLOAT32_INT = 1 << 24
# Upper bounds on the rounding error of a cosine similarity in single and double precision.
SINGLE_ROUNDING, DOUBLE_ROUNDING = 1e-5, 1e-9
# More than this many unpruned candidates per requested neighbour indicates a dense cluster of near-duplicates.
CROWD = 32
ROWS_PER_BATCH = 10_000


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and candidates
    with the query's own id are excluded. A query with fewer than ``k`` candidates gets all of them, so the result is
    empty if either input is. Rows are dropped if the id is null, or if the vector is null, empty or all zeros or has a
    null or non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated on id and
    vector; different vectors that share an id are treated as separate queries and separate candidates.

    Nothing is broadcast or collected. Rows are assigned to blocks by a hash of id and vector, so duplicate vectors do
    not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries = _prepare_embeddings(queries)
    candidates = _prepare_embeddings(candidates)
    n_tile_rows = _n_blocks(queries, 1)
    n_tile_cols = _n_blocks(
        candidates, math.ceil(get_shuffle_partitions(spark) / n_tile_rows)
    )
    tiles = _replicate_to_tiles(queries, n_tile_rows, n_tile_cols, True).unionByName(
        _replicate_to_tiles(candidates, n_tile_cols, n_tile_rows, False)
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly instead of relying on the optimizer.
    tiles = tiles.repartition(get_shuffle_partitions(spark), "row", "column").groupBy(
        "row", "column", "dimension"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tile_top_k = tiles.applyInArrow(
        search,
        "query_id bigint, digest bigint, scores array<double>, ids array<bigint>",
    )
    sorted_by_query = tile_top_k.repartition("query_id", "digest").sortWithinPartitions(
        "query_id", "digest"
    )
    return sorted_by_query.mapInArrow(
        partial(_merge_top_k, k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


def _prepare_embeddings(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_zero = (F.array_min(vector) == 0) & (F.array_max(vector) == 0)
    valid_df = (
        df.select(F.col("vec_id").cast("bigint"), vector)
        .where(is_within(vector) & ~is_zero)
        .dropna()
    )
    return materialize(
        valid_df.distinct().withColumns(
            {"dimension": F.size(vector), "digest": F.xxhash64(*valid_df.columns)}
        )
    )


def _n_blocks(df: DataFrame, target_blocks: int) -> int:
    """Return the block count required by the size limit, raised towards ``target_blocks`` if there is enough data."""
    n_components = df.agg(F.sum("dimension")).first()[0] or 1
    return max(
        math.ceil(n_components / BLOCK_COMPONENTS),
        min(target_blocks, n_components // LEAST_BLOCK_COMPONENTS),
    )


def _replicate_to_tiles(
    df: DataFrame, n_blocks: int, n_other_blocks: int, is_query: bool
) -> DataFrame:
    """Assign each row to a block by hash and replicate it once per block on the other side of the join."""
    block_id = F.pmod("digest", F.lit(n_blocks)).cast("int")
    other_block_id = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    tile_row, tile_col = (
        (block_id, other_block_id) if is_query else (other_block_id, block_id)
    )
    return df.select(
        "*",
        tile_row.alias("row"),
        tile_col.alias("column"),
        F.lit(is_query).alias("is_query"),
    )


class _QuantizedBlock:
    """Vectors quantized to int8 ``codes``. ``errors`` holds the L2 distance from each unit vector to ``code * step``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        self.ids = ids
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
        )
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        unit_vectors = self.units(slice(None))
        self.steps = (np.abs(unit_vectors).max(axis=1) / MAX_INT8_CODE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - codes * self.steps[:, None].astype(np.float64), axis=1
        )
        self.codes = codes.astype(
            np.float32
            if vectors.shape[1] * MAX_INT8_CODE**2 < MAX_EXACT_FLOAT32_INT
            else np.float64
        )

    def units(self, rows: np.ndarray | slice) -> np.ndarray:
        return self.vectors[rows] / self.norms[rows, None]


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return one row per query with the scores and ids of its top ``k`` candidates in this tile, nearest first."""
    dimension = tile["dimension"][0].as_py()
    is_query = tile["is_query"]
    query_table = tile.filter(is_query)
    candidate_table = tile.filter(pc.invert(is_query)).sort_by("vec_id")
    queries = _QuantizedBlock(
        query_table["vec_id"].to_numpy(), as_matrix(query_table["embedding"], dimension)
    )
    vectors = as_matrix(candidate_table["embedding"], dimension)
    # Among identical vectors only the k smallest ids can be neighbours. Keep one extra in case one is the query's id.
    keep_indices = _limit_duplicates(vectors, k + 1)
    candidates = _QuantizedBlock(
        candidate_table["vec_id"].to_numpy()[keep_indices], vectors[keep_indices]
    )

    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if len(candidates.ids):
        for query_rows in batched(
            range(len(query_table)), max(1, CELLS_PER_BATCH // len(candidates.ids))
        ):
            results.append(
                _rerank_candidates(
                    queries,
                    candidates,
                    *_find_candidate_pairs(
                        queries, np.array(query_rows), candidates, k
                    ),
                    k,
                )
            )
    query_rows, scores, ids = map(np.concatenate, zip(*results))
    offsets = sizes_to_offsets(
        np.bincount(query_rows, minlength=len(query_table))
    ).astype(np.int32)
    list_columns = {
        "scores": pa.ListArray.from_arrays(offsets, scores),
        "ids": pa.ListArray.from_arrays(offsets, ids),
    }
    return pa.table(
        {"query_id": query_table["vec_id"], "digest": query_table["digest"]}
        | list_columns
    )


def _limit_duplicates(vectors: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted row indices of the first ``limit`` occurrences of each distinct vector."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_index_within_run(group_ids[order]) < limit])


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _find_candidate_pairs(
    queries: _QuantizedBlock,
    query_rows: np.ndarray,
    candidates: _QuantizedBlock,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of the pairs that could be in the top ``k`` for ``query_rows``."""
    estimates = queries.codes[query_rows] @ candidates.codes.T
    estimates *= candidates.steps
    estimates *= queries.steps[query_rows, None]
    error_bound = (
        queries.errors[query_rows]
        + (1 + queries.errors[query_rows]) * candidates.errors.max()
        + SINGLE_ROUNDING
    )
    candidate_mask = _top_k_candidate_mask(
        estimates, queries.ids[query_rows, None] != candidates.ids, error_bound, k
    )

    # Int8 codes cannot separate near-duplicates. A float64 matrix product can, and is far cheaper than scoring each pair.
    if len(
        dense_rows := np.flatnonzero(
            np.count_nonzero(candidate_mask, axis=1) > CROWD * k
        )
    ):
        dense_cols = np.flatnonzero(candidate_mask[dense_rows].any(axis=0))
        similarities = (
            queries.units(query_rows[dense_rows]) @ candidates.units(dense_cols).T
        )
        dense_cells = np.ix_(dense_rows, dense_cols)
        candidate_mask[dense_cells] = _top_k_candidate_mask(
            similarities, candidate_mask[dense_cells], DOUBLE_ROUNDING, k
        )
    batch_rows, candidate_rows = np.divmod(
        np.flatnonzero(candidate_mask), candidate_mask.shape[1]
    )
    return query_rows[batch_rows], candidate_rows


def _top_k_candidate_mask(
    estimates: np.ndarray, eligible: np.ndarray, error_bound: np.ndarray | float, k: int
) -> np.ndarray:
    """Return a mask of the ``eligible`` cells whose upper bound is at least the k-th highest lower bound in their row."""
    estimates[~eligible] = -np.inf
    kth_index = max(0, estimates.shape[1] - k)
    thresholds = (
        np.partition(estimates, kth_index, axis=1)[:, kth_index] - 2 * error_bound
    )
    return eligible & (estimates >= thresholds.astype(estimates.dtype)[:, None])


def _rerank_candidates(
    queries: _QuantizedBlock,
    candidates: _QuantizedBlock,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
    k: int,
) -> tuple:
    """Rescore pairs in double precision and return the query rows, scores and candidate ids of each query's top ``k``.

    Each dot product is summed separately, so scores are bitwise identical across tiles and identical vectors tie.
    """
    scores = np.empty(len(query_rows))
    batch_size = max(1, CELLS_PER_BATCH // queries.vectors.shape[1])
    for start in range(0, len(query_rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores[batch_slice] = (
            queries.vectors[query_rows[batch_slice]]
            * candidates.vectors[candidate_rows[batch_slice]]
        ).sum(axis=1)
    scores /= queries.norms[query_rows] * candidates.norms[candidate_rows]
    order = np.lexsort([candidate_rows, -scores, query_rows])
    top_k = order[_index_within_run(query_rows[order]) < k]
    return query_rows[top_k], scores[top_k], candidates.ids[candidate_rows[top_k]]


def _merge_top_k(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results in a streaming pass, keeping only the running top ``k`` in memory."""

    def iter_ranked_rows() -> Iterator[tuple]:
        tile_results = (row for batch in batches for row in batch.to_pylist())
        for (query_id, _), query_results in groupby(
            tile_results, itemgetter("query_id", "digest")
        ):
            top_k = []
            for row in query_results:
                top_k = list(
                    islice(
                        heapq.merge(
                            top_k, zip((-score for score in row["scores"]), row["ids"])
                        ),
                        k,
                    )
                )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
            )

    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    for rows in batched(iter_ranked_rows(), ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), schema)

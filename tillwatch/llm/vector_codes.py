"""Product quantisation (Jégou et al., 2011): compress vectors to one byte per subvector using k-means codebooks.

Iterations prune distance computations with norm-of-sum bounds (Newling and Fleuret, 2016). Each subvector stores an
upper bound on the distance to its centroid and a lower bound per group of other centroids, each tagged with the
iteration in which it was exact. All previous codebooks are retained, so a bound is relaxed by the net centroid
displacement since that iteration, which is at most the sum of the per-iteration displacements. Only groups that the
bounds cannot prune are rescanned.

All arithmetic is on integers, so codes are independent of row order and cluster configuration.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import unused_column_name
from tillwatch.llm.vectors import as_matrix, is_within
from tillwatch.operators.vector_sums import tree_sum
from tillwatch.workspace import Relay

MAX_ENTRIES = 256
ENTRIES_PER_GROUP = 32
# Bounds are stored in single precision, so they are relaxed by more than the rounding error.
BOUND_TOLERANCE = 1e-6
MAX_EXACT_DOUBLE_INT = 1 << 53


@dataclass(frozen=True)
class QuantisationConfig:
    """Settings for ``n_parts`` codebooks of ``n_entries`` centroids. Components quantise to ``floor(scale * x)``."""

    n_parts: int = 4
    n_entries: int = MAX_ENTRIES
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if not (
            self.n_parts >= 1
            and 1 <= self.n_entries <= MAX_ENTRIES
            and 0 <= self.rounds < 256
            and self.scale > 0
        ):
            raise ValueError(f"Unusable settings: {self}")


@dataclass(frozen=True)
class CompressedVectors:
    """The encoded ``rows`` and the quantised ``codebooks``, indexed by subspace, centroid and component."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def decode(self, encoded_df: DataFrame, output_col: str = "decoded") -> DataFrame:
        """Reconstruct each row's vector from its ``code`` using quantisation bin midpoints. Null codes yield null."""
        midpoints = (self.codebooks + 0.5) / self.scale

        @F.arrow_udf("array<double>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            centroid_ids = _from_binary(codes, np.uint8).reshape(-1, len(midpoints))
            vectors = midpoints[np.arange(len(midpoints)), centroid_ids]
            offsets = np.arange(len(centroid_ids) + 1, dtype=np.int32) * (
                midpoints.shape[0] * midpoints.shape[2]
            )
            return _scatter_to_non_null(
                pa.ListArray.from_arrays(offsets, vectors.ravel()), codes
            )

        return encoded_df.withColumn(output_col, decode_batch("code"))


def compress_vectors(
    df: DataFrame, settings: QuantisationConfig = QuantisationConfig()
) -> CompressedVectors:
    """Train codebooks on every ``embedding`` and add each row's ``code`` and squared ``error`` in quantised units.

    Centroids are initialised from the vectors with the lowest ``vec_id`` (nulls last, ties broken by vector), so there
    are never more centroids than rows. Each iteration assigns every subvector to its nearest centroid (lowest index on
    ties) and updates each non-empty cluster's centroid to its floored mean. Duplicate rows are all counted.

    A row is excluded and gets a null code and error if its vector is null or empty, differs from the most common
    dimension, or has a component that is null, non-finite or large enough for the error to overflow 64 bits (131,072
    or more with 64 components and the default scale). If there are no valid rows, the codebooks are empty. Existing
    ``code`` and ``error`` columns are overwritten and all others are preserved. Rows are never shuffled: each iteration
    makes one pass to store the rows with their bounds and another to sum codebook-sized vectors.
    """
    vector, dimension = _valid_vector(df, settings)
    state_col = unused_column_name(df, "state")
    seed_df = df.select("vec_id", vector.alias("vector")).dropna(subset="vector")
    seed_df = seed_df.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(
        settings.n_entries
    )
    history = [_parts(seed_df.toArrow()["vector"], dimension, settings)]

    relay = Relay(df.sparkSession)
    bounds = F.lit(None).cast("binary")
    for _ in range(settings.rounds if history[0].size else 0):
        df = relay.store(
            df.withColumn(
                state_col,
                _assign_codes(vector, bounds, np.stack(history), settings)["bounds"],
            )
        )
        bounds = F.col(state_col)
        history.append(
            _update_codebooks(
                df.select(vector.alias("vector"), bounds.alias("bounds")),
                history[-1],
                settings,
            )
        )
    df = df.withColumn(
        state_col, _assign_codes(vector, bounds, np.stack(history), settings)
    )
    encoded_df = df.withColumns(
        {name: F.col(state_col)[name] for name in ("code", "error")}
    ).drop(state_col)
    return CompressedVectors(encoded_df, history[-1], settings.scale)


def bounds_dtype(n_entries: int) -> np.dtype:
    """Return the structured dtype of the state stored per subvector between iterations."""
    group_shape = (-(-n_entries // ENTRIES_PER_GROUP),)
    assignment_fields = [("entry", "u1"), ("upper", "<f4"), ("upper_round", "u1")]
    return np.dtype(
        [
            *assignment_fields,
            ("lower", "<f4", group_shape),
            ("lower_round", "u1", group_shape),
        ]
    )


def reassign(subvectors: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> int:
    """Update ``bounds`` in place for the latest codebook in ``history`` and return the number of groups scanned.

    All-zero bounds prune nothing, so they are a valid initial state.
    """
    iteration = len(history) - 1
    codebook = history[-1]
    group_starts = np.arange(0, len(codebook), ENTRIES_PER_GROUP)
    displacement = np.linalg.norm(history - codebook, axis=2) * (1 + BOUND_TOLERANCE)
    group_displacement = np.maximum.reduceat(displacement, group_starts, axis=1)
    lower = (
        bounds["lower"]
        - group_displacement[bounds["lower_round"], np.arange(len(group_starts))]
    )
    upper = bounds["upper"] + displacement[bounds["upper_round"], bounds["entry"]]

    rows = np.flatnonzero(lower.min(axis=1) <= upper)
    squared_errors = np.square(subvectors[rows] - codebook[bounds["entry"][rows]]).sum(
        axis=1
    )
    bounds["upper"][rows], bounds["upper_round"][rows] = (
        np.sqrt(squared_errors) * (1 + BOUND_TOLERANCE),
        iteration,
    )
    needs_scan = lower[rows] <= bounds["upper"][rows, None]
    rows = rows[needs_scan.any(axis=1)]
    needs_scan = needs_scan[needs_scan.any(axis=1)]
    # If the subvector is reassigned, its previous centroid's group also needs a new bound.
    needs_scan[np.arange(len(rows)), bounds["entry"][rows] // ENTRIES_PER_GROUP] = True

    nearest, second_nearest, centroid_ids = np.full(
        (3, *needs_scan.shape), np.iinfo(np.int64).max
    )
    for group, start in enumerate(group_starts):
        scan_idx = np.flatnonzero(needs_scan[:, group])
        distances = _squared_distances(
            subvectors[rows[scan_idx]], codebook[start : start + ENTRIES_PER_GROUP]
        )
        group_best = np.arange(len(scan_idx)), distances.argmin(axis=1)
        centroid_ids[scan_idx, group], nearest[scan_idx, group] = (
            start + group_best[1],
            distances[group_best],
        )
        distances[group_best] = np.iinfo(np.int64).max
        second_nearest[scan_idx, group] = distances.min(axis=1)

    best = np.arange(len(rows)), nearest.argmin(axis=1)
    bounds["entry"][rows], bounds["upper"][rows] = centroid_ids[best], np.sqrt(
        nearest[best]
    ) * (1 + BOUND_TOLERANCE)
    nearest[best] = second_nearest[best]
    bounds["lower"][rows] = np.where(
        needs_scan, np.sqrt(nearest) * (1 - BOUND_TOLERANCE), bounds["lower"][rows]
    )
    bounds["lower_round"][rows] = np.where(
        needs_scan, iteration, bounds["lower_round"][rows]
    )
    return int(needs_scan.sum())


def _squared_distances(subvectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances, using the much faster float64 product when it is lossless."""
    subvector_sq_norms = np.square(subvectors).sum(axis=1)
    centroid_sq_norms = np.square(centroids).sum(axis=1)
    dtype = (
        np.float64
        if max(subvector_sq_norms.max(initial=0), centroid_sq_norms.max())
        < MAX_EXACT_DOUBLE_INT
        else np.int64
    )
    return (
        subvector_sq_norms[:, None]
        + centroid_sq_norms
        - 2 * (subvectors.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    )


def _valid_vector(df: DataFrame, settings: QuantisationConfig) -> tuple[Column, int]:
    """Return the embedding column with invalid vectors set to null, and the dimension of the valid vectors."""
    vector = F.col("embedding")
    length_counts = (
        df.where(is_within(vector)).groupBy(F.size(vector).alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    dimension = most_common.length if most_common else settings.n_parts
    if dimension % settings.n_parts:
        raise ValueError(
            f"Vectors of {dimension} components cannot be cut into {settings.n_parts} equal parts"
        )
    limit = 2**30 / dimension**0.5 / settings.scale
    return (
        F.when(is_within(vector, limit) & (F.size(vector) == dimension), vector),
        dimension,
    )


def _parts(
    vectors: pa.Array, dimension: int, settings: QuantisationConfig
) -> np.ndarray:
    """Quantise the non-null ``vectors`` and split them into subvectors, indexed by subspace, row and component."""
    quantised = np.floor(as_matrix(vectors, dimension) * settings.scale).astype(
        np.int64
    )
    return np.stack(np.split(quantised, settings.n_parts, axis=1))


def _assign_codes(
    vector: Column, bounds: Column, history: np.ndarray, settings: QuantisationConfig
) -> Column:
    """Return a struct of each row's new ``bounds``, ``code`` and ``error`` for the latest codebooks in ``history``."""
    _, n_parts, n_entries, subvector_dim = history.shape
    state_dtype = bounds_dtype(n_entries)

    @F.arrow_udf("bounds binary, code binary, error bigint")
    def assign_batch(vectors: pa.Array, previous_bounds: pa.Array) -> pa.Array:
        subvectors = _parts(vectors, n_parts * subvector_dim, settings)
        state = np.zeros((subvectors.shape[1], n_parts), state_dtype)
        errors = np.zeros(subvectors.shape[1], np.int64)
        if len(history) > 1:
            state[:] = _from_binary(previous_bounds, state_dtype).reshape(state.shape)
        for subspace in range(n_parts if len(state) else 0):
            reassign(subvectors[subspace], state[:, subspace], history[:, subspace])
            errors += np.square(
                subvectors[subspace]
                - history[-1, subspace, state["entry"][:, subspace]]
            ).sum(axis=1)
        fields = [_as_binary(state), _as_binary(state["entry"]), pa.array(errors)]
        return pa.StructArray.from_arrays(
            [_scatter_to_non_null(column, vectors) for column in fields],
            ["bounds", "code", "error"],
        )

    return assign_batch(vector, bounds)


def _update_codebooks(
    assigned_df: DataFrame, codebooks: np.ndarray, settings: QuantisationConfig
) -> np.ndarray:
    """Recompute each centroid as the floored mean of its subvectors, leaving empty clusters unchanged."""
    totals = tree_sum(
        assigned_df, partial(_entry_totals, codebooks.shape, settings), np.int64
    )
    totals = np.stack([totals[subspace] for subspace in range(len(codebooks))]).reshape(
        *codebooks.shape[:2], -1
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _entry_totals(
    shape: tuple[int, ...],
    settings: QuantisationConfig,
    batches: Iterable[pa.RecordBatch],
) -> dict:
    """Map each subspace to a flat array holding each centroid's subvector sum followed by its count."""
    n_parts, n_entries, subvector_dim = shape
    totals = np.zeros((n_parts, n_entries * (subvector_dim + 1)), np.int64)
    for batch in batches:
        codes = (
            _from_binary(batch["bounds"], bounds_dtype(n_entries))["entry"]
            .reshape(-1, n_parts)
            .astype(np.int64)
        )
        for total, subvectors, centroid_ids in zip(
            totals, _parts(batch["vector"], n_parts * subvector_dim, settings), codes.T
        ):
            flat_idx = centroid_ids[:, None] * (subvector_dim + 1) + np.arange(
                subvector_dim + 1
            )
            np.add.at(
                total,
                flat_idx.ravel(),
                np.column_stack([subvectors, np.ones_like(centroid_ids)]).ravel(),
            )
    return dict(enumerate(totals))


def _as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as an Arrow binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _from_binary(values: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def _scatter_to_non_null(values: pa.Array, reference: pa.Array) -> pa.Array:
    """Scatter ``values`` to the non-null positions of ``reference``, filling the rest with nulls."""
    is_null = pc.is_null(reference).to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

"""Shared helpers for embedding operators: vector validation and conversion of Arrow lists to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_within(vector: Column, limit: float = float("inf")) -> Column:
    """Check that the vector is present and holds only numbers with magnitude below ``limit``. Never returns null."""
    # Spark orders NaN above every number, so the array_max check also rejects NaN.
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(
        has_no_nulls & (F.array_min(vector) > -limit) & (F.array_max(vector) < limit),
        F.lit(False),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert the non-null ``vectors`` to rows of a float64 matrix. All must have the given ``dimension``."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dimension)

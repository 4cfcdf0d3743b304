"""Sample-based boundaries for range partitioning sort keys into numbered ranges of similar size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These limits cap the data collected to the driver and broadcast, regardless of input size.
MAX_RANGES = 500_000
MAX_SAMPLES = 4_000_000
SAMPLES_PER_RANGE = 64


def _encode_sort_keys(columns: Sequence[pa.Array]) -> np.ndarray:
    """Encode each row of non-null integers and doubles as an order-preserving byte string."""
    encoded_columns = []
    for column in columns:
        values = column.to_numpy()
        if values.dtype.kind == "f":
            bits = (values + 0.0).view(np.int64)
            values = np.where(bits < 0, bits ^ np.iinfo(np.int64).max, bits)
        encoded_columns.append(values.astype(np.int64) ^ np.iinfo(np.int64).min)
    return (
        np.column_stack(encoded_columns)
        .astype(">i8")
        .view(f"S{8 * len(encoded_columns)}")
        .ravel()
    )


@dataclass(frozen=True)
class CutPoints:
    """Broadcast range partition boundaries.

    Unlike a range shuffle, these can also assign keys absent from the data, such as a timestamp shifted by one day.
    """

    points: Broadcast

    @classmethod
    def estimate(
        cls, keys_df: DataFrame, total_rows: int, rows_per_range: int
    ) -> "CutPoints":
        """Estimate range boundaries over all columns of ``keys_df``, which has about ``total_rows`` rows.

        The number of ranges is capped at sqrt(total_rows), so a range may exceed ``rows_per_range``. The cap ensures
        that a table with one row per pair of ranges is never larger than the input.
        """
        n_ranges = max(
            1,
            min(
                math.ceil(total_rows / rows_per_range),
                math.isqrt(total_rows),
                MAX_RANGES,
            ),
        )
        n_samples = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
        sample = keys_df.sample(
            n_samples / max(total_rows, n_samples), seed=0
        ).toArrow()
        sorted_keys = np.sort(_encode_sort_keys(sample.columns))
        step = max(1, math.ceil(len(sorted_keys) / n_ranges))
        return cls(
            keys_df.sparkSession.sparkContext.broadcast(
                np.unique(sorted_keys[step::step])
            )
        )

    def range_of(self, *key_columns: Column) -> Column:
        """Return the index of the range containing the key. The index is non-decreasing in key order."""
        points = self.points

        @F.arrow_udf("int")
        def find_range_index(*columns: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(points.value, _encode_sort_keys(columns), side="right"),
                pa.int32(),
            )

        # The UDF is deterministic; the flag only stops the optimizer from re-evaluating it for each filter on it.
        return find_range_index.asNondeterministic()(*key_columns)

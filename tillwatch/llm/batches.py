"""Apply a function to whole texts inside Spark tasks, in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.rows import unused_column_name

SLICE_BYTES = 2 << 20
MEMO_BYTES = 128 << 20
# Memory overhead of a dict entry with its key and a small value, excluding the key's characters.
CACHE_ENTRY_BYTES = 150

BatchFunction = Callable[[pa.Array], Mapping[str, Sequence]]


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def add_computed_columns(
    df: DataFrame, input_col: Column, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to slices of ``input_col`` (strings or integer arrays).

    Only ``input_col`` leaves the JVM. ``batch_fn`` receives at most ``SLICE_BYTES`` per call, or a single larger value.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    @F.arrow_udf(struct)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(batch_fn, bounded_slices(batch)):
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    temp_col = unused_column_name(df, "computed")
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on one of its outputs.
    computed_df = df.withColumn(temp_col, compute_udf.asNondeterministic()(input_col))
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in struct.names}
    ).drop(temp_col)


def bounded_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split non-null strings or numeric lists into slices of about ``SLICE_BYTES``, regardless of row count."""
    if pa.types.is_nested(values.type):
        sizes = (
            pc.list_value_length(values).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    return (values[part] for part in balanced_slices(sizes, SLICE_BYTES))


def balanced_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Greedily pack consecutive items into slices of total size up to ``limit``. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


class BatchCache:
    """Memoizes a function of strings that is most efficient on batches. The whole cache is cleared when full."""

    def __init__(self, compute: Callable[[list[str]], Iterable]):
        self.compute = compute
        self.known = {}
        self.held = 0

    def __call__(self, keys: Sequence[str]) -> list:
        if self.held > MEMO_BYTES:
            self.known, self.held = {}, 0
        if missing := [key for key in dict.fromkeys(keys) if key not in self.known]:
            self.known.update(zip(missing, self.compute(missing)))
            self.held += CACHE_ENTRY_BYTES * len(missing) + 4 * sum(map(len, missing))
        return list(map(self.known.__getitem__, keys))

"""Deterministic, size-limited stratified sampling of labelled rows, for classifiers trained on a single machine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.tables import create_local_table

MAX_CLASSES = 1_000
# Oversample so that sampling variance and duplicates rarely leave a class with too few rows.
OVERSAMPLING_FACTOR = 3
HASH_RANGE = 1 << 53


def sample_per_class(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per non-null value of ``label_col``, taking those with the smallest hashes.

    Rows are filtered before the shuffle, so a task ranks only a small multiple of ``limit`` regardless of class size.
    """
    label = F.col(label_col).cast("string")
    class_sizes = (
        df.where(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    class_sizes_df = F.broadcast(
        create_local_table(
            df.sparkSession, class_sizes, {"class": "string", "class_size": "bigint"}
        )
    )
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(HASH_RANGE)) / HASH_RANGE
    sampled_df = df.join(class_sizes_df, label == F.col("class")).where(
        hash_fraction * F.col("class_size") < OVERSAMPLING_FACTOR * limit
    )
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(hash_fraction))
    return (
        sampled_df.select(df.columns)
        .distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= limit)
        .drop("rank")
    )

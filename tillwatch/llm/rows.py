"""Helpers for joining results back to documents with arbitrary extra columns and null or duplicate ids."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the key columns and the text of each document."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results_df`` and add the columns ``build_columns`` derives from the matched row (null if unmatched).

    ``results_df`` must have at most one row per document key. Pass a materialized table so that Spark knows its size:
    it then broadcasts a small one, and otherwise shuffles the documents once and splits skewed partitions.
    """
    result_col = unused_column_name(docs, "found")
    hash_col = unused_column_name(docs, "text_hash")
    hashed_df = docs.withColumn(hash_col, F.xxhash64(F.col("text").cast("string")))
    join_condition = (F.col(hash_col) == F.col(result_col)["text_hash"]) & F.col(
        "doc_id"
    ).eqNullSafe(F.col(result_col)["doc_id"])
    joined_df = hashed_df.join(
        results_df.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        result_col, hash_col
    )

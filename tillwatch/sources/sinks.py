"""Writers that overwrite existing output and read it back, so that callers avoid recomputing it."""

from pyspark.sql import DataFrame

# Include a header and keep microsecond precision in timestamps.
CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "escape": '"',
}


def parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for double columns.

    Derived doubles rarely repeat, so dictionary encoding only slows down writes of wide tables.
    """
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }


def store_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.options(**parquet_options(rows)).parquet(
        path, mode="overwrite", compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_csv(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).options(**CSV_OPTIONS).csv(path)


def store_json(rows: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON Lines, including null fields."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)

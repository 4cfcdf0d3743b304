"""Database backends for ingested records. Tables are append-only and created on first write."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.schemas import quote_identifier

MAX_JDBC_CONNECTIONS = 16


class Database(Protocol):
    def append(self, table: str, df: DataFrame) -> None: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class FolderDatabase:
    """A database with one Parquet directory per table. Schemas are merged on read; new columns are null in old rows."""

    spark: SparkSession
    folder: str

    def append(self, table: str, df: DataFrame) -> None:
        df.write.parquet(self._path(table), mode="append")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table), mergeSchema=True)

    def _path(self, table: str) -> str:
        return f"{self.folder}/table-{quote(table, safe='')}.parquet"


@dataclass(frozen=True)
class CatalogDatabase:
    """An existing database in the session's catalog."""

    spark: SparkSession
    name: str

    def append(self, table: str, df: DataFrame) -> None:
        df.write.saveAsTable(f"{self.name}.{quote_identifier(table)}", mode="append")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{quote_identifier(table)}")


@dataclass(frozen=True)
class JdbcDatabase:
    """An external SQL database such as MySQL. Its JDBC driver must be on Spark's classpath."""

    spark: SparkSession
    url: str

    def append(self, table: str, df: DataFrame) -> None:
        df.write.option("numPartitions", MAX_JDBC_CONNECTIONS).jdbc(
            self.url, self._checked(table), mode="append"
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, self._checked(table))

    @staticmethod
    def _checked(table: str) -> str:
        """Validate a table name to prevent SQL injection: it may come from a file name, and JDBC does not escape it."""
        if not table.isidentifier():
            raise ValueError(f"Not a plain table name: {table!r}")
        return table


def open_database(spark: SparkSession, location: str) -> Database:
    """Open a database from a JDBC URL, a directory path (anything with a slash) or a catalog database name."""
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location)
    return (
        FolderDatabase(spark, location)
        if "/" in location
        else CatalogDatabase(spark, location)
    )

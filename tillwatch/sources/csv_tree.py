"""Read directory trees of delivered CSV files whose headers may differ.

Spark's CSV reader applies one column order to all files. This module pairs each record with its own file's header
instead, so files with different schemas can be loaded together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.parsing import PARSERS
from tillwatch.session import run_concurrently
from tillwatch.sources.csv_records import (
    cut_between_records,
    parse_csv_contents,
    read_large_csv_files,
    is_spark_readable,
)
from tillwatch.sources.databases import Database
from tillwatch.sources.file_tree import FileTree, file_name
from tillwatch.sources.schemas import Schema
from tillwatch.workspace import materialize

SUFFIX = ".csv"
# Limits the number of (table, column) pairs that one ingestion collects to the driver.
MAX_COLUMNS = 100_000
# Files up to this size are read as a single value, which avoids listing many small files on the driver.
WHOLE_FILE_BYTES = PIECE_BYTES = 16 << 20


def _get_field_by_header(name: str) -> Column:
    """Return the field whose header exactly matches ``name``, or null if it is empty or missing."""
    position = F.array_position("header", name).cast("int")
    return F.nullif(F.get("fields", position - 1), F.lit(""))


def extract_table_name(file_path: Column) -> Column:
    """Return the file name up to the first ``.csv`` as the table name, or null if it does not end in ``.csv``."""
    return F.when(
        file_path.endswith(SUFFIX), F.substring_index(file_name(file_path), SUFFIX, 1)
    )


@dataclass(frozen=True)
class CsvTree:
    """Reader for the ``.csv`` files in a directory tree."""

    tree: FileTree

    def named(self, name: str) -> "CsvTree":
        return CsvTree(self.tree.where(file_name(F.col("file_path")) == name))

    def of_table(self, table: str) -> "CsvTree":
        return CsvTree(self.tree.where(extract_table_name(F.col("file_path")) == table))

    def records(self) -> DataFrame:
        """Return one row per record, with ``file_path``, ``header``, ``place`` (record index) and ``fields``.

        Rows with a null ``place`` carry only a header. Memory use is bounded regardless of file size.

        Spark's readers cannot open names that contain a colon or start with a dot or an underscore. A single task
        splits each such file at record boundaries, and the chunks are parsed in parallel.
        """
        tree = self.tree.where(F.col("file_path").endswith(SUFFIX))
        is_large = F.col("size") > WHOLE_FILE_BYTES
        is_readable = is_spark_readable(F.col("file_path"))
        large_files = tree.files.where(is_large).select("file_path", is_readable)
        readable_by_path = (
            dict(large_files.collect()) if tree.largest > WHOLE_FILE_BYTES else {}
        )
        chunks = tree.where(~(is_large & is_readable)).contents(
            partial(cut_between_records, PIECE_BYTES)
        )
        if not all(readable_by_path.values()):
            chunks = chunks.repartition(tree.n_tasks, "file_path", "start")
        records = parse_csv_contents(chunks)
        if paths := list(filter(readable_by_path.get, readable_by_path)):
            return records.union(
                read_large_csv_files(records.sparkSession, tree.root, paths)
            )
        return records

    def typed_records(
        self, schema: Schema, strict: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Parse records into ``schema``, adding ``file_path``, ``readable`` and the raw columns listed in ``keep``.

        A value that fails to parse becomes null and sets ``readable`` to false. With ``strict``, a malformed
        timestamp fails the job instead.
        """
        records = self.records().where("place IS NOT NULL")
        raw_df = records.select(
            "*",
            *(
                F.trim(_get_field_by_header(name)).alias(f"{name}_text")
                for name in schema
            ),
        )
        typed_df = raw_df.withColumns(
            {
                name: PARSERS[dtype](F.col(f"{name}_text"))
                for name, dtype in schema.items()
            }
        )
        is_malformed = {
            name: F.expr(f"{name} IS NULL AND coalesce({name}_text, '') != ''")
            for name in schema
        }
        if strict:
            for name in (
                name for name, dtype in schema.items() if dtype == "timestamp_ntz"
            ):
                error_message = F.format_string(
                    f"Unreadable {name} '%s' in %s", f"{name}_text", "file_path"
                )
                typed_df = typed_df.where(
                    F.when(is_malformed[name], F.raise_error(error_message)).otherwise(
                        True
                    )
                )
        return typed_df.select(
            "file_path",
            *keep,
            *schema,
            (~reduce(or_, is_malformed.values())).alias("readable"),
        )

    def ingest(self, database: Database) -> list[str]:
        """Append each file's records, as strings, to the table derived from its name. Return the table names."""
        df = self.records().select(
            extract_table_name(F.col("file_path")).alias("table"),
            "header",
            "place",
            "fields",
        )
        records = materialize(df.sortWithinPartitions("table"))
        headers = (
            records.select("table", "header")
            .distinct()
            .select("table", F.posexplode("header"))
        )
        columns = (
            headers.groupBy("table", "col")
            .agg(F.min("pos").alias("pos"))
            .orderBy("pos", "col")
        )

        table_columns = {}
        for name, column, _ in columns.limit(MAX_COLUMNS + 1).collect():
            table_columns.setdefault(name, []).append(column)
        if sum(map(len, table_columns.values())) > MAX_COLUMNS:
            raise ValueError(
                f"Over {MAX_COLUMNS} columns under {self.tree.root}; do some files lack a header?"
            )

        def append_to_table(name: str) -> None:
            table_df = records.where((F.col("table") == name) & F.isnotnull("place"))
            database.append(
                name,
                table_df.select(
                    *(_get_field_by_header(c).alias(c) for c in table_columns[name])
                ),
            )

        run_concurrently(
            records.sparkSession,
            [partial(append_to_table, name) for name in table_columns],
        )
        return list(table_columns)

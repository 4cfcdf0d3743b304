"""Parse CSV files into string arrays, pairing each record with the header of its source file.

Small files are parsed in memory. Large files are streamed through Spark's built-in readers and split across tasks,
unless a quoted field contains a line break. Large files that Spark cannot open are split into small chunks.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.parsing import CSV_QUOTED_PATTERN, ends_inside_quotes
from tillwatch.sources import folders
from tillwatch.workspace import materialize

# A field may start with a quoted section, which can contain commas, line breaks and escaped (doubled) quotes.
FIELD = rf"(?:{CSV_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
GLOB_SIGN = re.compile(r"[][{}*?\\]")

# Matches a complete record: its quotes are closed and its line is terminated, so further input cannot change it.
CLOSED_FIELD = rf'(?:{CSV_QUOTED_PATTERN}|(?!"))[^,\n]*+'
CLOSED_RECORD = rf"(?:\r?\n)*+{CLOSED_FIELD}(?:,{CLOSED_FIELD})*+\n"
NEXT_RECORD = re.compile(CLOSED_RECORD.encode())
HEADER = re.compile(f"(?:\ufeff)?+{CLOSED_RECORD}".encode())
MAX_RECORD_BYTES = 128 << 20


def cut_between_records(
    piece_bytes: int, file: BinaryIO
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(record_offset, chunk)`` pairs. Each chunk is the header plus about ``piece_bytes`` of whole records."""
    header = b""
    record_offset = 0
    buffer = file.read(piece_bytes)
    while next_block := file.read(piece_bytes):
        if not header and (match := HEADER.match(buffer)):
            header, buffer = match[0], buffer[match.end() :]
        end = n_records = 0
        while header and (match := NEXT_RECORD.match(buffer, end)):
            end, n_records = match.end(), n_records + 1
        if n_records:
            yield record_offset, header + buffer[:end]
        if len(buffer) - end > MAX_RECORD_BYTES:
            raise ValueError(
                f"The record {buffer[end : end + 80]!r} is too long; is a quote never closed?"
            )
        record_offset = record_offset + n_records
        buffer = buffer[end:] + next_block
    yield record_offset, header + buffer


def parse_csv_contents(chunks: DataFrame) -> DataFrame:
    """Parse chunks into one row per record, with ``file_path``, ``header``, ``place`` (record index) and ``fields``.

    A chunk with no records produces a single row with a null ``place``.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "")
    with_lines = chunks.withColumn(
        "lines", F.array_remove(F.regexp_extract_all(text, F.lit(RECORD)), "")
    )
    with_header = with_lines.withColumn("header", _fields(F.get("lines", 0)))
    lines = with_header.select(
        "*",
        F.posexplode_outer(F.slice("lines", 2, F.size("lines"))).alias("place", "line"),
    )
    return lines.select(
        "file_path",
        "header",
        F.expr("start + place AS place"),
        _fields(F.col("line")).alias("fields"),
    )


def is_spark_readable(file_path: Column) -> Column:
    return ~file_path.rlike(r":|(?:\A|/)[._][^/]*\z")


def read_large_csv_files(
    spark: SparkSession, root: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read files under ``root`` with Spark's built-in readers, returning the same schema as ``parse_csv_contents``.

    The paths must satisfy ``is_spark_readable``. Header rows have a null ``place``.
    """
    file_stats = (
        _read_lines(spark, root, file_paths)
        .groupBy("file_path")
        .agg(
            F.bool_or(ends_inside_quotes(F.col("line"))).alias("is_tangled"),
            F.min_by("line", "order").alias("first"),
        )
    )
    # Only a path and a column count per file are collected to the driver, less than Spark's own file listing holds.
    width = F.when(~ends_inside_quotes(F.col("first")), F.size(_fields(F.col("first"))))
    multiline_widths = dict(
        file_stats.where("is_tangled").select("file_path", width).collect()
    )
    dfs = (
        [_read_multiline_records(spark, root, multiline_widths)]
        if multiline_widths
        else []
    )
    if splittable := [path for path in file_paths if path not in multiline_widths]:
        dfs.append(
            _read_lines(spark, root, splittable).select(
                "file_path", "order", _fields(F.col("line")).alias("fields")
            )
        )
    return _add_record_numbers(materialize(reduce(DataFrame.union, dfs)))


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{CSV_QUOTED_PATTERN}\z"), unescaped).otherwise(
            field
        )

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({FIELD}),")),
        unquote,
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ","))


def _read_lines(spark: SparkSession, root: str, file_paths: Sequence[str]) -> DataFrame:
    lines = spark.read.text(_escape_glob_paths(root, file_paths), lineSep="\n").where(
        ~F.col("value").isin("", "\r")
    )
    return lines.select(
        *_origin(spark, root), _strip_trailing_cr(F.col("value")).alias("line")
    )


def _read_multiline_records(
    spark: SparkSession, root: str, widths: dict[str, int | None]
) -> DataFrame:
    """Read multiline CSV files. ``widths`` maps each path to its column count, or None if its header is multiline."""

    def read_csv(file_paths: Sequence[str], schema: str | None = None) -> DataFrame:
        return spark.read.csv(
            _escape_glob_paths(root, file_paths),
            schema,
            escape='"',
            multiLine=True,
            lineSep="\n",
        )

    max_width = max(
        width or len(read_csv([path]).columns) for path, width in widths.items()
    )
    df = read_csv(
        list(widths), ", ".join(f"field_{i} string" for i in range(max_width))
    )
    is_blank_line = F.array_compact(F.array(df.columns)) == F.array(F.lit("\r"))
    fields = F.transform(
        F.array(df.columns),
        lambda field: _strip_trailing_cr(F.coalesce(field, F.lit(""))),
    )
    return df.where(~is_blank_line | F.isnull("field_0")).select(
        *_origin(spark, root), fields.alias("fields")
    )


def _add_record_numbers(records: DataFrame) -> DataFrame:
    """Number each file's records across input splits and attach its header. Only per-split aggregates are shuffled."""
    records = records.select("file_path", "order.*", "fields")
    splits = records.groupBy("file_path", "start").agg(
        F.count("*").alias("size"),
        F.min("row").alias("first_row"),
        F.min_by("fields", "row").alias("first"),
    )
    file_window = Window.partitionBy("file_path").orderBy("start")
    offset = F.sum("size").over(file_window) - F.col("size") - F.col("first_row") - 1
    # Spark's CSV reader pads every header to the widest one, so trailing empty names must be trimmed.
    header = F.first("first").over(file_window)
    header_width = F.array_max(
        F.transform("header", lambda name, i: F.when(name != "", i + 1).otherwise(1))
    )
    splits = splits.select(
        "file_path", "start", offset.alias("shift"), header.alias("header")
    )
    splits = materialize(
        splits.withColumn("header", F.slice("header", 1, header_width))
    )
    with_offsets = records.join(splits, ["file_path", "start"])
    return with_offsets.select(
        "file_path", "header", F.expr("nullif(row + shift, -1) AS place"), "fields"
    )


def _origin(spark: SparkSession, root: str) -> list[Column]:
    """Return columns for a row's source ``file_path`` (relative to ``root``) and its sort ``order`` in that file."""
    fs, hadoop_path = folders.resolve_hadoop_path(spark, root)
    base_path = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:]+:(//[^/]*)?", "")
    path = F.substr(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))),
        F.lit(len(base_path) + 2),
    )
    order = F.struct(
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )
    return [path.alias("file_path"), order.alias("order")]


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _escape_glob_paths(root: str, file_paths: Sequence[str]) -> list[str]:
    return [GLOB_SIGN.sub(r"\\\g<0>", f"{root}/{path}") for path in file_paths]

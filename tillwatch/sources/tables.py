"""Read input tables from CSV or Parquet and cast them to their declared schemas."""

import posixpath
from collections.abc import Iterable, Sequence
from functools import cached_property, lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.parsing import ends_inside_quotes
from tillwatch.sources import folders, schemas
from tillwatch.sources.columns import require_columns
from tillwatch.sources.schemas import Schema, quote_identifier

EXTENSIONS = (".parquet", ".csv")
FILE_VERSION = ("path", "length", "modificationTime")


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    filled: Sequence[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a file or directory as CSV or Parquet, based on its case-insensitive extension.

    With a ``schema``, columns are selected by name and cast, and NaN becomes null. A value that cannot be cast, such
    as a malformed timestamp, fails the job. Without a schema, CSV types are inferred. Rows with a null in any of the
    ``filled`` columns are filtered out during the scan.

    CSV files with quoted line breaks are not splittable. If ``multi_line`` is None, an initial scan detects them, and
    its result is cached until the files change. All other files are split across tasks.
    """
    extension = posixpath.splitext(path.rstrip("/"))[1].lower()
    if extension == ".parquet":
        df = spark.read.parquet(path)
    elif extension == ".csv":
        df = _read_csv(spark, path, schema is None, multi_line)
    else:
        raise ValueError(
            f"Cannot read {path}: the extension must be one of {', '.join(EXTENSIONS)}"
        )
    if schema is None:
        return _drop_null_rows(df, filled)
    require_columns(schema, df.columns, f"columns in {path}")
    source_types = dict(df.dtypes)
    cast_exprs = (
        _build_cast_expr(quote_identifier(name), source_types[name], dtype)
        for name, dtype in schema.items()
    )
    return _drop_null_rows(_drop_null_rows(df, filled).selectExpr(*cast_exprs), filled)


def _drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.where, map(F.isnotnull, columns), df)


def _read_csv(
    spark: SparkSession, path: str, infer_schema: bool, multi_line: bool | None
) -> DataFrame:
    def read(use_multiline: bool, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.options(header=True, escape='"', enforceSchema=False)
        return reader.csv(
            path, schema, inferSchema=infer_schema, multiLine=use_multiline
        )

    if multi_line is not None:
        return read(multi_line)
    files = spark.read.load(path, "binaryFile")
    multiline_paths = _find_multiline_files(
        spark, path, files.agg(F.bit_xor(F.xxhash64(*FILE_VERSION))).first()[0]
    )
    if not multiline_paths:
        return read(False)
    # Spark pushes file path filters down to the file listing, so each reader opens only its own files.
    is_multiline = F.col("_metadata.file_path").isin(*multiline_paths)
    multiline_df = read(True)
    return multiline_df.where(is_multiline).union(
        read(False, multiline_df.schema).where(~is_multiline)
    )


@lru_cache
def _find_multiline_files(
    spark: SparkSession, path: str, version: int | None
) -> tuple[str, ...]:
    """Return the files with quoted line breaks. ``version`` only serves to invalidate the cache when files change."""
    lines = spark.read.text(path).where(ends_inside_quotes(F.col("value")))
    return tuple(
        file for (file,) in lines.select("_metadata.file_path").distinct().collect()
    )


def _build_cast_expr(column: str, source_type: str, target_type: str) -> str:
    if target_type == "double":
        return f"nanvl(DOUBLE({column}), NULL) AS {column}"
    if target_type in ("bigint", "int") and source_type == "string":
        # pandas exports integer columns that contain nulls as floats, e.g. 7.0.
        return (
            f"CAST(regexp_replace({column}, '[.]0+$', '') AS {target_type}) AS {column}"
        )
    return f"CAST({column} AS {target_type}) AS {column}"


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the query plan, so reading it launches no tasks."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class Tables:
    """The input tables in a data directory, each stored as ``<name>.parquet`` or ``<name>.csv``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        default_path = f"{self.folder}/{name}.parquet"
        if folders.exists(self.spark, default_path):
            return default_path
        for entry in folders.list_folder(self.spark, self.folder):
            stem, extension = posixpath.splitext(entry)
            if stem == name and extension.lower() in EXTENSIONS:
                return f"{self.folder}/{entry}"
        raise FileNotFoundError(f"No table {name} in {self.folder}")

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    @cached_property
    def card_transactions(self) -> DataFrame:
        """The labelled history, one row per transaction."""
        return self._read("card_transactions", schemas.LABELLED_TRANSACTIONS)

    @cached_property
    def new_transactions(self) -> DataFrame:
        """The unlabelled batch as delivered, including duplicates."""
        return self._read("new_transactions", schemas.TRANSACTIONS)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        return self._read("customer_profiles", schemas.CUSTOMER_PROFILES)

    @cached_property
    def terminal_profiles(self) -> DataFrame:
        return self._read("terminal_profiles", schemas.TERMINAL_PROFILES)

    @cached_property
    def gateway_messages(self) -> DataFrame:
        return self._read("gateway_messages", schemas.GATEWAY_MESSAGES)

    @cached_property
    def landing_files(self) -> DataFrame:
        """An archived directory tree of delivered files, one row per file."""
        return self._read("landing_files", schemas.LANDING_FILES)

    @cached_property
    def model_scores(self) -> DataFrame:
        return self._read("model_scores", schemas.MODEL_SCORES)

    @cached_property
    def known_scores(self) -> DataFrame:
        """The rows of ``model_scores`` with a non-null score."""
        return read_table(
            self.spark,
            self.path("model_scores"),
            schemas.MODEL_SCORES,
            filled=["score"],
        )

    @cached_property
    def label_times(self) -> DataFrame:
        """Label report timestamps, with zero or more rows per transaction."""
        return self._read("label_times", schemas.LABEL_TIMES)

    @cached_property
    def model_runs(self) -> DataFrame:
        return self._read("model_runs", schemas.MODEL_RUNS)

    @cached_property
    def feature_catalog(self) -> DataFrame:
        return self._read("feature_catalog", schemas.FEATURE_CATALOG)

"""Jobs that ingest delivered files and raw gateway messages into tables."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.profiling import text_profile
from tillwatch.session import run_concurrently, clone_session_with_conf
from tillwatch.sources import schemas
from tillwatch.sources.csv_tree import CsvTree
from tillwatch.sources.databases import open_database
from tillwatch.sources.deliveries import reconcile
from tillwatch.sources.file_tree import FileTree, extract_archive
from tillwatch.sources.messages import check_messages, rejected, with_status
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.tables import Tables, create_local_table
from tillwatch.workspace import materialize, new_folder_path


def _resolve_csv_tree(spark: SparkSession, data_dir: str, root: str | None) -> CsvTree:
    """Return the CSV tree under ``root``, extracting ``landing_files`` to a new directory if ``root`` is None."""
    if root is None:
        extract_archive(
            Tables(spark, data_dir).landing_files,
            root := new_folder_path(spark, "landing"),
        )
    return CsvTree(FileTree.walk(spark, root))


def ingest_csv_tree(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Append each delivered CSV file to the table named after it and profile column completeness."""
    # Header names that differ only in case are different columns.
    case_sensitive_spark = clone_session_with_conf(
        spark, "spark.sql.caseSensitive", True
    )
    target_db = open_database(
        case_sensitive_spark, database or new_folder_path(spark, "database")
    )
    metric_types = dict.fromkeys(
        ("n_rows", "n_filled", "n_distinct", "n_chars"), "bigint"
    )

    def profile_table(table: str) -> list[Row]:
        return (
            text_profile(target_db.read(table))
            .select(F.lit(table), "column_name", *metric_types)
            .collect()
        )

    tables = _resolve_csv_tree(case_sensitive_spark, data_dir, root).ingest(target_db)
    column_profiles = chain.from_iterable(
        run_concurrently(
            case_sensitive_spark, [partial(profile_table, table) for table in tables]
        )
    )
    return create_local_table(
        spark,
        column_profiles,
        {"table_name": "string", "column_name": "string"} | metric_types,
    )


def append_csv_to_table(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table: str = "terminal_profiles",
    root: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Append the delivered terminal profiles to a typed table ``loads`` times, and count the copies of each row.

    Appends do not deduplicate, so the counts expose duplicates from repeated deliveries and reruns.
    """
    target_db = open_database(spark, database or new_folder_path(spark, "database"))
    files = _resolve_csv_tree(spark, data_dir, root).named("terminal_profiles.csv")
    records = files.typed_records(schemas.TERMINAL_PROFILES)
    for _ in range(loads):
        target_db.append(table, records.select(*schemas.TERMINAL_PROFILES))
    return (
        target_db.read(table)
        .groupBy(*schemas.TERMINAL_PROFILES)
        .agg(F.count("*").alias("n_copies"))
    )


def load_transactions_csv(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the delivered transaction files into typed rows and flag malformed records.

    With ``strict``, an unparseable timestamp fails the job.
    """
    files = _resolve_csv_tree(spark, data_dir, root).named("card_tx.csv")
    return files.typed_records(schemas.LABELLED_TRANSACTIONS, strict)


def reconcile_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Build a clean history from the delivered transaction files and reconcile every file and record."""
    return reconcile(
        _resolve_csv_tree(spark, data_dir, root),
        output_dir or new_folder_path(spark, "deliveries"),
    )


def validate_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a status to each gateway message, parse valid messages and quarantine invalid ones unchanged."""
    output_dir = output_dir or new_folder_path(spark, "validation")
    checked_messages = materialize(
        check_messages(Tables(spark, data_dir).gateway_messages)
    )
    store_parquet(rejected(checked_messages), f"{output_dir}/quarantine.parquet")
    return with_status(checked_messages).select(
        "message_id", "status", *schemas.TRANSACTIONS
    )

"""Load delivered transaction files into a deduplicated history and reconcile record counts per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.csv_tree import CsvTree, extract_table_name
from tillwatch.sources.schemas import LABELLED_TRANSACTIONS
from tillwatch.sources.sinks import store_parquet
from tillwatch.workspace import materialize

TABLE = "card_tx"
IS_VALID_RECORD = "readable AND transaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL"


def reconcile(deliveries: CsvTree, output_dir: str) -> DataFrame:
    """Write ``history.parquet`` and ``quarantine.parquet``, and return a per-file reconciliation report.

    Valid records are deduplicated by transaction ID, keeping the first by file path and record index. Rejected
    records are quarantined with their raw fields. Both tables are rebuilt from the input files alone, so reruns are
    idempotent.
    """
    typed_df = deliveries.of_table(TABLE).typed_records(
        LABELLED_TRANSACTIONS, keep=["place", "header", "fields"]
    )
    raw_if_invalid = F.when(~F.expr(IS_VALID_RECORD), F.struct("header", "fields"))
    records = materialize(
        typed_df.select(
            "file_path", "place", *LABELLED_TRANSACTIONS, raw_if_invalid.alias("raw")
        )
    )
    rejected_df = records.where("raw IS NOT NULL").select("*", "raw.*").drop("raw")
    store_parquet(rejected_df, f"{output_dir}/quarantine.parquet")
    first_record = F.min(F.struct("file_path", "place", *LABELLED_TRANSACTIONS)).alias(
        "first"
    )
    deduped_df = (
        records.where("raw IS NULL")
        .groupBy("transaction_id")
        .agg(first_record)
        .select("first.*")
    )
    history = store_parquet(
        deduped_df.select(*LABELLED_TRANSACTIONS, "file_path"),
        f"{output_dir}/history.parquet",
    )

    read_stats = records.groupBy("file_path").agg(
        F.count("*").alias("n_records"), F.count("raw").alias("n_rejected")
    )
    load_stats = history.groupBy("file_path").agg(
        F.count("*").alias("n_loaded"), F.sum("tx_amount").alias("loaded_amount")
    )
    report = (
        deliveries.tree.files.join(read_stats, "file_path", "left")
        .join(load_stats, "file_path", "left")
        .fillna(0)
    )
    return report.select(
        "file_path",
        extract_table_name(F.col("file_path")).eqNullSafe(TABLE).alias("taken"),
        "n_records",
        "n_rejected",
        F.expr("n_records - n_rejected - n_loaded AS n_duplicates"),
        "n_loaded",
        "loaded_amount",
    )

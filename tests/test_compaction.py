"""Test that compaction keeps each row exactly once, bounds the file count and deletes only the current run's files."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, column, make_transactions, stopping_before
from tillwatch.sources import folders, stores
from tillwatch.sources.stores import KeyedTable, PartitionedLog

DAY = 86_400


def list_data_files(directory) -> set[str]:
    return {
        str(path)
        for path in directory.rglob("*")
        if path.is_file() and path.suffix != ".crc"
    }


def test_keyed_table_retains_two_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), "id")
    for version in range(6):
        table.create(spark.range(3, numPartitions=1).withColumn("value", F.lit(-1)))
        table.upsert(spark.sql(f"SELECT {version % 2}L AS id, {version} AS value"))
    batch_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
    )
    assert batch_dirs == [
        "changes/batch=4",
        "changes/batch=5",
        "snapshots/batch=3",
        "snapshots/batch=5",
    ]
    assert column(table.read(), "value", "id") == [4, 5, -1]
    assert column(table.read(before=5), "value", "id") == [4, 3, -1]


def test_partitioned_log_compacts_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "BATCHES_PER_FOLD", 2)
    df = make_transactions(
        spark, [{"customer_id": customer_id} for customer_id in (1, 1, 2, 1, 1, 1, 1)]
    )
    log = PartitionedLog(spark, str(tmp_path), dict(df.dtypes), F.col("customer_id"))
    for batch_id in range(-1, 6):
        log.append(batch_id, df.where(F.col("transaction_id") == batch_id + 2))
        log.compact_if_due(before=batch_id)
    with stopping_before("_folds/5"):
        log.compact_if_due(before=6)
    assert_same_rows(log.read(df, before=6), df)
    log.compact_if_due(before=6)
    log.append(5, df)
    assert_same_rows(log.read(df, before=6), df)
    partition_dirs = sorted(
        str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("*.parquet")
    )
    assert (
        partition_dirs == ["batch=-1/part=1", "folded/1/part=2", "folded/5/part=1"]
        and not (tmp_path / "_folds/3").exists()
    )
    assert len(log.read(df.where("customer_id = 2"), before=6).inputFiles()) == 1
    with pytest.raises(ValueError, match="no longer"):
        log.read(df, before=5)


def test_partitioned_log_skips_but_retains_compacted_batches_from_previous_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "BATCHES_PER_FOLD", 2)
    df = make_transactions(spark, [{}, {}])
    log = PartitionedLog(spark, str(tmp_path), dict(df.dtypes), F.col("customer_id"))
    log.append(0, df.where("transaction_id = 1"))
    previous_run_files = list_data_files(tmp_path)
    monkeypatch.setattr(folders, "_claimed", set())
    log.append(1, df.where("transaction_id = 2"))
    log.compact_if_due(before=2)
    assert (
        previous_run_files <= list_data_files(tmp_path)
        and not (tmp_path / "batch=1").exists()
    )
    assert_same_rows(log.read(df, before=2), df)

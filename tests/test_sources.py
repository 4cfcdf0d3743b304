"""Tests for readers, stores and the shared workspace."""

from datetime import datetime
from types import SimpleNamespace
from unittest.mock import MagicMock

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_transactions
from tillwatch.session import run_concurrently, setting
from tillwatch.sources import folders, schemas, stores
from tillwatch.sources.columns import MissingColumnsError
from tillwatch.sources.databases import open_database
from tillwatch.sources.sinks import store_csv
from tillwatch.sources.stores import BatchLog, KeyedTable
from tillwatch.sources.tables import Tables, read_table, create_local_table
from tillwatch.workspace import materialize, scratch_step, get_shared_root


def pairs(spark, *rows):
    return create_local_table(spark, rows, {"key": "bigint", "value": "string"})


def contents(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_csv_round_trip_preserves_microseconds_and_nulls(spark, awkward_dir, tmp_path):
    history_df = Tables(spark, awkward_dir).card_transactions
    store_csv(
        history_df.select(history_df.columns[::-1]), f"{tmp_path}/card_transactions.CSV"
    )
    assert_same_rows(Tables(spark, str(tmp_path)).card_transactions, history_df)


def test_reads_pandas_csv_with_float_ids(spark, awkward_dir, tmp_path):
    pd.read_parquet(f"{awkward_dir}/card_transactions.parquet").to_csv(
        tmp_path / "card_transactions.csv", index=False
    )
    assert_same_rows(
        Tables(spark, str(tmp_path)).card_transactions,
        Tables(spark, awkward_dir).card_transactions,
    )


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,b\n1,2.5\n")
    assert read_table(spark, f"{tmp_path}/rows.csv").dtypes == [
        ("a", "int"),
        ("b", "double"),
    ]


@pytest.mark.parametrize("schema", [None, {"id": "bigint", "note": "string"}])
def test_quoted_newline_does_not_split_record(spark, tmp_path, schema):
    (tmp_path / "rows.csv").write_text('id,note\n1,"two\nlines, ""quoted"""\n2,plain\n')
    assert contents(read_table(spark, f"{tmp_path}/rows.csv", schema)) == [
        (1, 'two\nlines, "quoted"'),
        (2, "plain"),
    ]


def test_csv_without_quoted_newlines_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,note\n" + '1,"a, ""b"""\n' * 1000)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 4000):
        assert (
            read_table(spark, f"{tmp_path}/rows.csv")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_string_timestamps_are_parsed_and_invalid_values_raise(spark, tmp_path):
    def round_trip_timestamp(name: str, text: str):
        make_transactions(spark, [{}]).withColumn(
            "tx_datetime", F.lit(text)
        ).write.parquet(f"{tmp_path}/{name}.parquet")
        return (
            read_table(spark, f"{tmp_path}/{name}.parquet", schemas.TRANSACTIONS)
            .first()
            .tx_datetime
        )

    assert round_trip_timestamp("good", "2025-03-09 02:30:00.5") == datetime(
        2025, 3, 9, 2, 30, 0, 500_000
    )
    with pytest.raises(PySparkException, match="yesterday at noon"):
        round_trip_timestamp("bad", "yesterday at noon")


def test_rejects_unsupported_extensions_and_missing_columns(spark, awkward_dir):
    with pytest.raises(ValueError, match="extension"):
        read_table(spark, "batch.xlsx")
    with pytest.raises(MissingColumnsError, match="tx_fraud"):
        read_table(
            spark,
            f"{awkward_dir}/new_transactions.parquet",
            schemas.LABELLED_TRANSACTIONS,
        )


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(0, pairs(spark, (1, "first")))
    pairs(spark, (2, "half written")).write.parquet(f"{tmp_path}/batch=1")
    assert contents(log.read()) == [(1, "first")]
    log.append(0, pairs(spark, (1, "replayed")))
    log.append(1, pairs(spark, (2, "second")))
    assert contents(BatchLog(spark, str(tmp_path)).read()) == [
        (1, "first"),
        (2, "second"),
    ]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), "key")
    table.create(pairs(spark, (1, "a"), (2, "a"), (3, "a")))
    table.upsert(pairs(spark, (2, "b"), (4, "b")))
    table.upsert(
        pairs(spark, (2, "c")),
        removed_keys=pairs(spark, (3, ""), (4, "")).select("key"),
    )
    assert contents(table.read()) == [(1, "a"), (2, "c")]
    table.upsert(pairs(spark, (3, "d")))
    table.upsert(pairs(spark, (1, "e")))
    assert (tmp_path / "snapshots" / "batch=2").exists()

    reopened = KeyedTable(spark, str(tmp_path), "key")
    reopened.create(pairs(spark, (9, "ignored")))
    assert contents(reopened.read()) == [(1, "e"), (2, "c"), (3, "d")]
    assert contents(reopened.read(before=1)) == [(1, "a"), (2, "b"), (3, "a"), (4, "b")]


def test_folder_and_catalog_databases_create_then_append(spark, tmp_path):
    for database in (
        open_database(spark, str(tmp_path)),
        open_database(spark, "default"),
    ):
        database.append("deliveries", pairs(spark, (1, "a")))
        database.append(
            "deliveries", pairs(spark, (1, "a"), (2, "b")).select("value", "key")
        )
        assert contents(database.read("deliveries").select("key", "value")) == [
            (1, "a"),
            (1, "a"),
            (2, "b"),
        ]


def test_jdbc_database_appends_and_validates_table_name(spark):
    # Dummy URL; no connection is opened.
    url = "jdbc:mysql://db.invalid/cards"
    database = open_database(spark, url)
    mock_df = MagicMock()
    database.append("card_tx", mock_df)
    mock_df.write.option.return_value.jdbc.assert_called_once_with(
        url, "card_tx", mode="append"
    )
    with pytest.raises(ValueError, match="table name"):
        database.append("x; DROP TABLE y", mock_df)


def test_scratch_tables_are_written_under_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_step_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        (scratch_files,) = run_concurrently(
            spark, [lambda: materialize(outer_df).inputFiles()]
        )
        assert folders.exists(spark, scratch_files[0])
    assert not folders.exists(spark, scratch_files[0])
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=mock_sc, conf={}))

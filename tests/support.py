"""Helpers for building small tables and for comparing results."""

import io
import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillwatch.session import ROWS_PER_TASK_KEY, setting
from tillwatch.sources import folders, schemas
from tillwatch.sources.tables import create_local_table

MONDAY_NOON = datetime(2024, 1, 1, 12)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
TABLE_SCHEMAS = {
    "card_transactions": schemas.LABELLED_TRANSACTIONS,
    "new_transactions": schemas.TRANSACTIONS,
    "customer_profiles": schemas.CUSTOMER_PROFILES,
    "terminal_profiles": schemas.TERMINAL_PROFILES,
    "gateway_messages": schemas.GATEWAY_MESSAGES,
    "label_times": schemas.LABEL_TIMES,
    "landing_files": schemas.LANDING_FILES,
    "model_scores": schemas.MODEL_SCORES,
    "model_runs": schemas.MODEL_RUNS,
    "feature_catalog": schemas.FEATURE_CATALOG,
}


@contextmanager
def treated_as_huge(spark):
    """Force the large-table code paths by splitting keys at 25 rows and disabling automatic broadcast joins."""
    with setting(spark, ROWS_PER_TASK_KEY, 25), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield


@contextmanager
def stopping_before(marker: str):
    """Inject and expect a job failure after a batch's files are written, just before its completion marker is created."""
    original_touch = folders.touch

    def touch_or_fail(spark, path):
        if path.endswith(marker):
            raise OSError("simulated stop")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(folders, "touch", touch_or_fail)
        yield


@contextmanager
def measured(spark, task_metrics: list | None = None):
    """Yield a counter of the block's ``jobs``, ``rows_read`` and ``rows_shuffled``, populated on exit from Spark's event log.

    If ``task_metrics`` is provided, each task's metrics are appended to it.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, log_conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield totals
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, Path(log_dir, "events").read_text().splitlines()))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    totals["jobs"] = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    totals["rows_read"] = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    totals["rows_shuffled"] = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert totals["jobs"]
    if task_metrics is not None:
        task_metrics.extend(tasks)


def write_tables(data_dir, **tables) -> str:
    """Write each named list of row tuples as a Parquet input table and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in TABLE_SCHEMAS[name].items()
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir=None, **dataframes) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and over any DataFrames given by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else []:
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order, with a tolerance of 1e-9 for floating-point values."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def column(df, name: str, order: str = "transaction_id") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def make_transactions(spark, rows: list[dict], schema=schemas.TRANSACTIONS):
    """Build transactions with IDs starting at 1. Each row may set ``at`` (seconds after ``MONDAY_NOON``) and override any column."""
    defaults = {"customer_id": 1, "terminal_id": 1, "tx_amount": 10.0}
    records = [
        defaults
        | {
            "transaction_id": transaction_id,
            "tx_datetime": MONDAY_NOON + timedelta(seconds=row.get("at", 0)),
        }
        | row
        for transaction_id, row in enumerate(rows, start=1)
    ]
    return create_local_table(
        spark, [[row.get(name) for name in schema] for row in records], schema
    )


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()

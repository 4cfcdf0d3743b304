"""Test that a shuffle join bounds the rows per task, even when the session has few shuffle partitions."""

import pytest

from tests.support import measured
from tillwatch.operators import skew
from tillwatch.session import ROWS_PER_TASK_KEY, setting


@pytest.mark.parametrize("terminal", ["id % 500", "if(id % 10 = 0, NULL, id % 500)"])
def test_lookup_join_bounds_rows_per_task_as_input_grows(spark, monkeypatch, terminal):
    monkeypatch.setattr(skew, "ROWS_PER_JOIN", 2_000, raising=False)
    lookup_df = spark.range(400).selectExpr("id AS terminal_id", "-id AS place")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 2),
        setting(spark, ROWS_PER_TASK_KEY, 500),
    ):
        for n_rows in (10_000, 40_000):
            transactions_df = spark.range(n_rows).selectExpr(
                "id AS transaction_id", f"{terminal} AS terminal_id"
            )
            with measured(spark, tasks := []):
                actual = (
                    skew.lookup_join(transactions_df, lookup_df, ["terminal_id"])
                    .toArrow()
                    .to_pydict()
                )
            assert (
                max(
                    task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
                )
                < 5_000
            )
            assert sorted(actual["transaction_id"]) == list(range(n_rows))
            assert actual["place"] == [
                -key if key in range(400) else None for key in actual["terminal_id"]
            ]

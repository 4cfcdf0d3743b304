"""Tests for streaming jobs with late, duplicate and out-of-order input."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    MONDAY_NOON,
    column,
    measured,
    make_transactions,
    stopping_before,
    write_tables,
)
from tillwatch.features.names import overview_columns
from tillwatch.session import setting
from tillwatch.sources import schemas
from tillwatch.sources.tables import Tables, create_local_table
from tillwatch.streaming.feedback import LabelFeedback
from tillwatch.streaming.job import read_parquet_stream
from tillwatch.streaming.tracking import RunningBaselines, TrailingActivity


@pytest.fixture
def deliver(spark):
    """Append rows to a job's input directory, process all available data, and return the last query progress."""

    def write_and_process(job, df):
        df.write.parquet(f"{job.folder}-inbox", mode="append")
        query = job.start(
            read_parquet_stream(spark, f"{job.folder}-inbox", dict(df.dtypes)),
            availableNow=True,
        )
        query.awaitTermination()
        return query.lastProgress

    return write_and_process


def write_stream_tables(folder, history: list[tuple], messages: list[tuple]) -> str:
    """Write tables of synthetic transactions, each given as (customer ID, hours after Monday noon, amount)."""

    def make_row(
        tx_id: int, customer_id: int, hours: float, amount: float | None
    ) -> tuple:
        return (
            tx_id,
            MONDAY_NOON + timedelta(hours=hours),
            customer_id,
            tx_id % 2,
            amount,
            0,
            0,
        )

    lines = [
        ",".join(map(str, make_row(10**6 + i, *row))) for i, row in enumerate(messages)
    ]
    return write_tables(
        folder,
        card_transactions=[(*make_row(i, *row), 0) for i, row in enumerate(history)],
        gateway_messages=[
            (i, MONDAY_NOON + timedelta(days=30, seconds=i), line)
            for i, line in enumerate(lines)
        ],
        customer_profiles=[
            (customer_id, 1.0, 2.0, None, None)
            for customer_id in {row[0] for row in history + messages}
        ],
        terminal_profiles=[(0, 3.0, 4.0)],
    )


def test_late_row_updates_only_affected_windows(spark, tmp_path, deliver):
    day = 86_400
    df = make_transactions(
        spark,
        [
            {"at": 0, "tx_amount": 99.0},
            {"at": -1},
            {"at": 10},
            {"at": day - 1},
            {"at": day},
        ],
    )
    job = TrailingActivity(spark, f"{tmp_path}/job")
    deliver(job, df.where("transaction_id > 1"))
    deliver(job, df.union(df))
    assert column(job.table.read(), "max_amount_per_customer_last_24h") == [
        99,
        10,
        99,
        99,
        10,
    ]
    assert column(job.table.read(), "count_amount_per_customer_last_1h") == [
        2,
        1,
        3,
        1,
        2,
    ]
    rewritten = spark.read.parquet(f"{tmp_path}/job/trailing_activity/changes/batch=1")
    assert column(rewritten, "transaction_id") == [1, 3, 4]


def test_running_baselines_deduplicate_ids_and_keep_min_std_for_constant_amounts(
    spark, tmp_path, deliver
):
    df = make_transactions(
        spark, [{"at": second, "tx_amount": 0.1} for second in range(7)]
    )
    job = RunningBaselines(f"{tmp_path}/job", history=df.where("transaction_id <= 3"))
    deliver(job, df.where("transaction_id = 1").withColumn("tx_amount", F.lit(500.0)))
    deliver(job, df.where("transaction_id BETWEEN 4 AND 6"))
    deliver(job, df.where("transaction_id >= 5"))
    (baseline,) = job.baselines().collect()
    assert (baseline.n_tx, baseline.mean_amount, baseline.std_amount) == (
        7,
        pytest.approx(0.1),
        1e-6,
    )


def make_transaction_range(
    spark, start: int, end: int, customer_expr: str, amount: float = 1.0
):
    """Build transactions with IDs in ``[start, end)``; ``customer_expr`` is a SQL expression over ``id``."""
    df = spark.range(start, end).selectExpr(
        "id AS transaction_id", f"bigint({customer_expr}) AS customer_id"
    )
    return df.withColumns(
        {
            "tx_datetime": F.expr("TIMESTAMP_NTZ '2024-01-01'"),
            "tx_amount": F.lit(amount),
        }
    )


def make_true_positive_scores(spark, n_transactions: int):
    """Build scores for two runs in which every transaction is a true positive."""
    df = spark.range(n_transactions).selectExpr(
        "id AS transaction_id", "explode(array(1L, 2L)) AS run_id"
    )
    return df.selectExpr(
        "*",
        "0.9D AS score",
        "0.5D AS score_threshold",
        "1 AS tx_fraud",
        "2.5D AS tx_amount",
    )


def make_label_reports(spark, *reports: tuple[int, int | None]):
    """Build label reports from (transaction ID, day of January 2024) pairs."""
    rows = [(tx_id, day and MONDAY_NOON.replace(day=day)) for tx_id, day in reports]
    return create_local_table(spark, rows, schemas.LABEL_TIMES)


def collect_daily_label_counts(job: LabelFeedback) -> dict[int, tuple]:
    return {
        row.known_date.day: (row.n_new, row.tp)
        for row in job.report().where("run_id = 1").collect()
    }


def test_history_takes_precedence_over_duplicates_in_first_micro_batch(
    spark, tmp_path, deliver
):
    job = RunningBaselines(
        f"{tmp_path}/job", make_transaction_range(spark, 0, 1_000, "0")
    )
    deliver(job, make_transaction_range(spark, 0, 2_000, "1", amount=9.0))
    assert sorted(
        job.baselines().select("customer_id", "n_tx", "mean_amount").collect()
    ) == [(0, 1e3, 1), (1, 1e3, 9)]


def test_running_baselines_batch_cost_is_independent_of_customer_count(
    spark, tmp_path, deliver
):
    costs = []
    for n_rows in (2_000, 20_000):
        job = RunningBaselines(
            f"{tmp_path}/{n_rows}", make_transaction_range(spark, 0, n_rows, "id DIV 2")
        )
        deliver(job, make_transaction_range(spark, -10, 0, "0"))
        with measured(spark) as metrics:
            progress = deliver(
                job, make_transaction_range(spark, -60, 10, "pmod(id, 5)", amount=7.0)
            )
        costs.append(
            (
                metrics["rows_read"],
                sorted(state.numRowsUpdated for state in progress.stateOperators),
            )
        )
        assert job.baselines().count() == n_rows / 2
        assert column(
            job.baselines().where("customer_id < 6"), "n_tx", "customer_id"
        ) == [22, 12, 12, 12, 12, 2]
    assert costs[0] == costs[1] and costs[0][0] < 200 and costs[0][1] == [5, 50]


def test_label_feedback_batch_cost_is_independent_of_score_count(
    spark, tmp_path, deliver
):
    costs = []
    for n_transactions in (1_000, 10_000):
        job = LabelFeedback(
            f"{tmp_path}/{n_transactions}",
            make_true_positive_scores(spark, n_transactions),
        )
        unscored = [(-tx_id, 1) for tx_id in range(1, 2_001)]
        progress = deliver(
            job,
            make_label_reports(spark, *((tx_id, 9) for tx_id in range(30)), *unscored),
        )
        assert (
            max(state.numRowsTotal for state in progress.stateOperators)
            < n_transactions + 100
        )
        with measured(spark) as metrics:
            progress = deliver(
                job, make_label_reports(spark, *((tx_id, 5) for tx_id in range(20, 60)))
            )
        costs.append(
            (
                metrics["rows_read"],
                [state.numRowsUpdated for state in progress.stateOperators],
            )
        )
        assert collect_daily_label_counts(job) == {5: (40, 40), 9: (20, 60)}
    assert costs[0] == costs[1] and costs[0][0] < 200 and costs[0][1] == [40, 40]


def test_earlier_report_backdates_label_exactly_once_across_restart(
    spark, tmp_path, deliver
):
    job = LabelFeedback(f"{tmp_path}/job", make_true_positive_scores(spark, 4))
    deliver(job, make_label_reports(spark, (0, 9), (0, 12), (1, 9), (2, 20), (3, None)))
    with stopping_before("reports/_complete/1"):
        deliver(job, make_label_reports(spark, (0, 7), (0, 5), (1, 9), (1, 15), (2, 9)))
    job = LabelFeedback(job.folder, make_true_positive_scores(spark, 0))
    deliver(job, make_label_reports(spark, (0, 6), (0, 5), (3, None)))
    assert collect_daily_label_counts(job) == {5: (1, 1), 9: (2, 3)}
    deliver(job, make_label_reports(spark, (0, 2), (3, 30)))
    assert collect_daily_label_counts(job) == {2: (1, 1), 9: (2, 3), 30: (1, 4)}
    assert len(job.reports.batches()) == len(job.daily_totals.batches()) == 2


def test_label_feedback_caps_state_partitions_at_core_count_for_small_input(
    spark, tmp_path, deliver
):
    cores = spark.sparkContext.defaultParallelism
    job = LabelFeedback(f"{tmp_path}/job", make_true_positive_scores(spark, 4))
    with setting(spark, "spark.sql.shuffle.partitions", 3 * cores):
        progress = deliver(job, make_label_reports(spark, (0, 9), (1, 9), (2, 20)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    assert [state.numShufflePartitions for state in progress.stateOperators] == [
        cores
    ] * 2
    assert collect_daily_label_counts(job) == {9: (2, 2), 20: (1, 3)}

"""Tests for the training-serving skew report with automatic broadcast joins disabled."""

import re

from tests.support import assert_same_rows, get_query_plan, run_sql
from tillwatch.operators import skew
from tillwatch.plans import monitoring, monitoring_sql
from tillwatch.session import setting


def test_history_is_merged_once_and_feature_join_partitions_are_bounded(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_JOIN", 100, raising=False)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), setting(
        spark, "spark.sql.shuffle.partitions", 2
    ):
        report_df = monitoring.training_serving_skew(spark, awkward_dir)
        plan = get_query_plan(report_df)
        partition_counts = re.findall(
            r"hashpartitioning\(transaction_id#\d+L, (\d+)\)", plan
        )
        assert "LeftAnti" not in plan and min(map(int, partition_counts)) > 2
        assert_same_rows(
            report_df, run_sql(monitoring_sql.TRAINING_SERVING_SKEW, awkward_dir)
        )

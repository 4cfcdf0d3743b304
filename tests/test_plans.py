"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.support import assert_same_rows, make_transactions, get_query_plan
from tillwatch.features.derive import build_training_features
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TimeSplit
from tillwatch.plans import evaluation, features, scoring
from tillwatch.session import ROWS_PER_TASK_KEY, setting
from tillwatch.sources.tables import Tables


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", 2000):
        yield


def test_training_features_shuffle_transactions_once(spark, small_dir):
    tables = Tables(spark, small_dir)
    plan = get_query_plan(
        build_training_features(tables.card_transactions, Profiles.of(tables))
    )
    plan_above_scan = plan[: plan.index("card_transactions.parquet")]
    assert plan_above_scan.count("Exchange") == 1
    assert plan_above_scan.count("MapInArrow") == 1


def test_non_rolling_features_stay_in_jvm_and_prune_columns(spark, small_dir):
    plan = get_query_plan(features.gap_features(spark, small_dir))
    assert not re.search("Arrow|Python", plan)
    assert (
        "ReadSchema: struct<transaction_id:bigint,tx_datetime:timestamp_ntz,customer_id:bigint>"
        in plan
    )


def test_time_filters_are_pushed_down(spark, small_dir):
    history_df = Tables(spark, small_dir).card_transactions
    train_df, test_df = TimeSplit.fit(history_df).apply(history_df)
    assert "LessThan(tx_datetime" in get_query_plan(train_df)
    assert "GreaterThanOrEqual(tx_datetime" in get_query_plan(test_df)
    plan = get_query_plan(scoring.history_rolling(spark, small_dir))
    (scan,) = [line for line in plan.splitlines() if "card_transactions" in line]
    assert "GreaterThan(tx_datetime" in scan


def test_null_score_filter_is_pushed_down(spark, small_dir):
    assert re.search(
        r"PushedFilters: \[[^]]*IsNotNull\(score\)",
        get_query_plan(evaluation.loss_report(spark, small_dir)),
    )


def test_batch_baselines_use_aggregates_instead_of_windows(spark, small_dir):
    assert not re.search(
        "Window.*(avg|stddev|percentile)",
        get_query_plan(scoring.lookup_reference_stats(spark, small_dir)),
    )


def test_small_batch_prunes_large_profile_tables_before_shuffle(spark, medium_dir):
    profiles = Profiles.of(Tables(spark, medium_dir))
    known_keys = {
        "customer_id": profiles.customers.first()[0],
        "terminal_id": profiles.terminals.first()[0],
    }
    batch_df = make_transactions(spark, [known_keys, {"terminal_id": None}])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1000):
        enriched_df = profiles.enrich(batch_df)
        plan = get_query_plan(enriched_df)
    assert (
        len(re.findall("BroadcastHashJoin.*LeftSemi", plan))
        == plan.count("SortMergeJoin")
        == 2
    )
    assert_same_rows(enriched_df, profiles.enrich(batch_df))


def test_tables_replicated_across_slices_are_never_broadcast(spark, awkward_dir):
    """The optimizer estimates an exploded table at its input size, so it must not choose the join strategy."""
    with setting(spark, ROWS_PER_TASK_KEY, 5):
        lines = get_query_plan(
            features.rolling_median_max(spark, awkward_dir)
        ).splitlines()
    ancestors, n_explodes = [], 0
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth] + [
            (depth, line)
        ]
        if "explode(sequence(" in line:
            n_explodes += 1
            assert not any("BroadcastExchange" in node for _, node in ancestors)
    assert n_explodes >= 4


@pytest.mark.parametrize(
    "job",
    [
        features.behaviour_flags,
        features.rolling_median_max,
        evaluation.roc_auc,
        evaluation.threshold_sweep,
    ],
)
def test_large_table_plans_avoid_cross_joins_single_partitions_and_row_udfs(
    spark, awkward_dir, as_if_huge, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        get_query_plan(job(spark, awkward_dir)),
    )

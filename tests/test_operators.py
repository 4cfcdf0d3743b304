"""Tests for the distributed operators on skewed data."""

import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, column, make_transactions
from tillwatch.features.derive import build_training_features
from tillwatch.features.names import ROLLING_FEATURES
from tillwatch.operators import quantiles, sliced_trailing
from tillwatch.operators.cut_points import CutPoints
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.skew import HotKeys, lookup_join
from tillwatch.session import ROWS_PER_TASK_KEY, setting
from tillwatch.sources.tables import create_local_table


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(1)
    groups = {
        "single": [3.5],
        "equal": [0.1] * 50,
        "crowded": [1 + rng.random() * 1e-12 for _ in range(3001)],
        "spread": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 300) for _ in range(1000)
        ],
        "two_camps": [0.0] * 500 + [1e9] * 500,
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    df = create_local_table(
        spark, [*rows, ("empty", None)], {"name": "string", "value": "double"}
    )
    probabilities = [0, 0.25, 0.5, 0.8, 1]
    actual = exact_quantiles(df, F.col("value"), probabilities, ["name"])
    assert set(actual) == {(name,) for name in groups}
    for name, values in groups.items():
        assert list(map(float, actual[name,])) == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12, abs=0
        )
    assert actual["crowded",][2] == sorted(groups["crowded"])[1500]


def test_quantiles_of_large_integers_preserve_precision(spark):
    df = spark.range(2**60, 2**60 + 100_003)
    assert exact_quantiles(df, F.col("id"), [0.8]) == {
        (): [2**60 + Fraction(4, 5) * 100_002]
    }


def test_quantiles_raise_when_groups_exceed_collect_limit(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_RANKS", 5)
    with pytest.raises(ValueError, match="Too many groups"):
        exact_quantiles(
            spark.range(10).withColumn("key", F.col("id")), F.col("id"), [0.5], ["key"]
        )


def test_cut_points_produce_ordered_balanced_ranges(spark):
    keys_df = spark.range(20_000).select(
        (F.col("id") % 3 - 1).alias("a"), F.tan("id").alias("b")
    )
    cut_points = CutPoints.estimate(keys_df, total_rows=20_000, rows_per_range=1000)
    range_ids = [
        row.range
        for row in keys_df.withColumn(
            "range", cut_points.range_of(keys_df.a, keys_df.b)
        )
        .orderBy("a", "b")
        .collect()
    ]
    assert range_ids == sorted(range_ids)
    assert np.bincount(range_ids).max() < 1600


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark, as_if_huge):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    skewed_df = spark.range(9000).select(
        F.col("id").alias("transaction_id"), join_key.alias("key")
    )
    lookup_df = spark.range(0, 9000, 7).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert set(HotKeys.find(skewed_df, "key").sizes) == {7, None}

    with setting(spark, "spark.sql.adaptive.enabled", False):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id().alias("task")).count(),
            "count",
            order="task",
        )
    assert max(partition_sizes) < 9000 / 4
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", "left").select(joined_df.columns)
    )


@pytest.mark.parametrize(
    "seconds_of",
    [
        pytest.param(lambda index: index * 40, id="steady"),
        pytest.param(
            lambda index: 0 if index < 4500 else (index - 4500) * 300,
            id="burst_at_one_instant",
        ),
    ],
)
def test_hot_customer_windows_are_split_across_tasks(spark, monkeypatch, seconds_of):
    """Each slice is limited to hundreds of values, even when windows contain thousands of distinct, drifting amounts."""
    rng = random.Random(3)
    history_df = make_transactions(
        spark,
        [
            {"at": seconds_of(n), "tx_amount": n / 50 + rng.random()}
            for n in range(5000)
        ],
    )
    expected = build_training_features(history_df, names=ROLLING_FEATURES).toArrow()
    original_measure_window = sliced_trailing.measure_window

    def measure_with_size_check(chunk, targets, window, order, core):
        if len(chunk) + len(core.middle) > 1200:
            raise AssertionError(
                f"{len(chunk)} rows and {len(core.middle)} middle values in one task"
            )
        return original_measure_window(chunk, targets, window, order, core)

    monkeypatch.setattr(sliced_trailing, "measure_window", measure_with_size_check)
    with setting(spark, ROWS_PER_TASK_KEY, 30):
        assert_same_rows(
            build_training_features(history_df, names=ROLLING_FEATURES), expected
        )

"""Test feature definitions on examples small enough to verify by hand."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import MONDAY_NOON, assert_same_rows, column, make_transactions
from tillwatch.features import names
from tillwatch.features.baselines import Baselines
from tillwatch.features.derive import build_scoring_features, build_training_features
from tillwatch.features.encoding import PeriodShares
from tillwatch.features.filling import FillValues, impute_from_own_statistics
from tillwatch.features.formulas import select_features
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TimeSplit
from tillwatch.functions.clock import to_epoch_micros
from tillwatch.functions.geo import great_circle_km
from tillwatch.plans.features import features_by_group
from tillwatch.sources.columns import MissingColumnsError
from tillwatch.sources.tables import Tables, create_local_table

NON_DISTANCE_FEATURES = [name for name in names.ALL_FEATURES if name != names.DISTANCE]


def collect_columns(df) -> dict[str, list]:
    return df.orderBy("transaction_id").toArrow().to_pydict()


def test_column_lists_have_documented_sizes():
    column_lists = (
        names.ALL_FEATURES,
        names.HISTORY_COLUMNS,
        names.BATCH_COLUMNS,
        names.ALL_INPUTS,
        names.SELECTED_INPUTS,
    )
    assert [len(set(columns)) for columns in column_lists] == [79, 92, 90, 80, 27]


def test_window_ends_at_current_row_and_excludes_lower_bound(spark):
    events = [
        (0, 10.0),
        (1800, 20.0),
        (1800, 30.0),
        (3600, 40.0),
        (9000, 40.0),
        (9030, 40.0),
    ]
    history_df = make_transactions(
        spark, [{"at": offset, "tx_amount": amount} for offset, amount in events]
    )
    actual = collect_columns(
        build_training_features(history_df, names=NON_DISTANCE_FEATURES)
    )
    assert actual["count_amount_per_customer_last_1h"] == [1, 2, 3, 3, 1, 2]
    assert actual["total_amount_per_customer_last_1h"] == [10, 30, 60, 90, 40, 80]
    assert actual["median_amount_per_customer_last_1h"] == [10, 15, 20, 30, 40, 40]
    assert actual["std_amount_per_customer_last_1h"] == pytest.approx(
        [None, 50**0.5, 10, 10, None, 1e-6]
    )
    assert actual["amount_zscore_per_customer_last_1h"] == pytest.approx(
        [None, 0.5**0.5, 1, 1, None, 0]
    )
    assert actual["time_since_last_tx"] == [None, 1800, 0, 1800, 5400, 30]
    assert actual["tx_amount_median_ratio"][0] == 10 / 35
    assert actual["repeated_tx"] == [False, False, False, True, True, True]
    assert actual["frequent_tx"] == [False, False, True, False, False, True]


def test_rolling_windows_match_pandas(spark, medium_dir):
    history_df = Tables(spark, medium_dir).card_transactions
    actual = (
        build_training_features(history_df, names=names.ROLLING_FEATURES)
        .toArrow()
        .to_pandas()
    )
    actual = actual.sort_values(["customer_id", "tx_datetime", "transaction_id"])
    for hours in names.WINDOW_HOURS:
        rolling = (
            actual.set_index("tx_datetime")
            .groupby("customer_id")
            .tx_amount.rolling(f"{hours}h")
        )
        expected = {
            "total": rolling.sum(),
            "mean": rolling.mean(),
            "median": rolling.median(),
            "max": rolling.max(),
        }
        for statistic, values in expected.items():
            np.testing.assert_allclose(
                actual[names.window_column(statistic, hours)],
                values,
                rtol=1e-9,
                atol=1e-9,
            )


def test_window_features_do_not_leak_future_rows(spark, awkward_dir):
    history_df = Tables(spark, awkward_dir).card_transactions
    is_train = TimeSplit.fit(history_df, 0.5).is_train
    lookback_features = [
        *names.ROLLING_FEATURES,
        "time_since_last_tx",
        "tx_amount_variation",
        "frequent_tx",
    ]
    from_full_history_df = build_training_features(
        history_df, names=lookback_features
    ).where(is_train)
    assert_same_rows(
        from_full_history_df,
        build_training_features(history_df.where(is_train), names=lookback_features),
    )


def test_variation_skips_null_amounts_and_avoids_division_by_zero(spark):
    amounts = [10.0, None, 20.0, 0.0, 0.0, 5.0]
    history_df = make_transactions(
        spark,
        [{"at": offset, "tx_amount": amount} for offset, amount in enumerate(amounts)],
    )
    features_df = build_training_features(history_df, names=["tx_amount_variation"])
    assert column(features_df, "tx_amount_variation") == [0, 0, 1, -1, 0, 0]


def test_flags_at_boundary_values(spark):
    rows = [
        {"at": 0},
        {"at": 59.999999, "terminal_id": None},
        {"at": 119.999999, "terminal_id": None},
        {"at": 500},
    ]
    actual = collect_columns(
        build_training_features(
            make_transactions(spark, [*rows, {"customer_id": 2}]), names=names.FLAGS
        )
    )
    assert actual["frequent_tx"] == [False, True, False, False, False]
    assert actual["consecutive_transactions_same_terminal"] == [False] * 5
    assert actual["is_single_tx_customer"] == [False] * 4 + [True]
    assert actual["outlier_tx"] == actual["high_value_tx"] == [False] * 5


def test_calendar_features_use_wall_clock_time(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    timestamps = [
        datetime(2024, 1, *day_and_time)
        for day_and_time in ((1, 5, 59), (5, 6), (6, 22, 59), (7, 23))
    ]
    df = make_transactions(
        spark,
        [{"tx_datetime": timestamp} for timestamp in [*timestamps, new_york_dst_gap]],
    )
    actual = collect_columns(
        select_features(df, ["transaction_id", *names.CALENDAR, "unusual_hour"])
    )
    assert actual["unusual_hour"] == [True, False, False, True, True]
    assert actual["tx_period_day"] == [
        "madrugada",
        "manhã",
        "noite",
        "noite",
        "madrugada",
    ]
    assert actual["weekday_of_day"] == [0, 4, 5, 6, 6]
    assert actual["is_weekend"] == [False, False, True, True, True]
    assert (actual["tx_hour"][-1], actual["month_reference"][-1]) == (2, "202403")
    assert (
        column(df.withColumn("micros", to_epoch_micros(df.tx_datetime)), "micros")[-1]
        == 1710037800000007
    )


@pytest.mark.parametrize(
    "points, kilometres",
    [
        ((0, 0, 0, 1), 111.194927),
        ((0, 0, 90, 0), 10007.543398),
        ((10, 95, 20, 95), 96.790736),
        ((1, None, 1, 1), None),
    ],
)
def test_great_circle_distance(spark, points, kilometres):
    distance = great_circle_km(*(F.lit(value).cast("double") for value in points))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(kilometres)


def test_scoring_uses_history_for_windows_but_not_time_since_last_tx(spark):
    history_df = make_transactions(spark, [{"at": 0}])
    batch_df = make_transactions(
        spark, [{"at": 30}, {"at": 30, "customer_id": 2}, {"at": 7200}]
    )
    actual = collect_columns(
        build_scoring_features(
            history_df, batch_df.union(batch_df), names=NON_DISTANCE_FEATURES
        )
    )
    assert actual["count_amount_per_customer_last_1h"] == [2, 1, 1]
    assert actual["std_amount_per_customer_last_1h"] == [0, None, None]
    assert actual["frequent_tx"] == [True, False, False]
    assert actual["time_since_last_tx"] == [None, None, 7170]
    assert actual["mean_amount"] == [10, None, 10]
    assert actual["nb_tx_hour"] == [1, None, None]


def test_scoring_accepts_history_with_existing_feature_columns(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    history_df = tables.card_transactions
    batch_df = tables.new_transactions
    profiles = Profiles.of(tables)
    features_df = build_scoring_features(
        build_training_features(history_df, profiles), batch_df, profiles
    )
    assert tuple(features_df.columns) == names.BATCH_COLUMNS
    assert_same_rows(
        features_df, build_scoring_features(history_df, batch_df, profiles)
    )


def test_saved_baselines_produce_same_scoring_features(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    inputs = tables.card_transactions, tables.new_transactions, Profiles.of(tables)
    saved_baselines = Baselines.of(tables.card_transactions).save(str(tmp_path))
    assert_same_rows(
        build_scoring_features(*inputs, baselines=saved_baselines),
        build_scoring_features(*inputs),
    )


def test_unknown_features_and_missing_profiles_raise_with_column_name(spark):
    history_df = make_transactions(spark, [{}])
    with pytest.raises(MissingColumnsError, match="card_age_days"):
        build_training_features(history_df, names=["month", "card_age_days"])
    with pytest.raises(MissingColumnsError, match="x_customer_id"):
        build_training_features(history_df, names=[names.DISTANCE])


def test_joining_profiles_twice_raises(spark, awkward_dir):
    profiles = Profiles.of(Tables(spark, awkward_dir))
    with pytest.raises(ValueError, match="x_customer_id"):
        profiles.locate(profiles.locate(make_transactions(spark, [{}])))


def test_time_split_interpolates_between_adjacent_timestamps(spark):
    df = make_transactions(
        spark, [{"at": offset} for offset in (0, 1800, 1800, 3600, 9000)]
    )
    split = TimeSplit.fit(df)
    assert split.moment == MONDAY_NOON + timedelta(seconds=4680)
    assert [split_df.count() for split_df in split.apply(df)] == [4, 1]


def test_hourly_imputation_uses_per_hour_median(spark, tmp_path):
    schema = {"transaction_id": "bigint", "tx_hour": "bigint", "nb_tx_hour": "bigint"}
    df = create_local_table(
        spark, [(1, 3, 1), (2, 3, 2), (3, 3, None), (4, 9, None)], schema
    )
    fill_values = FillValues.fit(df)
    assert fill_values.values == {("nb_tx_hour", 3): 1.5, ("nb_tx_hour", 9): None}
    assert column(fill_values.apply(df), "nb_tx_hour") == [1, 2, 1.5, None]
    fill_values.save(spark, f"{tmp_path}/fills.parquet")
    assert FillValues.load(spark, f"{tmp_path}/fills.parquet") == fill_values


def test_imputation_skips_missing_columns_and_replaces_infinite_variation(spark):
    values = [float("inf"), float("-inf"), None, 0.5]
    df = create_local_table(
        spark,
        enumerate(values),
        {"transaction_id": "bigint", "tx_amount_variation": "double"},
    )
    assert collect_columns(impute_from_own_statistics(df)) == {
        "transaction_id": [0, 1, 2, 3],
        "tx_amount_variation": [0, 0, 0, 0.5],
    }


def test_unseen_period_is_encoded_as_zero(spark):
    transactions_df = make_transactions(
        spark, [{"at": 0}, {"at": 1}, {"at": -1}, {"at": 30_000}]
    )
    periods_df = select_features(transactions_df, ["transaction_id", "tx_period_day"])
    encoder = PeriodShares.fit(periods_df.where("transaction_id < 4"))
    assert column(
        periods_df.withColumn("share", encoder.encoded()), "share"
    ) == pytest.approx([2 / 3, 2 / 3, 1 / 3, 0])

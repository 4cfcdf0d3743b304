"""Test jobs with no exact expected output: error bounds of approximations and guarantees of random sampling."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import MONDAY_NOON, assert_same_rows, run_sql, write_tables
from tillwatch.models.labels import shuffle_key
from tillwatch.plans import evaluation_sql, features_sql
from tillwatch.plans.evaluation import approx_roc_auc
from tillwatch.plans.exploration import approx_quartiles_by_class, sample_rows
from tillwatch.plans.features import approx_rolling_median
from tillwatch.plans.preparation import approx_time_split, assign_stratified_folds
from tillwatch.plans.scoring import approx_customer_medians
from tillwatch.session import setting


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir):
    return pd.read_parquet(f"{data_dir}/card_transactions.parquet")


@pytest.fixture
def reordered_dir(spark, data_dir, tmp_path):
    df = spark.read.parquet(f"{data_dir}/card_transactions.parquet")
    df.repartition(5, "tx_amount").write.parquet(
        f"{tmp_path}/card_transactions.parquet"
    )
    return str(tmp_path)


def assert_rank(
    values: pd.Series, estimate, quantile: float, error: float, slack: int
) -> None:
    assert (values < estimate).sum() <= (quantile + error) * len(values) + slack
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - slack


def test_approximate_split(spark, data_dir, history):
    (actual,) = approx_time_split(spark, data_dir).collect()
    assert_rank(history.tx_datetime, actual.cut, 0.8, error=0.001, slack=1)
    n_train = (history.tx_datetime < actual.cut).sum()
    assert actual[1:] == (len(history), n_train, len(history) - n_train)


def test_approximate_quartiles(spark, data_dir, history):
    actual = approx_quartiles_by_class(spark, data_dir).collect()
    assert len(actual) == 4
    for row in actual:
        values = history.loc[history.tx_fraud == row.tx_fraud, row.measure].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_rank(values, estimate, quantile, error=0.001, slack=1)


def test_approximate_customer_medians(spark, data_dir, history):
    actual = {
        row.customer_id: row
        for row in approx_customer_medians(spark, data_dir).collect()
    }
    assert len(actual) == history.customer_id.nunique()
    for customer_id, amounts in history.groupby("customer_id").tx_amount:
        assert actual[customer_id].n_amounts == amounts.count()
        if amounts.count():
            assert_rank(
                amounts.dropna(),
                actual[customer_id].median_amount,
                0.5,
                error=0.01,
                slack=0,
            )
        else:
            assert actual[customer_id].median_amount is None


def test_approximate_rolling_median(spark, data_dir):
    actual = (
        approx_rolling_median(spark, data_dir).toPandas().sort_values("transaction_id")
    )
    exact = (
        run_sql(features_sql.TRAINING_FEATURES, data_dir)
        .to_pandas()
        .sort_values("transaction_id")
    )
    np.testing.assert_array_equal(
        actual.n_amounts, exact.count_amount_per_customer_last_24h
    )
    np.testing.assert_allclose(
        actual.median_amount, exact.median_amount_per_customer_last_24h, rtol=0.01
    )


def test_approximate_auc(spark, data_dir):
    sort_keys = ["run_id", "split"]
    actual = (
        approx_roc_auc(spark, data_dir)
        .toPandas()
        .sort_values(sort_keys, ignore_index=True)
    )
    exact = (
        run_sql(evaluation_sql.ROC_AUC, data_dir)
        .to_pandas()
        .sort_values(sort_keys, ignore_index=True)
    )
    pd.testing.assert_frame_equal(actual, exact, check_dtype=False, rtol=0, atol=0.005)


def test_folds_are_balanced_shuffled_and_deterministic(
    spark, data_dir, reordered_dir, history
):
    folds_df = assign_stratified_folds(spark, data_dir)
    assignments = folds_df.toPandas().sort_values("transaction_id")
    labels = history.set_index("transaction_id").tx_fraud.dropna()
    assert (
        dict(zip(assignments.transaction_id, assignments.tx_fraud)) == labels.to_dict()
    )
    for _, fold_ids in assignments.groupby("tx_fraud").fold:
        assert set(fold_ids) == set(range(5))
        assert np.ptp(fold_ids.value_counts()) <= 1
        if len(fold_ids) >= 1000:
            assert 0.1 < (fold_ids.diff() == 0).mean() < 0.3
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert_same_rows(assign_stratified_folds(spark, reordered_dir), folds_df)
    assert (
        assign_stratified_folds(spark, data_dir, seed=1).exceptAll(folds_df).count()
        > len(assignments) / 2
    )


def test_sample_returns_distinct_source_rows_regardless_of_input_order(
    spark, data_dir, reordered_dir
):
    sample_df = sample_rows(spark, data_dir)
    assert (
        sample_df.intersect(
            spark.read.parquet(f"{data_dir}/card_transactions.parquet")
        ).count()
        == sample_df.count()
        == 5
    )
    assert_same_rows(sample_rows(spark, reordered_dir), sample_df)
    assert sample_rows(spark, data_dir, size=7, seed=1).exceptAll(sample_df).count() > 2


def test_sample_returns_all_rows_of_small_table(spark, tmp_path):
    rows = [
        (transaction_id, MONDAY_NOON, 1, None, None, None, None, None)
        for transaction_id in range(3)
    ]
    assert (
        sorted(
            sample_rows(spark, write_tables(tmp_path, card_transactions=rows)).collect()
        )
        == rows
    )


def test_sampling_is_approximately_uniform_across_seeds(spark):
    df = spark.range(10).withColumnRenamed("id", "transaction_id")
    grouped_by_seed = df.select(
        "*", F.posexplode(F.array(*map(shuffle_key, range(500))))
    ).groupBy("pos")
    sample_counts = Counter(
        row[1]
        for row in grouped_by_seed.agg(F.min_by("transaction_id", "col")).collect()
    )
    assert len(sample_counts) == 10
    assert all(25 < count < 75 for count in sample_counts.values())

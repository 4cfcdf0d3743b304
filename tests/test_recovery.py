"""Jobs that write output must be idempotent, including when rerun after a failure at any point."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql
from tillwatch.features import names
from tillwatch.plans import (
    features,
    features_sql,
    preparation,
    scoring,
    scoring_sql,
)
from tillwatch.sources import schemas
from tillwatch.sources.tables import read_table


def test_rerunning_preparation_overwrites_saved_splits(
    spark, awkward_dir, small_dir, tmp_path
):
    preparation.prepare_train_test(spark, small_dir, str(tmp_path))
    prepared_df = preparation.prepare_train_test(spark, awkward_dir, str(tmp_path))
    assert (
        prepared_df.count()
        == pq.read_metadata(f"{awkward_dir}/card_transactions.parquet").num_rows
    )
    exported_df = read_table(
        spark, f"{tmp_path}/test_raw.csv", schemas.LABELLED_TRANSACTIONS
    )
    assert_same_rows(
        exported_df, prepared_df.where("split = 'test'").select(exported_df.columns)
    )
    train_file = next(tmp_path.glob("train.parquet/*.parquet"))
    assert pq.read_metadata(train_file).row_group(0).column(0).compression == "ZSTD"


def test_saved_feature_tables_have_expected_columns_and_values(
    spark, awkward_dir, tmp_path
):
    features.training_features(spark, awkward_dir, str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/feature_history.parquet")
    assert_same_rows(saved_df, run_sql(features_sql.FEATURE_HISTORY, awkward_dir))

    preparation.full_model_tables(spark, awkward_dir, str(tmp_path))
    train_df, history_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("train", "feature_history")
    )
    assert train_df.columns == ["transaction_id", *names.ALL_INPUTS, "tx_fraud"]
    assert (tuple(history_df.columns), history_df.count()) == (
        names.HISTORY_COLUMNS,
        train_df.count(),
    )


def test_later_batch_reuses_saved_baselines_and_fill_values(
    spark, awkward_dir, tmp_path, as_if_huge
):
    for job in (
        scoring.customer_reference_stats,
        scoring.customer_hour_stats,
        scoring.fit_fill_values,
    ):
        job(spark, awkward_dir, str(tmp_path))
    reference_stats_df = scoring.lookup_reference_stats(
        spark, awkward_dir, baselines_dir=str(tmp_path)
    )
    assert_same_rows(
        reference_stats_df, run_sql(scoring_sql.LOOKUP_REFERENCE_STATS, awkward_dir)
    )
    imputed_df = scoring.impute_with_saved_values(
        spark, awkward_dir, fill_values_path=f"{tmp_path}/fill_values.parquet"
    )
    assert_same_rows(
        imputed_df, run_sql(scoring_sql.IMPUTE_WITH_SAVED_VALUES, awkward_dir)
    )

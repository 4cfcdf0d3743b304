"""Jobs that prepare a new batch for scoring: profiles, baselines, features, imputation and feature selection."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features import names
from tillwatch.features.baselines import (
    Baselines,
    customer_baselines,
    compute_hourly_baselines,
)
from tillwatch.features.catalog import Catalog, model_input_table, one_row_per_feature
from tillwatch.features.derive import LOOKBACK_COLUMNS, build_scoring_features
from tillwatch.features.filling import (
    FillValues,
    impute_from_own_statistics,
    with_prerequisites,
)
from tillwatch.features.formulas import select_features
from tillwatch.features.places import Profiles
from tillwatch.operators.profiling import column_profile
from tillwatch.operators.skew import prefilter_by_keys
from tillwatch.sources.columns import numeric_or_boolean_columns
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.tables import Tables
from tillwatch.workspace import materialize, new_folder_path


def _build_all_batch_features(tables: Tables) -> DataFrame:
    return build_scoring_features(
        tables.card_transactions, tables.new_transactions, Profiles.of(tables)
    )


def _build_batch_features(
    spark: SparkSession, data_dir: str, wanted: Sequence[str]
) -> DataFrame:
    tables = Tables(spark, data_dir)
    batch = tables.new_transactions.select(*LOOKBACK_COLUMNS)
    return build_scoring_features(tables.card_transactions, batch, names=wanted).select(
        "transaction_id", *wanted
    )


def _store_and_select_overview(features: DataFrame, path: str) -> DataFrame:
    stored_df = store_parquet(features, path)
    return stored_df.select(names.overview_columns(stored_df.columns))


def enrich_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the batch and enrich it with customer and terminal profiles."""
    tables = Tables(spark, data_dir)
    return Profiles.of(tables).enrich(tables.new_transactions.distinct())


def customer_reference_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save per-customer baselines for amount and time between transactions, for use by later batches."""
    output_dir = output_dir or new_folder_path(spark, "baselines")
    history = Tables(spark, data_dir).card_transactions
    return store_parquet(customer_baselines(history), f"{output_dir}/customers.parquet")


def customer_hour_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save activity baselines per customer and hour of day, for use by later batches."""
    output_dir = output_dir or new_folder_path(spark, "baselines")
    history = Tables(spark, data_dir).card_transactions
    return store_parquet(
        compute_hourly_baselines(history), f"{output_dir}/hours.parquet"
    )


def approx_customer_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each customer's median amount in one pass, using mergeable quantile sketches of bounded size."""
    median = F.percentile_approx("tx_amount", 0.5, int(1 / rank_error))
    by_customer = Tables(spark, data_dir).card_transactions.groupBy("customer_id")
    return by_customer.agg(
        F.count("tx_amount").alias("n_amounts"), median.alias("median_amount")
    )


def lookup_reference_stats(
    spark: SparkSession, data_dir: str, baselines_dir: str | None = None
) -> DataFrame:
    """Compare each batch row with its customer's baselines, loaded from ``baselines_dir`` or computed from history."""
    tables = Tables(spark, data_dir)
    batch = tables.new_transactions
    if baselines_dir is None:
        baselines = Baselines.of(
            prefilter_by_keys(tables.card_transactions, batch.select("customer_id"))
        )
    else:
        baselines = Baselines.load(spark, baselines_dir)
    enriched_df = baselines.attach(batch.distinct(), keys_from=batch)
    return select_features(enriched_df, ["transaction_id", *names.BASELINE_FEATURES])


def compute_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequence flags, such as repeated or rapid transactions, for batch rows using both history and batch."""
    return _build_batch_features(spark, data_dir, names.SEQUENCE_FLAGS)


def history_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all rolling-window features for the batch, reading only the history within the lookback range."""
    return _build_batch_features(spark, data_dir, names.ROLLING_FEATURES)


def scoring_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all 79 features for the batch using history, and save them for the next step."""
    output_dir = output_dir or new_folder_path(spark, "scoring-features")
    return _store_and_select_overview(
        _build_all_batch_features(Tables(spark, data_dir)),
        f"{output_dir}/batch_features.parquet",
    )


def impute_batch_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing batch features from constants and the batch's own statistics, and save the result."""
    output_dir = output_dir or new_folder_path(spark, "filled-features")
    imputed_df = impute_from_own_statistics(
        materialize(_build_all_batch_features(Tables(spark, data_dir)))
    )
    return _store_and_select_overview(
        imputed_df, f"{output_dir}/filled_features.parquet"
    )


def fit_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit fill values on historical features and save them, so that later batches are imputed consistently."""
    output_dir = output_dir or new_folder_path(spark, "fill-values")
    fill_values = FillValues.of_history(Tables(spark, data_dir).card_transactions)
    return fill_values.save(spark, f"{output_dir}/fill_values.parquet")


def impute_with_saved_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill_values_path: str | None = None,
) -> DataFrame:
    """Impute missing batch features with saved fill values, so that imputation does not depend on other batch rows.

    If ``fill_values_path`` is omitted, the values are first fitted on history and saved.
    """
    output_dir = output_dir or new_folder_path(spark, "filled-features")
    if fill_values_path is None:
        fit_fill_values(spark, data_dir, output_dir)
    fill_values = FillValues.load(
        spark, fill_values_path or f"{output_dir}/fill_values.parquet"
    )
    imputed_df = fill_values.apply(_build_all_batch_features(Tables(spark, data_dir)))
    return _store_and_select_overview(
        imputed_df, f"{output_dir}/filled_features.parquet"
    )


def feature_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per feature column before and after imputation, to show which nulls a model must still handle."""
    features = materialize(_build_all_batch_features(Tables(spark, data_dir)))
    nulls_before = column_profile(features).select(
        "column_name", "n_rows", F.col("n_missing").alias("nulls_before")
    )
    nulls_after = column_profile(impute_from_own_statistics(features)).select(
        "column_name", F.col("n_missing").alias("nulls_after")
    )
    return nulls_before.join(nulls_after, "column_name")


def select_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the imputed batch features that the catalog marks as model inputs, and fail if any is missing."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "model-inputs")
    input_columns = Catalog(tables.feature_catalog).model_inputs()
    features = build_scoring_features(
        tables.card_transactions,
        tables.new_transactions,
        Profiles.of(tables),
        with_prerequisites(input_columns),
    )
    model_input_df = model_input_table(
        impute_from_own_statistics(materialize(features)), input_columns
    )
    return one_row_per_feature(
        store_parquet(model_input_df, f"{output_dir}/model_inputs.parquet"),
        input_columns,
    )


def build_feature_groups(
    spark: SparkSession,
    data_dir: str,
    groups: Iterable[str] = ("flag", "espacial", "variação"),
) -> DataFrame:
    """Compute only the batch features in the given catalog groups and their dependencies."""
    tables = Tables(spark, data_dir)
    group_by_feature = Catalog(tables.feature_catalog).members(groups)
    feature_names = [name for name in names.ALL_FEATURES if name in group_by_feature]
    features = build_scoring_features(
        tables.card_transactions,
        tables.new_transactions,
        Profiles.of(tables),
        feature_names,
    )
    unpivoted_df = one_row_per_feature(
        features,
        [
            name
            for name in numeric_or_boolean_columns(features)
            if name in group_by_feature
        ],
    )
    with_group_df = unpivoted_df.withColumn("grupo", F.col("nome")).replace(
        group_by_feature, subset="grupo"
    )
    return with_group_df.select("transaction_id", "nome", "grupo", "value")

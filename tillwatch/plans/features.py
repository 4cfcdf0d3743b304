"""Feature engineering jobs for the labelled transaction history."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features import names
from tillwatch.features.baselines import compare_to_point_in_time_baselines
from tillwatch.features.catalog import Catalog
from tillwatch.features.derive import (
    LOOKBACK_COLUMNS,
    build_training_features,
    build_long_window_features,
)
from tillwatch.features.formulas import select_features
from tillwatch.features.places import Profiles, compute_customer_centroids
from tillwatch.functions.clock import DAY
from tillwatch.operators.timeline import Layout, with_timeline_columns
from tillwatch.operators.trailing import TrailingWindow
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.tables import Tables
from tillwatch.workspace import new_folder_path


def _history_features(
    spark: SparkSession, data_dir: str, wanted: Sequence[str]
) -> DataFrame:
    history = Tables(spark, data_dir).card_transactions.select(*LOOKBACK_COLUMNS)
    return build_training_features(history, names=wanted).select(
        "transaction_id", *wanted
    )


def training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all 79 features for the labelled history and write the feature table used by training and scoring."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "training-features")
    features = build_training_features(tables.card_transactions, Profiles.of(tables))
    stored = store_parquet(features, f"{output_dir}/feature_history.parquet")
    return stored.select(names.overview_columns(stored.columns))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each transaction's date, calendar fields and period of day from its wall-clock time."""
    return select_features(
        Tables(spark, data_dir).card_transactions,
        ["transaction_id", "tx_date", *names.CALENDAR],
    )


def customer_terminal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in kilometres from the customer's home to each transaction's terminal."""
    tables = Tables(spark, data_dir)
    return select_features(
        Profiles.of(tables).locate(tables.card_transactions),
        ["transaction_id", names.DISTANCE],
    )


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of the customer's amounts over the six trailing windows."""
    return _history_features(
        spark, data_dir, names.window_columns("count", "total", "mean")
    )


def rolling_median_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and maximum of the customer's amounts over the six trailing windows."""
    return _history_features(spark, data_dir, names.window_columns("median", "max"))


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation and each amount's z-score over the customer's trailing windows."""
    return _history_features(spark, data_dir, names.window_columns("std", "zscore"))


def rolling_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios of the customer's last-hour activity to each longer window, to detect sudden bursts."""
    return _history_features(spark, data_dir, names.WINDOW_RATIOS)


def customer_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the customer's overall mean and median."""
    return _history_features(spark, data_dir, names.SPENDING_FEATURES)


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's transaction frequency and spending for each transaction's hour of day."""
    return _history_features(spark, data_dir, ["tx_hour", *names.HOURLY_FEATURES])


def gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the customer's previous transaction and their typical gap between transactions."""
    return _history_features(
        spark, data_dir, ["time_since_last_tx", *names.TIME_GAP_FEATURES]
    )


def amount_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's relative change from the customer's last non-null amount, or 0 if undefined."""
    return _history_features(spark, data_dir, ["tx_amount_variation"])


def behaviour_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven non-null flags for anomalous and repetitive transactions."""
    return _history_features(spark, data_dir, names.FLAGS)


def long_window_features(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Aggregate the customer's spending over trailing windows, by default one day, week and month."""
    return build_long_window_features(Tables(spark, data_dir).card_transactions, days)


def distance_from_usual_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each customer's home to the centroid of their transaction locations."""
    tables = Tables(spark, data_dir)
    return compute_customer_centroids(tables.card_transactions, Profiles.of(tables))


def daily_baseline_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each transaction's point-in-time baselines as of its daily scoring run, to avoid leakage in training."""
    return compare_to_point_in_time_baselines(Tables(spark, data_dir).card_transactions)


def approx_rolling_median(
    spark: SparkSession, data_dir: str, relative_error: float = 0.005
) -> DataFrame:
    """Estimate the trailing 24-hour median amount to within ``relative_error``.

    Amounts are first quantized to a logarithmic grid, so an account's timeline slices exchange only a few thousand
    distinct values regardless of its transaction volume.
    """
    step = 2 * math.log1p(relative_error)
    amount = F.col("tx_amount")
    quantized = F.when(amount == 0, 0.0).otherwise(
        F.signum(amount) * F.exp(F.rint(F.log(F.abs(amount)) / step) * step)
    )
    history = Tables(spark, data_dir).card_transactions
    events = with_timeline_columns(
        history.select(
            "transaction_id", "tx_datetime", "customer_id", quantized.alias("tx_amount")
        )
    )
    windows = [
        TrailingWindow(
            "tx_amount", DAY, {"count": "n_amounts", "median": "median_amount"}
        )
    ]
    window_stats = Layout.estimate(events, windows).apply(
        events, lambda timeline: timeline.trailing(windows)
    )
    return window_stats.select("transaction_id", "n_amounts", "median_amount")


def _load_catalog(tables: Tables, path: str | None) -> Catalog:
    return Catalog.read(tables.spark, path) if path else Catalog(tables.feature_catalog)


def feature_book(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Build a data dictionary for the feature table from the catalog. Only the table's schema is derived."""
    tables = Tables(spark, data_dir)
    return _load_catalog(tables, catalog_path).describe(
        build_training_features(tables.card_transactions.limit(0), Profiles.of(tables))
    )


def features_by_group(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """List the model's inputs in each catalog group. ``catalog_path`` may point to a table or a JSON catalog."""
    return _load_catalog(Tables(spark, data_dir), catalog_path).model_inputs_by_group()

"""Exploratory analysis jobs: data profiling, fraud trends and differences between classes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.features.catalog import Catalog
from tillwatch.features.derive import build_training_features
from tillwatch.features.formulas import feature
from tillwatch.features.names import ALL_FEATURES, LABEL
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TimeSplit
from tillwatch.models.labels import SEED, is_fraud, filter_labelled, shuffle_key
from tillwatch.operators.profiling import box_figures, column_profile, correlations
from tillwatch.sources.columns import numeric_or_boolean_columns, numeric_columns
from tillwatch.sources.tables import Tables

CLASS_MEASURES = ("tx_amount", "tx_time_seconds")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts, column types and missing values of the three raw input tables."""
    tables = Tables(spark, data_dir)
    inputs = {
        "card_transactions": tables.card_transactions,
        "customer_profiles": tables.customer_profiles,
        "terminal_profiles": tables.terminal_profiles,
    }
    profiles = [
        column_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in inputs.items()
    ]
    return reduce(DataFrame.unionByName, profiles).drop("abs_total")


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` random transactions, deterministically for a given seed regardless of input order."""
    return (
        Tables(spark, data_dir)
        .card_transactions.orderBy(shuffle_key(seed), "transaction_id")
        .limit(size)
    )


def first_rows(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the earliest transactions, numbered from 1."""
    sort_cols = ["tx_datetime", "transaction_id"]
    earliest = Tables(spark, data_dir).card_transactions.orderBy(sort_cols).limit(size)
    return earliest.select(
        F.row_number().over(Window.orderBy(sort_cols)).alias("position"), "*"
    )


def daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraud rate and flag the train/test cutoff date, to check for drift between the periods."""
    history = Tables(spark, data_dir).card_transactions
    daily_counts = history.groupBy(feature("tx_date")).agg(
        F.count("*").alias("n_tx"),
        F.count(LABEL).alias("n_labelled"),
        F.count_if(is_fraud()).alias("n_fraud"),
    )
    return daily_counts.select(
        "*",
        F.try_divide("n_fraud", "n_labelled").alias("fraud_rate"),
        (F.col("tx_date") == F.to_date(TimeSplit.fit(history).cut)).alias(
            "is_cut_date"
        ),
    )


def mean_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean amounts of fraudulent and legitimate transactions."""
    by_class = filter_labelled(Tables(spark, data_dir).card_transactions).groupBy(LABEL)
    return by_class.agg(
        F.count("*").alias("n_tx"),
        F.count("tx_amount").alias("n_amounts"),
        F.avg("tx_amount").alias("mean_amount"),
    )


def _unpivot_class_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = filter_labelled(Tables(spark, data_dir).card_transactions)
    return labelled.unpivot(LABEL, list(CLASS_MEASURES), "measure", "value").where(
        F.col("value").isNotNull()
    )


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of amount and time for each class."""
    return box_figures(_unpivot_class_measures(spark, data_dir), ["measure", LABEL])


def approx_quartiles_by_class(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the quartiles of amount and time for each class in a single pass."""
    summary = (
        _unpivot_class_measures(spark, data_dir)
        .groupBy("measure", LABEL)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], int(1 / rank_error)).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = [
        F.col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return summary.select("measure", LABEL, "n", "min_value", *quartiles, "max_value")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric transaction and location columns."""
    tables = Tables(spark, data_dir)
    with_locations = Profiles.of(tables).locate(tables.card_transactions)
    return correlations(with_locations, numeric_columns(with_locations))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the model's inputs and the label, to find redundant features."""
    tables = Tables(spark, data_dir)
    selected_cols = {LABEL, *Catalog(tables.feature_catalog).model_inputs()}
    feature_names = [name for name in ALL_FEATURES if name in selected_cols]
    features = build_training_features(
        tables.card_transactions, Profiles.of(tables), feature_names
    )
    pairs = correlations(
        features,
        [
            name
            for name in numeric_or_boolean_columns(features)
            if name in selected_cols
        ],
    )
    return pairs.where("column_a < column_b")

"""Jobs that sort the labelled history, split it by time and build the model tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.encoding import PeriodShares
from tillwatch.features.formulas import feature
from tillwatch.features.model_tables import ModelTables
from tillwatch.features.names import (
    ALL_INPUTS,
    DISTANCE,
    LABEL,
    SELECTED_INPUTS,
    overview_columns,
)
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TRAIN_FRACTION, TimeSplit, union_splits
from tillwatch.functions.clock import to_epoch_micros, from_epoch_micros
from tillwatch.models.labels import (
    SEED,
    balanced_weight,
    class_sizes,
    fixed_weight,
    filter_labelled,
    with_folds,
)
from tillwatch.operators.ordering import with_position
from tillwatch.session import run_concurrently
from tillwatch.sources.sinks import store_csv, store_parquet
from tillwatch.sources.tables import Tables
from tillwatch.workspace import new_folder_path


def _split_sizes(history: DataFrame, split: TimeSplit) -> DataFrame:
    return history.agg(
        split.cut.alias("cut"),
        F.count("*").alias("n_rows"),
        F.count_if(split.is_train).alias("n_train"),
        F.count_if(~split.is_train).alias("n_test"),
    )


def time_quantile(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Compute the exact train/test cutoff timestamp and the row count of each split."""
    history = Tables(spark, data_dir).card_transactions
    return _split_sizes(history, TimeSplit.fit(history, train_share)).drop("n_rows")


def approx_time_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate the train/test cutoff in a single pass, then compute the exact row count of each split."""
    history = Tables(spark, data_dir).card_transactions
    cutoff_micros = history.agg(
        to_epoch_micros(
            F.percentile_approx("tx_datetime", train_share, int(1 / rank_error))
        )
    ).first()[0]
    return _split_sizes(
        history,
        TimeSplit(None if cutoff_micros is None else from_epoch_micros(cutoff_micros)),
    )


def prepare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history by time, add locations and write the train and test sets.

    The test rows are also exported as raw CSV, the format in which new batches arrive.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "train-test")
    profiles = Profiles.of(tables)
    train, test = TimeSplit.fit(tables.card_transactions).apply(
        tables.card_transactions
    )

    def add_date_and_locations(df: DataFrame) -> DataFrame:
        return profiles.locate(df.select("*", feature("tx_date")))

    write_tasks = [
        lambda: store_parquet(
            add_date_and_locations(train),
            f"{output_dir}/train.parquet",
            compression="zstd",
        ),
        lambda: store_parquet(
            add_date_and_locations(test), f"{output_dir}/test.parquet"
        ),
        lambda: store_csv(test, f"{output_dir}/test_raw.csv"),
    ]
    stored_train, stored_test, _ = run_concurrently(spark, write_tasks)
    return union_splits(stored_train, stored_test)


def full_model_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test tables with all 80 inputs imputed and encoded, and save the train features as history."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "model-tables")
    model_tables = ModelTables.build(
        tables.card_transactions,
        ALL_INPUTS,
        Profiles.of(tables),
        f"{output_dir}/feature_history.parquet",
    )
    combined = model_tables.save(output_dir).stacked()
    return combined.select(overview_columns(combined.columns))


def build_selected_model_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs: Sequence[str] = SELECTED_INPUTS,
) -> DataFrame:
    """Write train and test tables with only the listed inputs, in that order. An unknown name fails the job."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "model-tables")
    profiles = Profiles.of(tables) if DISTANCE in inputs else None
    return (
        ModelTables.build(tables.card_transactions, inputs, profiles)
        .save(output_dir)
        .stacked()
    )


def frequency_encode_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the period of day, computing relative frequencies separately for train and test."""
    history = Tables(spark, data_dir).card_transactions
    split = TimeSplit.fit(history)
    df = history.select("*", feature("tx_period_day"))
    train_frequency, test_frequency = (
        PeriodShares.fit(split_df).encoded() for split_df in split.apply(df)
    )
    encoded = F.when(split.is_train, train_frequency).otherwise(test_frequency)
    return df.select(
        "transaction_id", split.side, "tx_period_day", encoded.alias("tx_period_day_fe")
    )


def order_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history sorted by time and assign global row numbers in both time and customer order."""
    history = Tables(spark, data_dir).card_transactions
    output_dir = output_dir or new_folder_path(spark, "ordered")
    time_keys = ["tx_datetime", "transaction_id"]
    customer_keys = ["customer_id", "tx_datetime", "transaction_id"]
    sort_tasks = [
        lambda: with_position(
            history, time_keys, "time_position", f"{output_dir}/transactions.parquet"
        ),
        lambda: with_position(
            history.select(customer_keys), customer_keys, "customer_position"
        ),
    ]
    time_positions, customer_positions = run_concurrently(spark, sort_tasks)
    joined = customer_positions.join(
        time_positions.select("transaction_id", "time_position"), "transaction_id"
    )
    return joined.select(
        "transaction_id",
        "customer_id",
        "tx_datetime",
        "time_position",
        "customer_position",
    )


def compute_class_weights(
    spark: SparkSession, data_dir: str, fraud_weight: float = 4.0
) -> DataFrame:
    """Compute balanced and fixed class weights for labelled rows to offset class imbalance in training."""
    labelled = filter_labelled(Tables(spark, data_dir).card_transactions)
    balanced = balanced_weight(class_sizes(labelled))
    fixed = fixed_weight(fraud_weight)
    return labelled.select(
        "transaction_id",
        LABEL,
        balanced.alias("balanced_weight"),
        fixed.alias("fixed_weight"),
    )


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign labelled rows to shuffled, reproducible folds stratified by label."""
    return with_folds(
        Tables(spark, data_dir).card_transactions.select("transaction_id", LABEL),
        n_folds,
        seed,
    )

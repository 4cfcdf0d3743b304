"""Monitoring jobs for a production model: fraud clusters, feature drift and minimum-cost thresholds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.evaluation import spells
from tillwatch.evaluation.archive import fold_scores, get_labelled_scores
from tillwatch.evaluation.calibration import compute_calibration_curve
from tillwatch.evaluation.drift import compute_psi
from tillwatch.evaluation.investigation import (
    BLAME_ITERATIONS,
    LINK_HOURS,
    LOOKBACK_HOURS,
    score_compromise_points,
    group_into_cases,
)
from tillwatch.evaluation.review import compute_review_yield
from tillwatch.evaluation.serving_skew import compute_serving_skew
from tillwatch.evaluation.thresholds import least_loss_threshold
from tillwatch.features.catalog import Catalog
from tillwatch.features.formulas import feature
from tillwatch.features.model_tables import ModelTables
from tillwatch.features.names import LABEL, SELECTED_INPUTS
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TEST
from tillwatch.functions.statistics import named
from tillwatch.models.labels import is_fraud
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.tables import Tables
from tillwatch.workspace import materialize, new_folder_path


def terminal_fraud_history(
    spark: SparkSession, data_dir: str, window_days: int = 14, label_delay_days: int = 7
) -> DataFrame:
    """Compute rolling terminal fraud statistics for each transaction to help detect compromised terminals.

    Labels take time to confirm, so the ``window_days`` window ends ``label_delay_days`` before the transaction date.
    Transactions without a terminal get zero counts and a null fraud rate.
    """
    if window_days < 1 or label_delay_days < 1:
        raise ValueError("The window and the label delay must be at least one day")
    history = Tables(spark, data_dir).card_transactions.select("*", feature("tx_date"))
    keys = ["terminal_id", "tx_date"]
    count_exprs = {"n_labelled": F.count(LABEL), "n_fraud": F.count_if(is_fraud())}
    daily_counts = history.dropna(subset=keys).groupBy(keys).agg(*named(count_exprs))

    terminal_window = Window.partitionBy("terminal_id").orderBy(F.unix_date("tx_date"))
    lagged_window = terminal_window.rangeBetween(
        1 - label_delay_days - window_days, -label_delay_days
    )
    rolling_counts = daily_counts.withColumns(
        {name: F.sum(name).over(lagged_window) for name in count_exprs}
    )
    enriched = lookup_join(history, rolling_counts, keys).select(
        "transaction_id", "terminal_id", *count_exprs
    )
    return enriched.fillna(0, list(count_exprs)).withColumn(
        "fraud_rate", F.try_divide("n_fraud", "n_labelled")
    )


def compromised_terminals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find terminal fraud episodes with multiple victims and write out the other customers exposed during each."""
    visits = materialize(
        spells.get_episode_visits(Tables(spark, data_dir).card_transactions)
    )
    output_dir = output_dir or new_folder_path(spark, "spells")
    store_parquet(
        spells.exposed_customers(visits), f"{output_dir}/exposed_customers.parquet"
    )
    return spells.summarize_episodes(visits)


def fraud_cases(
    spark: SparkSession, data_dir: str, link_hours: int = LINK_HOURS
) -> DataFrame:
    """Group fraudulent transactions linked by a shared customer or terminal into one case per attack."""
    return group_into_cases(Tables(spark, data_dir).card_transactions, link_hours)


def points_of_compromise(
    spark: SparkSession,
    data_dir: str,
    suspicion_hours: int = LOOKBACK_HOURS,
    rounds: int = BLAME_ITERATIONS,
) -> DataFrame:
    """Trace defrauded customers back to the terminals and weeks in which their card data was probably stolen."""
    return score_compromise_points(
        Tables(spark, data_dir).card_transactions, suspicion_hours, rounds
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch's serving features with the training features later computed for the same rows."""
    tables = Tables(spark, data_dir)
    report = compute_serving_skew(
        tables.card_transactions, tables.new_transactions, Profiles.of(tables)
    )
    in_model = F.col("feature").isin(Catalog(tables.feature_catalog).model_inputs())
    return report.select("feature", in_model.alias("in_model"), *report.columns[1:])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each production feature between the train and test periods.

    Test features are computed as for a new batch, so this also exposes training-serving skew.
    """
    tables = ModelTables.build(
        Tables(spark, data_dir).card_transactions, SELECTED_INPUTS
    )
    return compute_psi(tables.train, tables.test, tables.inputs)


def min_cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that minimizes monetary loss, using all of a run's out-of-fold scores as candidates."""
    return least_loss_threshold(fold_scores(Tables(spark, data_dir)), ["run_id"])


def daily_review_yield(
    spark: SparkSession, data_dir: str, capacity: int = 20
) -> DataFrame:
    """Report the fraud found by reviewing the ``capacity`` highest-scoring customers, per run and test day."""
    scored = get_labelled_scores(Tables(spark, data_dir), TEST).select(
        "*", feature("tx_date")
    )
    return compute_review_yield(scored, ["run_id", "tx_date"], capacity)


def score_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compare each run's test scores with the observed fraud rate in each score band."""
    return compute_calibration_curve(
        get_labelled_scores(Tables(spark, data_dir), TEST), ["run_id"], n_bands
    )

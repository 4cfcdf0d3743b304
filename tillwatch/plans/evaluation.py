"""Jobs that evaluate archived model scores: predictions, quality metrics and monetary loss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.evaluation import metrics
from tillwatch.evaluation.archive import (
    fold_scores,
    get_labelled_scores,
    join_scores_to_runs,
)
from tillwatch.evaluation.auc import approximate_auc, exact_auc
from tillwatch.evaluation.metrics import (
    COMPARISON_THRESHOLD,
    DEFAULT_THRESHOLD,
    PRODUCTION_THRESHOLD,
)
from tillwatch.evaluation.paired import compare_run_pairs
from tillwatch.evaluation.savings import compute_savings_by_version
from tillwatch.evaluation.thresholds import sweep_thresholds
from tillwatch.features.catalog import Catalog
from tillwatch.features.derive import LOOKBACK_COLUMNS, build_training_features
from tillwatch.features.formulas import feature
from tillwatch.features.names import FLAGS, LABEL
from tillwatch.features.splitting import TEST, TRAIN, TimeSplit
from tillwatch.functions.statistics import sum_if
from tillwatch.models.labels import is_fraud, filter_labelled
from tillwatch.sources.runs import RunArchive
from tillwatch.sources.sinks import store_json
from tillwatch.sources.tables import Tables, create_local_table
from tillwatch.workspace import new_folder_path

RUN_AND_SPLIT = ("run_id", "split")


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert scores to predicted labels using each run's threshold and write them per run."""
    tables = Tables(spark, data_dir)
    archive = RunArchive(output_dir or new_folder_path(spark, "runs"), "run_id")
    scores = join_scores_to_runs(tables.model_scores.distinct(), tables.model_runs)
    predictions = scores.withColumn(
        "fraude_predita", metrics.predict_label(F.col("score_threshold"))
    )
    stored = archive.store_predictions(
        predictions,
        (run_id for (run_id,) in tables.model_runs.select("run_id").collect()),
    )
    enriched = join_scores_to_runs(stored, tables.model_runs)
    return enriched.select(
        "run_id",
        "transaction_id",
        "score",
        "fraude_predita",
        "versao_modelo",
        "data_execucao",
    )


def run_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write run metadata and report each run's score counts and feature differences from the current catalog."""
    tables = Tables(spark, data_dir)
    runs = RunArchive(
        output_dir or new_folder_path(spark, "runs"), "run_id"
    ).store_metadata(tables.model_runs)
    counts = (
        join_scores_to_runs(tables.model_scores.distinct(), runs)
        .groupBy("run_id")
        .agg(
            F.count("score").alias("n_scored"),
            F.sum(metrics.predict_label(F.col("score_threshold"))).alias("n_flagged"),
        )
    )
    run_features = F.array_compact("features_utilizadas")
    current_features = F.lit(Catalog(tables.feature_catalog).model_inputs()).cast(
        "array<string>"
    )
    return (
        runs.join(counts, "run_id", "left")
        .fillna({"n_scored": 0, "n_flagged": 0})
        .withColumn(
            "dropped_features",
            F.sort_array(F.array_except(run_features, current_features)),
        )
        .withColumn(
            "added_features",
            F.sort_array(F.array_except(current_features, run_features)),
        )
    )


def label_outcomes(
    spark: SparkSession, data_dir: str, threshold: float = COMPARISON_THRESHOLD
) -> DataFrame:
    """Assign a confusion matrix outcome to each test prediction, keeping rows with a missing label or score."""
    tables = Tables(spark, data_dir)
    scores = tables.model_scores.where(F.col("split") == TEST).distinct()
    return scores.join(tables.card_transactions, "transaction_id", "left").select(
        "run_id",
        "transaction_id",
        LABEL,
        metrics.predict_label(threshold).alias("predicted"),
        metrics.outcome(threshold).alias("outcome"),
    )


def misclassified_transactions(
    spark: SparkSession, data_dir: str, threshold: float = PRODUCTION_THRESHOLD
) -> DataFrame:
    """List each run's false positives and false negatives with transaction details for analyst review."""
    misclassified = get_labelled_scores(Tables(spark, data_dir)).where(
        metrics.predict_label(threshold) != F.col(LABEL)
    )
    detail_cols = ["score", "tx_datetime", "customer_id", "terminal_id", "tx_amount"]
    return misclassified.select(
        "run_id",
        "transaction_id",
        "split",
        metrics.outcome(threshold).alias("outcome"),
        *detail_cols,
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix of each run and split, as counts and as percentages of the actual class."""
    return metrics.compute_confusion_matrix(
        get_labelled_scores(Tables(spark, data_dir)), RUN_AND_SPLIT, threshold
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each run and split."""
    return exact_auc(get_labelled_scores(Tables(spark, data_dir)), RUN_AND_SPLIT)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of each run and split to within 0.005, without sorting the scores."""
    return approximate_auc(get_labelled_scores(Tables(spark, data_dir)), RUN_AND_SPLIT)


def evaluate_train_test(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report each run's confusion counts, AUC, precision, recall and F1 on every split."""
    split_metrics = metrics.evaluate(
        get_labelled_scores(Tables(spark, data_dir)), RUN_AND_SPLIT, threshold
    )
    return split_metrics.select(
        *RUN_AND_SPLIT, *metrics.OUTCOMES, *metrics.QUALITY_METRICS
    )


def compare_models(
    spark: SparkSession, data_dir: str, threshold: float = COMPARISON_THRESHOLD
) -> DataFrame:
    """Pivot each run's train and test metrics into one row to reveal overfitting."""
    tables = Tables(spark, data_dir)
    split_metrics = metrics.evaluate(
        get_labelled_scores(tables, TRAIN, TEST), RUN_AND_SPLIT, threshold
    )
    pivoted = metrics.pivot_by_split(split_metrics, ["run_id"])
    enriched = pivoted.join(tables.model_runs, "run_id", "left")
    return enriched.select(
        "run_id", "model_name", "versao_modelo", *pivoted.columns[1:]
    )


def fold_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = PRODUCTION_THRESHOLD,
) -> DataFrame:
    """Write the mean and standard deviation of each run's quality metrics and loss across folds as JSON."""
    output_dir = output_dir or new_folder_path(spark, "reports")
    fold_metrics = metrics.evaluate(
        fold_scores(Tables(spark, data_dir)), ["run_id", "fold"], threshold
    )
    summary = metrics.summarize_folds(fold_metrics, ["run_id"]).drop(
        "n_rows", "n_fraud"
    )
    return store_json(summary, f"{output_dir}/fold_summary.json")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds from 0.10 to 0.90 on each run's out-of-fold scores and flag the one with the best F1."""
    return sweep_thresholds(fold_scores(Tables(spark, data_dir)), ["run_id"])


def baseline_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total transaction amount and the fraud loss with no blocking for the train and test splits."""
    history = Tables(spark, data_dir).card_transactions
    return history.groupBy(TimeSplit.fit(history).side).agg(
        F.count("*").alias("n_tx"),
        F.count_if(is_fraud()).alias("n_fraud"),
        sum_if(F.lit(True), F.col("tx_amount")).alias("total_amount"),
        sum_if(is_fraud(), F.col("tx_amount")).alias("baseline"),
    )


def loss_report(
    spark: SparkSession, data_dir: str, threshold: float = COMPARISON_THRESHOLD
) -> DataFrame:
    """Compare each run's misclassification cost on its test rows with the no-model baseline on the same rows."""
    totals = metrics.aggregate_outcomes(
        get_labelled_scores(Tables(spark, data_dir), TEST), ["run_id"], threshold
    )
    return totals.select(
        "run_id",
        *(f"{name}_amount" for name in metrics.OUTCOMES),
        *metrics.COST_METRICS,
    )


def daily_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily misclassifications and cumulative savings over the test period, using each run's threshold."""
    tables = Tables(spark, data_dir)
    scores = join_scores_to_runs(get_labelled_scores(tables, TEST), tables.model_runs)
    daily_totals = metrics.aggregate_outcomes(
        scores, ["run_id", feature("tx_date")], F.col("score_threshold")
    )
    running_saving = F.sum(F.col("baseline") - F.col("loss")).over(
        Window.partitionBy("run_id").orderBy("tx_date")
    )
    counts = [
        F.col("n_rows").alias("n_tx"),
        F.col("fn").alias("n_missed"),
        F.col("fp").alias("n_false_alarms"),
    ]
    return daily_totals.select(
        "run_id",
        "tx_date",
        *counts,
        "baseline",
        "loss",
        running_saving.alias("running_saving"),
    )


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of runs for significant differences in AUC and monetary loss on the test rows both scored."""
    tables = Tables(spark, data_dir)
    return compare_run_pairs(
        join_scores_to_runs(get_labelled_scores(tables, TEST), tables.model_runs)
    )


def savings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's loss by version and latest-version savings as JSON, using the same test transactions."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "reports")
    return store_json(
        compute_savings_by_version(
            get_labelled_scores(tables, TEST), tables.model_runs
        ),
        f"{output_dir}/savings.json",
    )


def flag_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each behavioural flag as a standalone blocking rule, providing a baseline for the models."""
    history = Tables(spark, data_dir).card_transactions.select(*LOOKBACK_COLUMNS, LABEL)
    flags = filter_labelled(build_training_features(history, names=FLAGS))
    flag_scores = flags.unpivot(
        [LABEL, "tx_amount"],
        [F.col(flag).cast("double") for flag in FLAGS],
        "flag",
        "score",
    )
    totals = metrics.aggregate_outcomes(flag_scores, ["flag"], threshold=1.0)
    report = create_local_table(
        spark, [(flag,) for flag in FLAGS], {"flag": "string"}
    ).join(totals, "flag", "left")
    return report.select(
        "flag", *metrics.OUTCOMES, "precision", "recall", "f1", "baseline", "loss"
    ).fillna(0)

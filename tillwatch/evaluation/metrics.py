"""Predictions, confusion counts, and quality and cost metrics.

These functions take *scored rows*: a ``score``, the label and, for cost metrics, ``tx_amount``. ``group_cols``
identifies the model, split or fold. A false negative costs its amount, and so does a false positive, as a lost sale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.evaluation.auc import exact_auc
from tillwatch.features.names import LABEL
from tillwatch.features.splitting import TEST, TRAIN
from tillwatch.functions.statistics import named, share, sum_if

# Decision thresholds for exploration, model comparison and production.
DEFAULT_THRESHOLD = 0.5
COMPARISON_THRESHOLD = 0.4
PRODUCTION_THRESHOLD = 0.3

# Maps each outcome to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
UNKNOWN_OUTCOME = "Erro"
QUALITY_METRICS = ("auc", "precision", "recall", "f1")
COST_METRICS = ("baseline", "loss", "reduction_pct")

Threshold = float | Column


def predict_label(threshold: Threshold) -> Column:
    """Return 1 if the score is at or above the threshold, 0 if it is below, and null if it is null."""
    return (F.col("score") >= threshold).cast("int")


def outcome_conditions(threshold: Threshold) -> dict[str, Column]:
    label = F.col(LABEL)
    prediction = predict_label(threshold)
    return {
        name: (label == actual) & (prediction == predicted)
        for name, (actual, predicted) in OUTCOMES.items()
    }


def outcome(threshold: Threshold) -> Column:
    """Return ``TP``, ``FP``, ``FN`` or ``TN``, or ``UNKNOWN_OUTCOME`` if the label or score is null."""
    branches = [
        F.when(condition, name.upper())
        for name, condition in outcome_conditions(threshold).items()
    ]
    return F.coalesce(*branches, F.lit(UNKNOWN_OUTCOME))


def outcome_aggregates(threshold: Threshold) -> dict[str, Column]:
    """Return row count and total amount aggregates for each outcome. All are additive across groups."""
    conditions = outcome_conditions(threshold)
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    return counts | {
        f"{name}_amount": sum_if(condition, F.col("tx_amount"))
        for name, condition in conditions.items()
    }


def with_rates(totals: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and cost metrics to outcome totals."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    baseline = F.col("tp_amount") + F.col("fn_amount")
    loss = F.col("fn_amount") + F.col("fp_amount")
    return totals.withColumns(
        {
            "precision": share(tp, tp + fp),
            "recall": share(tp, tp + fn),
            "f1": share(2 * tp, 2 * tp + fp + fn),
            "baseline": baseline,
            "loss": loss,
            "reduction_pct": reduction_pct(baseline, loss),
        }
    )


def reduction_pct(baseline: Column, loss: Column) -> Column:
    """Return the percentage reduction in loss relative to the no-model baseline."""
    return F.round((1 - F.try_divide(loss, baseline)) * 100, 2)


def aggregate_outcomes(
    scored: DataFrame, group_cols: Sequence[str | Column], threshold: Threshold
) -> DataFrame:
    """Compute outcome totals and rates per group in a single aggregation."""
    return with_rates(
        scored.groupBy(*group_cols).agg(
            F.count("*").alias("n_rows"), *named(outcome_aggregates(threshold))
        )
    )


def evaluate(
    scored: DataFrame, group_cols: Sequence[str], threshold: Threshold
) -> DataFrame:
    """Compute the ``aggregate_outcomes`` metrics plus class counts and exact AUC in a single pass over the rows."""
    return with_rates(
        exact_auc(
            scored, group_cols, {"n_rows": F.count("*")} | outcome_aggregates(threshold)
        )
    )


def compute_confusion_matrix(
    scored: DataFrame, group_cols: Sequence[str], threshold: Threshold
) -> DataFrame:
    """Return four rows per group, including empty cells, each with its count and percentage of the actual class."""
    cells = []
    for name, (actual, predicted) in OUTCOMES.items():
        class_count = F.col("tp") + F.col("fn") if actual else F.col("fp") + F.col("tn")
        cell = {
            "actual": F.lit(actual),
            "predicted": F.lit(predicted),
            "n": F.col(name),
        }
        cells.append(
            F.struct(
                *named(
                    cell
                    | {"pct_of_actual": F.try_divide(100 * F.col(name), class_count)}
                )
            )
        )
    return aggregate_outcomes(scored, group_cols, threshold).select(
        *group_cols, F.inline(F.array(*cells))
    )


def pivot_by_split(
    split_metrics: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str] = QUALITY_METRICS,
) -> DataFrame:
    """Pivot one row per split into ``<metric>_train`` and ``<metric>_test`` columns."""
    aggregates = {
        f"{metric}_{split}": F.max(F.when(F.col("split") == split, F.col(metric)))
        for metric in metrics
        for split in (TRAIN, TEST)
    }
    return split_metrics.groupBy(*group_cols).agg(*named(aggregates))


def summarize_folds(fold_metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of quality metrics and loss across folds."""
    aggregates = {
        "n_folds": F.count("*"),
        "n_rows": F.sum("n_rows"),
        "n_fraud": F.sum("n_fraud"),
    }
    for metric in (*QUALITY_METRICS, "loss"):
        aggregates |= {
            f"{metric}_mean": F.avg(metric),
            f"{metric}_std": F.stddev_pop(metric),
        }
    return fold_metrics.groupBy(*group_cols).agg(*named(aggregates))


def select_best_by_f1(summary: DataFrame) -> Row:
    """Return the row with the highest ``f1_mean``, breaking ties by ``model`` in descending order."""
    return summary.orderBy(F.desc("f1_mean"), F.desc("model")).first()

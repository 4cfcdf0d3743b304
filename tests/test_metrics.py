"""Tests for quality and cost metrics, using cases small enough to verify by hand."""

from tillwatch.evaluation import metrics
from tillwatch.sources.tables import create_local_table

SCORED_SCHEMA = {
    "model": "string",
    "fold": "int",
    "tx_fraud": "int",
    "score": "double",
    "tx_amount": "double",
}


def test_metrics_with_one_row_per_outcome(spark):
    rows = [
        ("m", 0, 1, 0.9, 100.0),
        ("m", 0, 1, 0.2, 50.0),
        ("m", 0, 0, 0.3, 30.0),
        ("m", 0, 0, 0.2, 10.0),
    ]
    scored_df = create_local_table(spark, rows, SCORED_SCHEMA)
    assert [row[0] for row in scored_df.select(metrics.outcome(0.3)).collect()] == [
        "TP",
        "FN",
        "FP",
        "TN",
    ]
    actual = (
        metrics.evaluate(scored_df, ["model"], 0.3)
        .select(*metrics.QUALITY_METRICS, *metrics.COST_METRICS)
        .first()
    )
    assert tuple(actual) == (0.625, 0.5, 0.5, 0.5, 150, 80, 46.67)


def test_empty_classes_give_zero_rates_and_null_auc(spark):
    scored_df = create_local_table(spark, [("m", 0, 0, 0.1, None)], SCORED_SCHEMA)
    actual = (
        metrics.evaluate(scored_df, ["model"], 0.5)
        .select(*metrics.QUALITY_METRICS, *metrics.COST_METRICS)
        .first()
    )
    assert tuple(actual) == (None, 0, 0, 0, 0, 0, None)
    matrix_df = (
        metrics.compute_confusion_matrix(scored_df, ["model"], 0.5)
        .drop("model")
        .orderBy("actual", "predicted")
    )
    assert matrix_df.collect() == [
        (0, 0, 1, 100),
        (0, 1, 0, 0),
        (1, 0, 0, None),
        (1, 1, 0, None),
    ]


def test_fold_summary_uses_population_stddev(spark):
    scored_df = create_local_table(
        spark,
        [("m", 0, 1, 0.1, 1.0), ("m", 1, 1, 0.1, 3.0), ("m", 1, 0, 0.0, 9.0)],
        SCORED_SCHEMA,
    )
    actual = metrics.summarize_folds(
        metrics.evaluate(scored_df, ["model", "fold"], 0.5), ["model"]
    ).first()
    assert (
        actual.n_folds,
        actual.loss_mean,
        actual.loss_std,
        actual.auc_mean,
        actual.auc_std,
    ) == (2, 2, 1, 1, 0)


def test_f1_tie_selects_last_model_by_name(spark):
    rows = [("boosted_a", 0.5), ("boosted_b", 0.5), ("z", 0.4)]
    summary_df = create_local_table(
        spark, rows, {"model": "string", "f1_mean": "double"}
    )
    assert metrics.select_best_by_f1(summary_df).model == "boosted_b"

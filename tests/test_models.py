"""Tests for the training jobs, using a few shallow trees. Reports are recomputed in SQL from the saved scores."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql
from tillwatch.features.model_tables import ModelTables
from tillwatch.features.names import ALL_INPUTS, RAW_INPUTS, SELECTED_INPUTS
from tillwatch.models.fitted import FraudModel
from tillwatch.models.fitting import TrainingSet, fit_models
from tillwatch.models.forward import walk_forward_scores
from tillwatch.models.labels import filter_labelled
from tillwatch.models.settings import (
    BASELINE_MODELS,
    CANDIDATE_MODELS,
    FOREST_MODELS,
    PRODUCTION_MODEL,
    Boosting,
    ForestConfig,
)
from tillwatch.plans import training
from tillwatch.plans.evaluation_sql import FOLD_METRIC_AGGREGATES, evaluation_query
from tillwatch.plans.features_sql import DAILY_BASELINE_BACKFILL
from tillwatch.sources.columns import MissingColumnsError
from tillwatch.sources.tables import Tables

FAST_BOOSTING_CONFIG = Boosting(
    n_trees=3,
    max_depth=3,
    learning_rate=0.3,
    row_share=0.8,
    input_share=0.8,
    fraud_weight=2,
)
FAST_MODEL_CONFIGS = {
    "boosted_a": FAST_BOOSTING_CONFIG,
    "boosted_b": replace(FAST_BOOSTING_CONFIG, max_depth=1),
}


def shrink_model_configs(models: dict) -> dict:
    return {
        name: replace(settings, n_trees=3, max_depth=3)
        for name, settings in models.items()
    }


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(directory.glob("*.json"))
        for line in part.read_text().splitlines()
    ]


def assert_report_matches_scores(
    report_df, scores_df, group_by: str, threshold: float
) -> None:
    expected = run_sql(
        evaluation_query("FROM scores", group_by, threshold), scores=scores_df
    )
    assert_same_rows(report_df, expected.select(report_df.columns))


@pytest.fixture(scope="module")
def tables(spark, medium_dir):
    return ModelTables.build(
        Tables(spark, medium_dir).card_transactions, SELECTED_INPUTS
    )


def test_fitted_trees_respect_hyperparameters(tables):
    trees = list(TrainingSet(tables.train, tables.inputs).fit(PRODUCTION_MODEL).trees())
    assert (len(trees), max(tree.depth[-1] for tree in trees)) == (372, 6)
    assert max(len(set(tree.input[~tree.is_leaf])) for tree in trees) <= round(
        0.64 * 27
    )
    sample_sizes = [tree.n_rows[0] for tree in trees]
    assert (
        sample_sizes
        == pytest.approx(
            [0.942 * filter_labelled(tables.train).count()] * 372, rel=0.01
        )
        and len(set(sample_sizes)) > 30
    )


def test_large_fit_is_independent_of_row_order_and_concurrent_fits(spark):
    noise_cols = [
        F.xxhash64("id", F.lit(name)).cast("double").alias(name) for name in RAW_INPUTS
    ]
    train_df = spark.range(60_000).select(
        F.expr("id AS transaction_id"),
        F.expr("INT(id % 7 = 0) AS tx_fraud"),
        *noise_cols,
    )
    single_fit = fit_models(train_df, RAW_INPUTS, {"0": FAST_BOOSTING_CONFIG})
    concurrent_fits = fit_models(
        train_df.repartition(3, "tx_amount"),
        RAW_INPUTS,
        dict.fromkeys("01234567", FAST_BOOSTING_CONFIG),
    )
    sample_df = train_df.where("transaction_id < 1000")
    assert_same_rows(
        single_fit["0"].score(sample_df), concurrent_fits["0"].score(sample_df)
    )


def test_scoring_resolves_features_by_name_and_reports_missing_columns(tables):
    model = TrainingSet(tables.train, tables.inputs).fit(FAST_BOOSTING_CONFIG)
    reordered_df = model.score(tables.test.select(tables.test.columns[::-1]))
    assert_same_rows(
        reordered_df.select(*tables.test.columns, "score"), model.score(tables.test)
    )
    with pytest.raises(MissingColumnsError, match="tx_amount, month"):
        model.score(tables.test.drop("month", "tx_amount"))


@pytest.mark.parametrize("settings", [FAST_BOOSTING_CONFIG, ForestConfig(3, 3)])
def test_training_without_fraud_gives_low_scores(tables, settings):
    model = TrainingSet(tables.train.where("tx_fraud = 0"), RAW_INPUTS).fit(settings)
    assert 0 <= model.score(tables.test).agg(F.max("score")).first()[0] < 0.3


@pytest.mark.parametrize(
    "job, models",
    [
        (training.train_random_forest, shrink_model_configs(FOREST_MODELS)),
        (training.train_boosted_trees, FAST_MODEL_CONFIGS),
    ],
)
def test_all_test_rows_are_scored_despite_nulls(spark, awkward_dir, job, models):
    scored_pdf = job(spark, awkward_dir, models=models).toPandas()
    test_split = run_sql(
        "FROM card_transactions QUALIFY tx_datetime >= quantile_cont(tx_datetime, 0.8) OVER ()",
        awkward_dir,
    )
    for name in models:
        assert sorted(scored_pdf.transaction_id[scored_pdf.model == name]) == sorted(
            test_split["transaction_id"].to_pylist()
        )
    assert scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.4)).all()


def test_balanced_class_weights_increase_mean_score(spark, small_dir):
    scored_df = training.train_random_forest(
        spark, small_dir, shrink_model_configs(FOREST_MODELS)
    )
    means = dict(scored_df.groupBy("model").avg("score").collect())
    assert means["balanced"] > means["plain"]


@pytest.mark.parametrize(
    "job, models, threshold, inputs",
    [
        (training.baseline_model_study, BASELINE_MODELS, 0.5, RAW_INPUTS),
        (training.feature_model_study, CANDIDATE_MODELS, 0.4, ALL_INPUTS),
    ],
)
def test_study_reports_match_saved_scores(
    spark, small_dir, tmp_path, job, models, threshold, inputs
):
    report_df = job(spark, small_dir, str(tmp_path), shrink_model_configs(models))
    assert report_df.count() == 2 * len(models)
    assert_report_matches_scores(
        report_df,
        spark.read.parquet(f"{tmp_path}/scores.parquet"),
        "model, split",
        threshold,
    )
    ranking = read_json_lines(tmp_path / "importances.json")
    assert sorted(record["feature"] for record in ranking) == sorted(inputs)
    assert ranking == sorted(ranking, key=lambda record: -record["importance"])


def test_saved_features_are_selected_by_importance(spark, small_dir, tmp_path):
    ranking = (
        training.rank_feature_importance(
            spark, small_dir, str(tmp_path), FAST_BOOSTING_CONFIG
        )
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in ranking] == list(range(1, 81))
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    selected = [row.feature for row in ranking if row.importance > 0.004]
    assert selected == [row.feature for row in ranking if row.selected]
    for split in ("train", "test"):
        assert spark.read.parquet(f"{tmp_path}/{split}.parquet").columns == [
            "transaction_id",
            *selected,
            "tx_fraud",
        ]


def test_feature_set_comparison_matches_saved_scores(spark, small_dir, tmp_path):
    report_df = training.compare_feature_sets(
        spark, small_dir, str(tmp_path), shrink_model_configs(CANDIDATE_MODELS)
    )
    model_counts_df = report_df.groupBy("feature_set", "n_features").count()
    assert sorted(model_counts_df.collect()) == [("all", 80, 3), ("selected", 27, 3)]
    for split in ("train", "test"):
        metrics_df = report_df.selectExpr(
            "feature_set",
            "model",
            f"n_{split} n_rows",
            f"auc_{split} auc",
            f"f1_{split} f1",
        )
        scores_df = spark.read.parquet(f"{tmp_path}/scores.parquet").where(
            F.col("split") == split
        )
        assert_report_matches_scores(metrics_df, scores_df, "feature_set, model", 0.4)


def test_cross_validation_scores_each_train_row_once_per_model(
    spark, small_dir, tmp_path
):
    report_df = training.cross_validate_models(
        spark, small_dir, str(tmp_path), FAST_MODEL_CONFIGS
    )
    scores_df = spark.read.parquet(f"{tmp_path}/fold_scores.parquet")
    assert_report_matches_scores(
        report_df.drop("threshold"), scores_df, "model, fold", 0.4
    )
    assert [
        record["n_folds"] for record in read_json_lines(tmp_path / "fold_summary.json")
    ] == [5, 5]

    predictions_df = training.predict_out_of_fold(spark, small_dir, FAST_MODEL_CONFIGS)
    select_exprs = [
        "model",
        "transaction_id",
        "fold",
        "tx_fraud y_true",
        "INT(score >= 0.4) y_pred",
        "score y_score",
    ]
    assert_same_rows(predictions_df, scores_df.selectExpr(*select_exprs))
    expected_sql = """SELECT transaction_id, tx_fraud AS y_true, 2 AS count FROM card_transactions
        QUALIFY tx_datetime < quantile_cont(tx_datetime, 0.8) OVER () AND tx_fraud IS NOT NULL"""
    score_counts_df = (
        predictions_df.groupBy("transaction_id", "y_true", "fold").count().drop("fold")
    )
    assert_same_rows(score_counts_df, run_sql(expected_sql, small_dir))


def test_walk_forward_validation_trains_on_labels_known_before_each_period(
    spark, awkward_dir, tmp_path
):
    scored_df = training.run_walk_forward_validation(
        spark, awkward_dir, str(tmp_path), FAST_BOOSTING_CONFIG
    )
    expected_sql = f"""
        WITH dated AS (
            SELECT *, min(tx_datetime::DATE) OVER () AS day_0, max(tx_datetime::DATE) OVER () - day_0 + 1 AS n_days,
                (6 * (tx_datetime::DATE - day_0) // n_days)::INT AS period FROM card_transactions
        )
        SELECT t.transaction_id, t.period, count(e.tx_fraud) AS n_train, t.tx_fraud, tx_amount_median_ratio,
            count(DISTINCT e.tx_fraud) = 2 AS is_scored
        FROM dated t JOIN ({DAILY_BASELINE_BACKFILL}) USING (transaction_id)
        LEFT JOIN (
            SELECT dated.*, min(labelled_at) AS known FROM dated JOIN label_times USING (transaction_id) GROUP BY ALL
        ) e ON e.period < t.period AND e.known < t.day_0 + ceil(t.period * t.n_days / 6)::INT
        WHERE t.period > 0 GROUP BY ALL"""
    actual_df = (
        scored_df.drop("predicted")
        .withColumn("is_scored", F.isnotnull("score"))
        .drop("score")
    )
    assert_same_rows(actual_df, run_sql(expected_sql, awkward_dir))
    labelled_scores_df = filter_labelled(
        spark.read.parquet(f"{tmp_path}/scores.parquet")
    ).dropna(subset="score")
    periods_df = spark.read.json(f"{tmp_path}/periods.json").select(
        "period", "auc", "precision", "recall", "f1", "loss"
    )
    assert_report_matches_scores(periods_df, labelled_scores_df, "period", 0.3)
    assert (
        read_json_lines(tmp_path / "summary.json")[0]["n_periods"]
        == periods_df.count()
        > 1
    )


def test_walk_forward_scores_ignore_future_amounts_and_unreported_labels(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    last_day_predicate = "tx_datetime >= '2025-03-11'"
    label_times_df = tables.label_times.where("transaction_id % 3 > 0")
    overrides = {
        "tx_amount": F.expr(f"if({last_day_predicate}, 5.0, tx_amount)"),
        "tx_fraud": F.expr(
            f"if({last_day_predicate} OR transaction_id % 3 = 0, 1 - tx_fraud, tx_fraud)"
        ),
    }
    original_df, perturbed_df = (
        walk_forward_scores(
            history_df, label_times_df, SELECTED_INPUTS, FAST_BOOSTING_CONFIG
        )
        .where("period < 4")
        .select("transaction_id", "score")
        for history_df in (
            tables.card_transactions,
            tables.card_transactions.withColumns(overrides),
        )
    )
    assert_same_rows(original_df, perturbed_df)
    assert original_df.select("score").distinct().count() > 3


def test_final_training_saves_best_model_refitted_on_all_rows(
    spark, small_dir, tmp_path
):
    summary_df = training.train_final_model(
        spark, small_dir, str(tmp_path), FAST_MODEL_CONFIGS
    )
    per_fold_sql = evaluation_query("FROM scores", "model, fold", 0.3)
    expected = run_sql(
        f"SELECT model, {FOLD_METRIC_AGGREGATES} FROM ({per_fold_sql}) GROUP BY model",
        scores=spark.read.parquet(f"{tmp_path}/fold_scores.parquet"),
    )
    assert_same_rows(summary_df.select(expected.column_names), expected)
    (chosen,) = summary_df.where("chosen").collect()
    assert chosen.f1_mean == pytest.approx(max(expected["f1_mean"].to_pylist()))

    train_df = spark.read.parquet(f"{tmp_path}/train.parquet")
    saved_model = FraudModel.load(f"{tmp_path}/model")
    assert tuple(saved_model.inputs) == SELECTED_INPUTS
    assert_same_rows(
        saved_model.score(train_df),
        TrainingSet(train_df, SELECTED_INPUTS)
        .fit(FAST_MODEL_CONFIGS[chosen.model])
        .score(train_df),
    )


def test_model_save_and_load_preserves_scores(spark, small_dir):
    scored_pdf = training.score_with_saved_model(
        spark, small_dir, settings=FAST_BOOSTING_CONFIG
    ).toPandas()
    assert len(scored_pdf) == 400 and scored_pdf.score.nunique() > 1
    assert (scored_pdf.score == scored_pdf.score_before_saving).all()
    assert (scored_pdf.fraude_predita == (scored_pdf.score >= 0.3)).all()

"""Jobs that train, compare, tune and apply the fraud models.

Models are fitted on the labelled rows of the training period; test labels never leak into training. Each job's
``models`` or ``settings`` argument defaults to the named configurations in ``tillwatch.models.settings``.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation import metrics
from tillwatch.evaluation.metrics import (
    COMPARISON_THRESHOLD,
    DEFAULT_THRESHOLD,
    PRODUCTION_THRESHOLD,
)
from tillwatch.features.catalog import Catalog
from tillwatch.features.model_tables import ModelTables
from tillwatch.features.names import ALL_INPUTS, LABEL, RAW_INPUTS, SELECTED_INPUTS
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TimeSplit
from tillwatch.functions.clock import EPOCH
from tillwatch.models.curves import STEP, held_out_curves
from tillwatch.models.explanations import explain
from tillwatch.models.fitted import FraudModel
from tillwatch.models.fitting import TrainingSet, fit_models, score_with_each
from tillwatch.models.forward import walk_forward_scores
from tillwatch.models.holdout import scores_by_feature_set, scores_on_both_sides
from tillwatch.models.labels import filter_labelled
from tillwatch.models.production import ScoringRun, fit_production_model
from tillwatch.models.releases import ModelRegistry, with_known_time
from tillwatch.models.selection import ModelSelection
from tillwatch.models.settings import (
    BASELINE_MODELS,
    BOOSTED_MODELS,
    CANDIDATE_MODELS,
    FOREST_MODELS,
    PRODUCTION_MODEL,
    TUNED_MODELS,
    Boosting,
    ModelConfig,
)
from tillwatch.models.tuning import N_TRIALS, Search, SearchSpace, propose
from tillwatch.models.validation import CrossValidation
from tillwatch.session import run_concurrently
from tillwatch.sources.sinks import store_json, store_parquet
from tillwatch.sources.tables import Tables
from tillwatch.workspace import materialize, new_folder_path

Models = Mapping[str, ModelConfig]

MIN_IMPORTANCE = 0.004
RETRAINING_INTERVAL = timedelta(hours=720)


def _build_selected_tables(spark: SparkSession, data_dir: str) -> ModelTables:
    return ModelTables.build(Tables(spark, data_dir).card_transactions, SELECTED_INPUTS)


def _build_full_tables(spark: SparkSession, data_dir: str) -> ModelTables:
    tables = Tables(spark, data_dir)
    return ModelTables.build(tables.card_transactions, ALL_INPUTS, Profiles.of(tables))


def _predict_test_split(tables: ModelTables, models: Models) -> DataFrame:
    scored_df = score_with_each(
        fit_models(tables.train, tables.inputs, models),
        tables.test,
        ["transaction_id", LABEL],
    )
    return scored_df.withColumn(
        "predicted", metrics.predict_label(COMPARISON_THRESHOLD)
    )


def _evaluate_models(
    tables: ModelTables,
    models: Models,
    threshold: float,
    importance_model_name: str,
    output_dir: str,
) -> DataFrame:
    """Save scores, outcomes and one model's feature importances; return quality and cost metrics per model and split."""
    fitted_models = fit_models(tables.train, tables.inputs, models)
    scored_df = scores_on_both_sides(fitted_models, tables).withColumn(
        "outcome", metrics.outcome(threshold)
    )
    stored_df = store_parquet(scored_df, f"{output_dir}/scores.parquet")
    store_json(
        fitted_models[importance_model_name].importances(stored_df.sparkSession),
        f"{output_dir}/importances.json",
    )
    report = metrics.evaluate(stored_df, ["model", "split"], threshold)
    return report.select(
        "model",
        "split",
        "n_rows",
        "n_fraud",
        *metrics.OUTCOMES,
        *metrics.QUALITY_METRICS,
        *metrics.COST_METRICS,
    )


def _evaluate_folds(scores: DataFrame, threshold: float, output_dir: str) -> DataFrame:
    """Save out-of-fold scores and evaluate them per model and fold."""
    scores = store_parquet(scores, f"{output_dir}/fold_scores.parquet")
    return metrics.evaluate(scores, ["model", "fold"], threshold).withColumn(
        "threshold", F.lit(threshold)
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, models: Models = FOREST_MODELS
) -> DataFrame:
    """Fit random forests with and without class weights, and score every row of the test period."""
    return _predict_test_split(_build_selected_tables(spark, data_dir), models)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, models: Models = BOOSTED_MODELS
) -> DataFrame:
    """Fit boosted models with different fraud class weights, and score every row of the test period."""
    return _predict_test_split(_build_selected_tables(spark, data_dir), models)


def baseline_model_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = BASELINE_MODELS,
) -> DataFrame:
    """Evaluate models trained on amount and time only, as a baseline for the engineered features."""
    history = Tables(spark, data_dir).card_transactions
    tables = ModelTables(*TimeSplit.fit(history).apply(history), RAW_INPUTS)
    return _evaluate_models(
        tables,
        models,
        DEFAULT_THRESHOLD,
        "boosted",
        output_dir or new_folder_path(spark, "study"),
    )


def feature_model_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = CANDIDATE_MODELS,
) -> DataFrame:
    """Compare the quality and cost metrics of a random forest and two boosted models trained on all 80 features."""
    output_dir = output_dir or new_folder_path(spark, "study")
    return _evaluate_models(
        _build_full_tables(spark, data_dir),
        models,
        COMPARISON_THRESHOLD,
        "boosted_a",
        output_dir,
    )


def rank_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelConfig = BOOSTED_MODELS["boosted_a"],
) -> DataFrame:
    """Rank all 80 features by normalized gain, and save the model tables with only those above ``MIN_IMPORTANCE``."""
    tables = _build_full_tables(spark, data_dir)
    ranking = TrainingSet(tables.train, tables.inputs).fit(settings).importances(spark)
    ranking = ranking.withColumn("selected", F.col("importance") > MIN_IMPORTANCE)
    selected_features = [row.feature for row in ranking.where("selected").collect()]
    tables.select(selected_features).save(
        output_dir or new_folder_path(spark, "model-tables")
    )
    return ranking


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = CANDIDATE_MODELS,
) -> DataFrame:
    """Fit the same models on all 80 features and on the selected 27, to measure the impact of feature selection."""
    output_dir = output_dir or new_folder_path(spark, "study")
    stored_df = store_parquet(
        scores_by_feature_set(models, _build_full_tables(spark, data_dir)),
        f"{output_dir}/scores.parquet",
    )
    group_columns = ["feature_set", "model", "n_features"]
    metrics_df = metrics.evaluate(
        stored_df, [*group_columns, "split"], COMPARISON_THRESHOLD
    )
    return metrics.pivot_by_split(
        metrics_df.withColumnRenamed("n_rows", "n"),
        group_columns,
        ["n", *metrics.QUALITY_METRICS],
    )


def predict_out_of_fold(
    spark: SparkSession, data_dir: str, models: Models = BOOSTED_MODELS
) -> DataFrame:
    """Return out-of-fold predictions for every labelled training row."""
    tables = _build_selected_tables(spark, data_dir)
    return (
        CrossValidation(tables.train, tables.inputs)
        .scores(models)
        .select(
            "model",
            "transaction_id",
            "fold",
            F.col(LABEL).alias("y_true"),
            metrics.predict_label(COMPARISON_THRESHOLD).alias("y_pred"),
            F.col("score").alias("y_score"),
        )
    )


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = BOOSTED_MODELS,
    threshold: float = COMPARISON_THRESHOLD,
) -> DataFrame:
    """Report quality metrics and monetary loss per model and fold; save the out-of-fold scores and a fold summary."""
    tables = _build_selected_tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "validation")
    cv = CrossValidation(tables.train, tables.inputs)
    fold_metrics = _evaluate_folds(
        cv.held_out_scores(cv.fit(models)), threshold, output_dir
    )
    store_json(
        metrics.summarize_folds(fold_metrics, ["model"]),
        f"{output_dir}/fold_summary.json",
    )
    metric_columns = [
        "n_rows",
        "n_fraud",
        *metrics.OUTCOMES,
        *metrics.QUALITY_METRICS,
        "loss",
    ]
    return fold_metrics.select("model", "fold", "threshold", *metric_columns)


def run_walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelConfig = PRODUCTION_MODEL,
) -> DataFrame:
    """Score five consecutive periods, each with a model trained only on data available before the period began.

    Saves the scores, each period's quality metrics and monetary loss, and their mean and spread across periods.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "validation")
    scored_df = walk_forward_scores(
        tables.card_transactions, tables.label_times, SELECTED_INPUTS, settings
    )
    output_df = scored_df.select(
        "transaction_id",
        "period",
        "n_train",
        LABEL,
        "tx_amount",
        "tx_amount_median_ratio",
        "score",
    )
    stored_df = store_parquet(output_df, f"{output_dir}/scores.parquet")
    period_metrics = metrics.evaluate(
        filter_labelled(stored_df).dropna(subset="score"),
        ["period"],
        PRODUCTION_THRESHOLD,
    )
    period_metrics = store_json(period_metrics, f"{output_dir}/periods.json")
    summary = metrics.summarize_folds(period_metrics, []).withColumnRenamed(
        "n_folds", "n_periods"
    )
    store_json(summary, f"{output_dir}/summary.json")
    return stored_df.drop("tx_amount").withColumn(
        "predicted", metrics.predict_label(PRODUCTION_THRESHOLD)
    )


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Cross-validate and report ``n_trials`` boosted-tree configurations; save the best, its F1 and the search time.

    Results are checkpointed to ``fold_results`` as they complete. When rerun with the same ``output_dir`` and data, an
    interrupted search fits only the missing trials and, on a large table, only their remaining trees.
    """
    tables = _build_selected_tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "tuning")
    cv = CrossValidation(
        tables.train, tables.inputs, journal_dir=f"{output_dir}/journal"
    )
    search = Search.run(cv, propose(n_trials, space), f"{output_dir}/fold_results")
    trials = search.report(spark, space)
    store_json(
        trials.where("is_best").withColumn("seconds", F.lit(search.seconds)),
        f"{output_dir}/best_trial.json",
    )
    return trials


def run_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = CANDIDATE_MODELS,
    n_trials: int = N_TRIALS,
    space: SearchSpace = SearchSpace(),
) -> DataFrame:
    """Select features, threshold and hyperparameters in one run, save the best model, and return each stage's metrics.

    The stages are ``feature_sets``, ``cross_validation`` (which also selects the threshold), ``revalidation`` of a tuned
    model against the best manually configured one, and ``holdout``, which evaluates the refitted best model on the test
    period.
    """
    model_selection = ModelSelection(
        _build_full_tables(spark, data_dir),
        output_dir or new_folder_path(spark, "selection"),
    )
    return model_selection.run(models, propose(n_trials, space))


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = TUNED_MODELS,
) -> DataFrame:
    """Build features from raw transactions, cross-validate the tuned models and save the best by F1.

    The saved model is fitted on the full training set. Every candidate's full fit shares its data passes with the fold
    fits, which is cheaper than refitting after cross-validation. On a large table, an interrupted run restarted with
    the same ``output_dir`` resumes from its checkpointed trees.
    """
    tables = _build_selected_tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "training")
    train_df = store_parquet(tables.train, f"{output_dir}/train.parquet")
    cv = CrossValidation(train_df, tables.inputs, journal_dir=f"{output_dir}/journal")
    models_by_fold = cv.fit(models, also_on_all_rows=True)
    fold_metrics = _evaluate_folds(
        cv.held_out_scores(models_by_fold), PRODUCTION_THRESHOLD, output_dir
    )
    summary = materialize(
        metrics.summarize_folds(fold_metrics, ["model", "threshold"]).drop("n_folds")
    )

    best_model_name = metrics.select_best_by_f1(summary).model
    models_by_fold[None][best_model_name].save(f"{output_dir}/model")
    return store_json(
        summary.withColumn("chosen", F.col("model") == best_model_name),
        f"{output_dir}/summary.json",
    )


def compute_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Boosting = PRODUCTION_MODEL,
    step: int = STEP,
) -> DataFrame:
    """Cross-validate the production model every ``step`` trees, and save it with the tree count that minimizes log loss.

    Additional trees degrade the predicted probabilities and increase scoring latency. F1 and monetary loss are reported
    alongside log loss, because at a fixed threshold they may favour a different tree count.
    """
    tables = _build_selected_tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "training")
    cv = CrossValidation(
        tables.train, tables.inputs, journal_dir=f"{output_dir}/journal"
    )
    models_by_fold = cv.fit({"production": settings}, also_on_all_rows=True)
    curve = held_out_curves(cv, models_by_fold, PRODUCTION_THRESHOLD, step).drop(
        "model"
    )
    curve = store_json(curve, f"{output_dir}/curve.json")
    models_by_fold[None]["production"].shortened(
        curve.where("is_best").first().n_trees
    ).save(f"{output_dir}/model")
    return curve


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelConfig = PRODUCTION_MODEL,
) -> DataFrame:
    """Fit and save the production model, then score the test period with both the reloaded model and the original."""
    tables = _build_selected_tables(spark, data_dir)
    path = f"{output_dir or new_folder_path(spark, 'training')}/model"
    model = TrainingSet(tables.train, tables.inputs).fit(settings)
    model.save(path)
    scored_df = FraudModel.load(path).score(
        model.score(tables.test, "score_before_saving")
    )
    prediction = metrics.predict_label(PRODUCTION_THRESHOLD).alias("fraude_predita")
    return scored_df.select(
        "transaction_id", LABEL, "score", "score_before_saving", prediction
    )


def explain_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    settings: ModelConfig = PRODUCTION_MODEL,
) -> DataFrame:
    """Save the feature contributions to each test row's score, and the top reasons for every declined transaction.

    If ``model_path`` is omitted, a model with ``settings`` is first fitted on the training period and saved.
    """
    tables = _build_selected_tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "explanations")
    if model_path is None:
        TrainingSet(tables.train, tables.inputs).fit(settings).save(
            model_path := f"{output_dir}/model"
        )
    explanations = explain(FraudModel.load(model_path), tables.test)
    return store_parquet(
        explanations.drop(*tables.inputs), f"{output_dir}/explanations.parquet"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    settings: ModelConfig = PRODUCTION_MODEL,
) -> DataFrame:
    """Retrain on labels available when the test period begins, and promote the model only if it reduces monetary loss.

    The challenger must beat both the serving version and the no-model baseline on the test period. An empty registry is
    first seeded with a version trained as of 30 days earlier. Returns the test rows with both versions' scores, the
    promotion decision, and the score of the resulting serving version.
    """
    source_tables = Tables(spark, data_dir)
    tables = _build_selected_tables(spark, data_dir)
    registry = ModelRegistry(spark, registry_dir or new_folder_path(spark, "registry"))
    train_df = materialize(
        with_known_time(
            tables.train, source_tables.card_transactions, source_tables.label_times
        )
    )
    test_start = TimeSplit.fit(source_tables.card_transactions).moment or EPOCH
    cutoffs = (
        [test_start]
        if registry.releases()
        else [test_start - RETRAINING_INTERVAL, test_start]
    )
    versions = run_concurrently(
        spark,
        [
            partial(registry.train, train_df, cutoff, tables.inputs, settings)
            for cutoff in cutoffs
        ],
    )
    registry.start_with(versions[0])
    decision = registry.challenge(versions[-1], tables.test)

    incumbent = registry.version(decision.incumbent)
    challenger = versions[-1]
    return (
        registry.serving()
        .score(
            challenger.score(incumbent.score(tables.test, "score_old"), "score_new"),
            "score_served",
        )
        .select(
            "transaction_id",
            LABEL,
            F.lit(incumbent.n_train).cast("bigint").alias("n_train_old"),
            F.lit(challenger.n_train).cast("bigint").alias("n_train_new"),
            "score_old",
            "score_new",
            *(
                F.lit(decision[name]).alias(name)
                for name in ("baseline", "loss_old", "loss_new", "promoted")
            ),
            "score_served",
        )
    )


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the new batch with a saved model, and write predictions and metadata to a path timestamped to the minute.

    If ``model_path`` is omitted, the production model is first fitted on all labelled history and saved.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "scoring")
    if model_path is None:
        model_path = f"{output_dir}/model"
        input_columns = Catalog(tables.feature_catalog).model_inputs()
        fit_production_model(
            tables.card_transactions, Profiles.of(tables), input_columns
        ).save(model_path)
    run = ScoringRun(
        batch=tables.path("new_transactions"),
        history=tables.path("card_transactions"),
        customers=tables.path("customer_profiles"),
        terminals=tables.path("terminal_profiles"),
        catalog=tables.path("feature_catalog"),
        model=model_path,
        output=output_dir,
    )
    return run.execute(spark)

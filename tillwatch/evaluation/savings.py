"""Cost savings by model version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.archive import join_scores_to_runs
from tillwatch.evaluation.metrics import predict_label, reduction_pct
from tillwatch.features.names import LABEL
from tillwatch.functions.statistics import sum_if
from tillwatch.models.labels import is_fraud
from tillwatch.workspace import materialize

MODEL_VERSIONS = ("v1", "v2", "v3")
MODEL_AND_VERSION = ("model_name", "versao_modelo")


def compute_savings_by_version(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """For each model, compute the loss of each version at its own threshold and the savings of the highest version.

    Only transactions scored by every compared run are included, because losses computed on different rows are not
    comparable.
    """
    scored = materialize(
        scored.select("run_id", "transaction_id", "score", LABEL, "tx_amount")
    )
    latest_runs = materialize(_get_latest_runs(scored, runs))
    in_all_runs = (
        F.count("*").over(Window.partitionBy("transaction_id")) == latest_runs.count()
    )
    run_scores = join_scores_to_runs(scored, latest_runs).withColumn(
        "shared", in_all_runs
    )

    is_misclassified = predict_label(F.col("score_threshold")) != F.col(LABEL)
    losses = run_scores.groupBy(*MODEL_AND_VERSION).agg(
        F.count_if("shared").alias("n_tx"),
        sum_if(F.col("shared") & is_fraud(), F.col("tx_amount")).alias("baseline"),
        sum_if(F.col("shared") & is_misclassified, F.col("tx_amount")).alias("loss"),
    )
    version = F.col("versao_modelo")
    baseline = F.max_by("baseline", version)
    final_loss = F.max_by("loss", version)
    return losses.groupBy("model_name").agg(
        F.max("n_tx").alias("n_tx"),
        baseline.alias("baseline"),
        *(
            F.max(F.when(version == name, F.col("loss"))).alias(f"loss_{name}")
            for name in MODEL_VERSIONS
        ),
        (baseline - final_loss).alias("saving"),
        reduction_pct(baseline, final_loss).alias("reduction_pct"),
    )


def _get_latest_runs(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest run with scored rows for each model and version."""
    eligible = runs.where(F.col("versao_modelo").isin(*MODEL_VERSIONS))
    with_scores = eligible.join(scored.select("run_id").distinct(), "run_id")
    latest = F.max(F.struct("data_execucao", "run_id", "score_threshold")).alias(
        "latest"
    )
    return (
        with_scores.groupBy(*MODEL_AND_VERSION)
        .agg(latest)
        .select(*MODEL_AND_VERSION, "latest.*")
    )

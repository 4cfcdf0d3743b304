"""Join archived model scores to their transactions and runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.labels import filter_labelled
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.tables import Tables

VALIDATION = "validation"


def get_labelled_scores(tables: Tables, *splits: str) -> DataFrame:
    """Return deduplicated scores joined to their labelled transactions, optionally filtered to ``splits``."""
    scores = tables.known_scores
    if splits:
        scores = scores.where(F.col("split").isin(*splits))
    return scores.distinct().join(
        filter_labelled(tables.card_transactions), "transaction_id"
    )


def fold_scores(tables: Tables) -> DataFrame:
    """Return the labelled out-of-fold scores."""
    return get_labelled_scores(tables, VALIDATION).where(F.col("fold").isNotNull())


def join_scores_to_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Join scores to ``runs`` on ``run_id``, keeping only those that match a run with a score threshold."""
    return lookup_join(scores, runs, ["run_id"]).where(
        F.col("score_threshold").isNotNull()
    )

"""Probability calibration of model scores, which class weighting during training tends to distort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.names import LABEL
from tillwatch.functions.statistics import named
from tillwatch.models.labels import is_fraud


def compute_calibration_curve(
    scored: DataFrame, group_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per group and non-empty score bin (``band``).

    Bins have equal width and are numbered from 0. Each includes its lower edge, and the last also includes 1.
    """
    if n_bins < 1:
        raise ValueError("There must be at least one band")
    score_bin = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    aggregates = {
        "n_rows": F.count("*"),
        "n_fraud": F.count_if(is_fraud()),
        "mean_score": F.avg("score"),
        "fraud_rate": F.avg(LABEL),
        "brier_score": F.avg((F.col("score") - F.col(LABEL)) ** 2),
    }
    return scored.groupBy(*group_cols, score_bin.alias("band")).agg(*named(aggregates))

"""Test bin edges against Spark's exact percentiles."""

import numpy as np
from pyspark.sql import functions as F

from tests.test_forests import make_training_data
from tillwatch.models.blocks import bin_edges
from tillwatch.models.trees import BINS


def test_bin_edges_match_exact_percentiles_without_percentile_aggregate(
    spark, monkeypatch
):
    train_df = make_training_data(spark, 700).withColumn(
        "single", F.expr("if(transaction_id = 3, 0.1D, NULL)")
    )
    feature_cols = ["a", "b", "fold", "single"]
    probabilities = np.linspace(0, 1, BINS - 2, endpoint=False).tolist()
    expected = train_df.agg(
        *(F.percentile(name, F.lit(probabilities)) for name in feature_cols)
    ).first()
    collected_dfs = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    for edges, quantiles in zip(
        bin_edges(train_df, feature_cols, 700), expected, strict=True
    ):
        assert edges[np.isfinite(edges)].tolist() == sorted(set(quantiles))
    assert (
        "percentile("
        not in collected_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    )

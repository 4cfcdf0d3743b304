"""Training-serving skew: how a batch's features differ between scoring time and training time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.derive import build_scoring_features, build_training_features
from tillwatch.features.names import ALL_FEATURES, NON_NUMERIC_COLUMNS
from tillwatch.features.places import Profiles
from tillwatch.functions.statistics import named
from tillwatch.operators.skew import bounded_join, prefilter_by_keys
from tillwatch.sources.tables import create_local_table
from tillwatch.workspace import materialize

COMPARED_FEATURES = tuple(
    name for name in ALL_FEATURES if name not in NON_NUMERIC_COLUMNS
)
RELATIVE_TOLERANCE = 1e-5
# Memory footprint of a row with both feature sets, as a multiple of a raw transaction row.
PAIR_WIDTH = 6


def compute_serving_skew(
    history: DataFrame, batch: DataFrame, profiles: Profiles
) -> DataFrame:
    """Compare the serving and training values of each ``feature`` over the deduplicated batch.

    Returns counts of rows that match, differ or are null on one side only, and the mean and max absolute difference.
    """
    customer_history = prefilter_by_keys(
        history.select(batch.columns), batch.select("customer_id")
    )
    join_keys = ["transaction_id"]
    incoming = batch.distinct().withColumn("in_batch", F.lit(True))
    history_only = bounded_join(
        customer_history,
        batch.select(join_keys).distinct(),
        join_keys,
        "left_anti",
        history.count(),
    )
    merged = materialize(history_only.unionByName(incoming, allowMissingColumns=True))

    def pack_features(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "transaction_id",
            F.array(*(F.col(c).cast("double") for c in COMPARED_FEATURES)).alias(name),
        )

    serving_df = pack_features(
        build_scoring_features(history, batch, profiles, COMPARED_FEATURES), "served"
    )
    training_df = pack_features(
        build_training_features(merged, profiles, COMPARED_FEATURES).where("in_batch"),
        "trained",
    )
    joined = bounded_join(
        serving_df, training_df, join_keys, "inner", PAIR_WIDTH * batch.count()
    )
    value_pairs = joined.select(
        F.posexplode(F.arrays_zip("served", "trained")).alias("position", "cell")
    )
    served = F.col("cell.served")
    trained = F.col("cell.trained")
    abs_diff = F.when(
        F.abs(served - trained) > RELATIVE_TOLERANCE * (1 + F.abs(trained)),
        F.abs(served - trained),
    )
    counts = {
        "n_same": F.count_if((served.isNull() == trained.isNull()) & abs_diff.isNull()),
        "n_different": F.count(abs_diff),
        "n_null_scoring": F.count_if(served.isNull() & trained.isNotNull()),
        "n_null_training": F.count_if(served.isNotNull() & trained.isNull()),
    }
    diff_stats = {"mean_abs_diff": F.avg(abs_diff), "max_abs_diff": F.max(abs_diff)}
    metrics = value_pairs.groupBy("position").agg(*named(counts | diff_stats))
    features = create_local_table(
        batch.sparkSession,
        enumerate(COMPARED_FEATURES),
        {"position": "int", "feature": "string"},
    )
    return (
        features.join(metrics, "position", "left")
        .drop("position")
        .fillna(0, list(counts))
    )

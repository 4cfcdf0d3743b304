"""Walk-forward validation using only point-in-time rows, baselines and labels to prevent data leakage."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.baselines import compare_to_point_in_time_baselines
from tillwatch.features.derive import build_training_features
from tillwatch.features.names import BASELINE_FEATURES, LABEL, RAW_INPUTS
from tillwatch.models.fitting import TrainingSet
from tillwatch.models.labels import class_sizes
from tillwatch.models.settings import ModelConfig
from tillwatch.session import run_concurrently
from tillwatch.workspace import materialize

N_PERIODS = 6


def walk_forward_scores(
    history_df: DataFrame,
    label_times_df: DataFrame,
    feature_cols: Sequence[str],
    settings: ModelConfig,
    n_periods: int = N_PERIODS,
) -> DataFrame:
    """Return the rows of every ``period`` after the first, with unimputed features, ``score`` and ``n_train``.

    The date range is split into equal periods. Each period's model is trained on the ``n_train`` earlier rows whose
    labels were reported before the period's first day. Scores are null if that training set is missing a class.
    """
    day = F.unix_date(F.to_date("tx_datetime"))
    first_day, last_day = (
        history_df.agg(F.min(day).alias("first"), F.max(day).alias("last"))
        .fillna(0)
        .first()
    )
    n_days = last_day - first_day + 1
    derived_cols = [
        name for name in feature_cols if name not in (*RAW_INPUTS, *BASELINE_FEATURES)
    ]
    label_dates_df = label_times_df.groupBy("transaction_id").agg(
        F.unix_date(F.to_date(F.min("labelled_at"))).alias("known_on")
    )
    features_df = materialize(
        build_training_features(history_df, names=derived_cols)
        .join(
            compare_to_point_in_time_baselines(history_df).drop("tx_date"),
            "transaction_id",
        )
        .join(label_dates_df, "transaction_id", "left")
        .withColumn(
            "period", F.floor(n_periods * (day - first_day) / n_days).cast("int")
        )
        .select(
            *dict.fromkeys(
                [
                    "transaction_id",
                    "period",
                    "known_on",
                    LABEL,
                    "tx_amount",
                    *feature_cols,
                ]
            )
        )
    )

    def score_period(period: int) -> DataFrame:
        is_label_known = n_periods * (F.col("known_on") - first_day) < period * n_days
        train_df = features_df.where((F.col("period") < period) & is_label_known)
        test_df = features_df.where(F.col("period") == period)
        label_counts = class_sizes(train_df)
        test_df = test_df.withColumn(
            "n_train", F.lit(sum(label_counts.values())).cast("bigint")
        )
        if len(label_counts) < 2:
            return test_df.withColumn("score", F.lit(None).cast("double"))
        return TrainingSet(train_df, feature_cols).fit(settings).score(test_df)

    jobs = [partial(score_period, period) for period in range(1, n_periods)]
    return reduce(DataFrame.union, run_concurrently(history_df.sparkSession, jobs))

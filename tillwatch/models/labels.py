"""Class weights and cross-validation folds for labelled rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.features.names import LABEL
from tillwatch.operators.ordering import with_position

SEED = 42
N_FOLDS = 5


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled as fraud or legitimate."""
    return df.where(F.col(LABEL).isin(0, 1))


def is_fraud() -> Column:
    return F.col(LABEL) == 1


def shuffle_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the seed and transaction ID."""
    return F.xxhash64(F.lit(seed), F.col("transaction_id"))


def class_sizes(df: DataFrame) -> dict[int, int]:
    return dict(filter_labelled(df).groupBy(LABEL).count().collect())


def fixed_weight(fraud_weight: float, legitimate_weight: float = 1.0) -> Column:
    return F.when(is_fraud(), float(fraud_weight)).otherwise(float(legitimate_weight))


def balanced_class_weights(label_counts: dict[int, int]) -> dict[int, float]:
    """Return weights that give each class the same total weight and sum to the row count over all rows."""
    return {
        label: sum(label_counts.values()) / (len(label_counts) * count)
        for label, count in label_counts.items()
    }


def balanced_weight(label_counts: dict[int, int]) -> Column:
    weights = balanced_class_weights(label_counts)
    return fixed_weight(weights.get(1, 0.0), weights.get(0, 0.0))


def with_folds(df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Return the labelled rows with a stratified ``fold`` column, assigned round-robin after shuffling each class."""
    keyed_df = filter_labelled(df).withColumn("_shuffle", shuffle_key(seed))
    ranked_df = with_position(
        keyed_df, [LABEL, "_shuffle", "transaction_id"], "_position"
    )
    return ranked_df.select(
        *df.columns, ((F.col("_position") - 1) % n_folds).cast("int").alias("fold")
    )

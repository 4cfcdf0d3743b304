"""Chronological train/test split of a transaction history."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    to_epoch_micros,
    from_epoch_micros,
    timestamp_ntz_literal,
)
from tillwatch.operators.quantiles import exact_quantiles

TRAIN_FRACTION = 0.8
TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class TimeSplit:
    """Split at the cutoff ``moment`` (None for empty input). Earlier rows are train; ties and later rows are test."""

    moment: datetime | None

    @classmethod
    def fit(
        cls, transactions: DataFrame, train_fraction: float = TRAIN_FRACTION
    ) -> "TimeSplit":
        """Set the cutoff to the exact timestamp quantile, rounded up to a whole microsecond."""
        quantiles = exact_quantiles(
            transactions, to_epoch_micros(F.col("tx_datetime")), [train_fraction]
        )
        return cls(
            from_epoch_micros(math.ceil(quantiles[()][0])) if quantiles else None
        )

    @property
    def cut(self) -> Column:
        return (
            F.lit(None).cast("timestamp_ntz")
            if self.moment is None
            else timestamp_ntz_literal(self.moment)
        )

    @property
    def is_train(self) -> Column:
        return F.col("tx_datetime") < self.cut

    @property
    def side(self) -> Column:
        return F.when(self.is_train, TRAIN).otherwise(TEST).alias("split")

    def apply(self, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
        return transactions.where(self.is_train), transactions.where(~self.is_train)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test tables, appending a ``split`` column that identifies each row's source."""
    return train_df.withColumn("split", F.lit(TRAIN)).unionByName(
        test_df.withColumn("split", F.lit(TEST))
    )

"""Frequency encoding for the period of day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import PERIODS_OF_DAY
from tillwatch.functions.statistics import share


@dataclass(frozen=True)
class PeriodShares:
    """Relative frequency of each period in the fitted data, or 0 for an unseen period."""

    shares: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame) -> "PeriodShares":
        period = F.col("tx_period_day")
        frequencies = df.agg(
            *(
                share(F.count_if(period == name), F.count(period))
                for name in PERIODS_OF_DAY
            )
        ).first()
        return cls(dict(zip(PERIODS_OF_DAY, frequencies)))

    def encoded(self) -> Column:
        frequency_map = F.map_from_arrays(
            F.lit(list(self.shares)), F.lit(list(self.shares.values()))
        )
        return frequency_map[F.col("tx_period_day")]

"""Impute missing features with constants and exact statistics, which can be fitted once and reused."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.derive import LOOKBACK_COLUMNS, build_training_features
from tillwatch.features.names import (
    ALL_FEATURES,
    HOURLY_FEATURES,
    TIME_GAP_FEATURES,
    WINDOW_HOURS,
    ratio_column,
    window_columns,
)
from tillwatch.functions.statistics import STD_EPSILON
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.tables import create_local_table
from tillwatch.workspace import materialize

# A single amount has no variance, has a z-score of 0, and equals the mean of any longer window.
CONSTANT_FILLS = {
    **dict.fromkeys((*window_columns("std"), "std_amount"), STD_EPSILON),
    **dict.fromkeys(window_columns("zscore"), 0.0),
    **dict.fromkeys((ratio_column("mean", hours) for hours in WINDOW_HOURS[1:]), 1.0),
}
MAX_IMPUTED_FEATURES = ("time_since_last_tx",)
MEDIAN_IMPUTED_FEATURES = (*TIME_GAP_FEATURES, "mean_amount")
# tx_amount is not imputed, but its global median is the fallback for a missing customer median.
GLOBAL_STATISTIC_FEATURES = (
    *MAX_IMPUTED_FEATURES,
    *MEDIAN_IMPUTED_FEATURES,
    "tx_amount",
)
# Features required to impute other features.
FILL_PREREQUISITES = ("tx_hour", "mean_amount")

ALL_HOURS = -1
FILL_VALUES_SCHEMA = {"feature": "string", "tx_hour": "bigint", "fill_value": "double"}


@dataclass(frozen=True)
class FillValues:
    """Fill values keyed by feature and hour of day (``ALL_HOURS`` for global values). Holds at most 53 entries."""

    values: dict[tuple[str, int], float | None]

    @classmethod
    def fit(cls, features: DataFrame) -> "FillValues":
        """Fit on the non-null values of the available columns. Scans ``features`` several times."""
        global_features = [
            name for name in GLOBAL_STATISTIC_FEATURES if name in features.columns
        ]
        hourly_features = [
            name
            for name in HOURLY_FEATURES
            if name in features.columns and "tx_hour" in features.columns
        ]
        unpivot_specs = [(name, ALL_HOURS) for name in global_features]
        if hourly_features:
            # Include tx_hour itself to detect hours that have rows but only null feature values.
            unpivot_specs += [
                (name, "tx_hour") for name in (*hourly_features, "tx_hour")
            ]
        if not unpivot_specs:
            return cls({})
        stack_args = ", ".join(
            f"'{name}', BIGINT({hour}), DOUBLE({name})" for name, hour in unpivot_specs
        )
        unpivoted_df = features.selectExpr(
            f"stack({len(unpivot_specs)}, {stack_args}) AS (feature, hour, value)"
        )
        quantiles = exact_quantiles(
            unpivoted_df, F.col("value"), [0.5, 1], by=["feature", "hour"]
        )

        def get_fill_value(name: str, hour: int) -> float | None:
            if (name, hour) not in quantiles:
                return None
            median, maximum = quantiles[name, hour]
            return float(maximum if name in MAX_IMPUTED_FEATURES else median)

        keys = [(name, ALL_HOURS) for name in global_features]
        keys += [
            (name, hour)
            for name in hourly_features
            for hour in range(24)
            if ("tx_hour", hour) in quantiles
        ]
        return cls({key: get_fill_value(*key) for key in keys})

    @classmethod
    def of_history(cls, history: DataFrame) -> "FillValues":
        """Fit on the training features of ``history``, building only those that imputation needs."""
        columns = [*GLOBAL_STATISTIC_FEATURES, *HOURLY_FEATURES, "tx_hour"]
        features = build_training_features(
            history.select(*LOOKBACK_COLUMNS), names=with_prerequisites(columns)
        )
        return cls.fit(materialize(features.select(columns)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillValues":
        return cls(
            {
                (row.feature, row.tx_hour): row.fill_value
                for row in spark.read.parquet(path).collect()
            }
        )

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        rows = [(*key, value) for key, value in self.values.items()]
        return store_parquet(
            create_local_table(spark, rows, FILL_VALUES_SCHEMA).coalesce(1), path
        )

    def apply(self, features: DataFrame) -> DataFrame:
        """Impute nulls row by row, skipping rules for missing columns. Nulls with no fill value stay null."""
        amount = F.col("tx_amount")
        fill_exprs = {name: F.lit(value) for name, value in CONSTANT_FILLS.items()}
        fill_exprs |= {
            name: self._value(name)
            for name in (*MAX_IMPUTED_FEATURES, *MEDIAN_IMPUTED_FEATURES)
        }
        if "tx_amount" in features.columns:
            fill_exprs["tx_amount_median_ratio"] = F.try_divide(
                amount, self._value("tx_amount")
            )
        if {"tx_amount", "mean_amount"} <= set(features.columns):
            fill_exprs["tx_amount_to_mean_ration"] = F.try_divide(
                amount, F.coalesce("mean_amount", fill_exprs["mean_amount"])
            )
        if "tx_hour" in features.columns:
            for name in HOURLY_FEATURES:
                hourly_values = F.array(
                    *(self._value(name, hour) for hour in range(24))
                )
                fill_exprs[name] = hourly_values[F.col("tx_hour").cast("int")]

        imputed_columns = {
            name: F.coalesce(name, fill_expr)
            for name, fill_expr in fill_exprs.items()
            if name in features.columns
        }
        if "tx_amount_variation" in features.columns:
            variation = F.col("tx_amount_variation")
            imputed_columns["tx_amount_variation"] = F.when(
                F.abs(variation) < float("inf"), variation
            ).otherwise(0.0)
        return features.withColumns(imputed_columns)

    def _value(self, name: str, hour: int = ALL_HOURS) -> Column:
        return F.lit(self.values.get((name, hour))).cast("double")


def impute_from_own_statistics(features: DataFrame) -> DataFrame:
    """Impute a materialized feature table using its own statistics."""
    return FillValues.fit(features).apply(features)


def with_prerequisites(inputs: Collection[str]) -> list[str]:
    """Return the features in ``inputs`` plus those required to impute them."""
    return [
        name for name in ALL_FEATURES if name in inputs or name in FILL_PREREQUISITES
    ]

"""Per-customer amount, time gap and hourly baselines, as aggregate expressions and as lookup tables for later batches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.features.formulas import (
    GAP_FROM,
    MEDIAN_AMOUNT,
    feature,
    select_features,
)
from tillwatch.features.names import BASELINE_FEATURES, TIME_GAP_FEATURES
from tillwatch.functions.statistics import (
    STD_EPSILON,
    Over,
    grouped,
    named,
    nonzero_std,
    sample_std,
)
from tillwatch.operators.skew import lookup_join
from tillwatch.operators.timeline import (
    Columns,
    Layout,
    Timeline,
    with_timeline_columns,
)
from tillwatch.operators.trailing import CUSTOMER, FOREVER, MICROS, TrailingWindow
from tillwatch.session import run_concurrently
from tillwatch.sources.sinks import store_parquet

CUSTOMER_BASELINES = ("mean_amount", "std_amount", MEDIAN_AMOUNT, *TIME_GAP_FEATURES)


def amount_baseline_aggregates(
    amount: Column, zero_variance_std: float, over: Over = grouped
) -> Columns:
    return {
        "mean_amount": over(F.avg(amount)),
        "std_amount": sample_std(amount, zero_variance_std, over),
    }


def time_gap_baseline_aggregates(
    gap: Column, zero_variance_std: float, over: Over = grouped
) -> Columns:
    return {
        "mean_time_between_txs": over(F.avg(gap)),
        "std_time_between_txs": sample_std(gap, zero_variance_std, over),
    }


def hourly_baseline_aggregates(amount: Column, over: Over = grouped) -> Columns:
    return {
        "nb_tx_hour": over(F.count(amount)),
        "tx_amount_hour_mean": over(F.avg(amount)),
    }


def _with_time_gaps(timeline: Timeline) -> Timeline:
    return timeline.previous({GAP_FROM: F.col(MICROS)}).assign(
        {"_gap": feature("time_since_last_tx")}
    )


def customer_baselines(history: DataFrame) -> DataFrame:
    """Return one row per customer with the transaction count and the amount and time gap baselines. Medians are exact."""

    def summarize(timeline: Timeline) -> DataFrame:
        aggregates = amount_baseline_aggregates(
            F.col("tx_amount"), STD_EPSILON
        ) | time_gap_baseline_aggregates(F.col("_gap"), STD_EPSILON)
        return _with_time_gaps(timeline).summary(
            {"n_tx": F.count("*")} | aggregates, {MEDIAN_AMOUNT: F.col("tx_amount")}
        )

    timeline_df = with_timeline_columns(
        history.select("transaction_id", "tx_datetime", CUSTOMER, "tx_amount")
    )
    return (
        Layout.estimate(timeline_df)
        .apply(timeline_df, summarize)
        .select(CUSTOMER, "n_tx", *CUSTOMER_BASELINES)
    )


def compute_hourly_baselines(history: DataFrame) -> DataFrame:
    """Return one row of baselines for each (customer, hour of day) pair in the history."""
    return history.groupBy(CUSTOMER, feature("tx_hour")).agg(
        *named(hourly_baseline_aggregates(F.col("tx_amount")))
    )


@dataclass(frozen=True)
class Baselines:
    """Customer and hourly baseline tables. Saving them avoids a full history scan for each later batch."""

    customers: DataFrame
    hours: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> "Baselines":
        return cls(customer_baselines(history), compute_hourly_baselines(history))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Baselines":
        return cls(
            spark.read.parquet(f"{directory}/customers.parquet"),
            spark.read.parquet(f"{directory}/hours.parquet"),
        )

    def save(self, directory: str) -> "Baselines":
        write_tasks = [
            lambda: store_parquet(self.customers, f"{directory}/customers.parquet"),
            lambda: store_parquet(self.hours, f"{directory}/hours.parquet"),
        ]
        return Baselines(*run_concurrently(self.customers.sparkSession, write_tasks))

    def attach(self, df: DataFrame, keys_from: DataFrame) -> DataFrame:
        """Join the baselines to each transaction. Customers or hours missing from the history get null, not 0.

        ``keys_from`` holds the same transactions as read from the source, where a size estimate is still available.
        """
        df = lookup_join(df, self.customers.drop("n_tx"), [CUSTOMER], keys_from)
        return lookup_join(
            df.withColumn("tx_hour", feature("tx_hour")),
            self.hours,
            [CUSTOMER, "tx_hour"],
            keys_from,
        )


def compare_to_point_in_time_baselines(history: DataFrame) -> DataFrame:
    """Compare each transaction with its customer's baselines from strictly earlier dates, in one pass over the history.

    Baselines are cumulative per customer. Each date uses their values as of the end of the previous active date.
    """
    expanding_windows = [
        TrailingWindow(
            "tx_amount",
            FOREVER,
            {"mean": "mean_amount", "std": "std_amount", "median": MEDIAN_AMOUNT},
        ),
        TrailingWindow(
            "_gap",
            FOREVER,
            {
                "count": "_gaps",
                "mean": TIME_GAP_FEATURES[0],
                "std": TIME_GAP_FEATURES[1],
            },
        ),
    ]
    timeline_df = with_timeline_columns(
        history.select("transaction_id", "tx_datetime", CUSTOMER, "tx_amount")
    )
    cumulative_df = Layout.estimate(timeline_df, expanding_windows).apply(
        timeline_df,
        lambda timeline: _with_time_gaps(timeline).trailing(expanding_windows),
    )

    # The windows below run over at most one row per customer and date, or per customer, date and hour.
    end_of_day = F.max(F.struct("_gaps", *CUSTOMER_BASELINES)).alias("closing")
    start_of_day = (
        F.lag("closing")
        .over(Window.partitionBy(CUSTOMER).orderBy("tx_date"))
        .alias("opening")
    )
    daily_df = (
        cumulative_df.groupBy(CUSTOMER, feature("tx_date"))
        .agg(end_of_day)
        .select(CUSTOMER, "tx_date", start_of_day)
    )

    prior_dates_window = (
        Window.partitionBy(CUSTOMER, "tx_hour")
        .orderBy("tx_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transactions = select_features(
        history,
        ["transaction_id", "tx_datetime", CUSTOMER, "tx_amount", "tx_date", "tx_hour"],
    )
    hourly_keys = [CUSTOMER, "tx_date", "tx_hour"]
    hourly_df = transactions.groupBy(hourly_keys).agg(
        F.count("tx_amount").alias("n"), F.sum("tx_amount").alias("total")
    )
    count = F.sum("n").over(prior_dates_window)
    total = F.sum("total").over(prior_dates_window)
    hourly_df = hourly_df.select(
        *hourly_keys,
        count.alias("nb_tx_hour"),
        F.try_divide(total, count).alias("tx_amount_hour_mean"),
    )

    baselines_df = hourly_df.join(daily_df, [CUSTOMER, "tx_date"]).select(
        *hourly_df.columns, "opening.*"
    )
    enriched_df = lookup_join(transactions, baselines_df, hourly_keys).withColumns(
        {"n_history": F.coalesce(F.col("_gaps") + 1, F.lit(0))}
        | {
            name: nonzero_std(F.col(name))
            for name in ("std_amount", "std_time_between_txs")
        }
    )
    return select_features(
        enriched_df, ["transaction_id", "tx_date", "n_history", *BASELINE_FEATURES]
    )

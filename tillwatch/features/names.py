"""Feature column names and order. The catalog and saved models depend on these exact names, including misspellings."""

from collections.abc import Iterable

from tillwatch.sources.schemas import LABELLED_TRANSACTIONS, TRANSACTIONS

LABEL = "tx_fraud"
COORDINATES = ("x_customer_id", "y_customer_id", "x_terminal_id", "y_terminal_id")
DISTANCE = "distance_customer_terminal"

WINDOW_HOURS = (1, 2, 4, 8, 12, 24)
WINDOW_STATISTICS = ("count", "total", "mean", "std", "median", "max")


def window_column(statistic: str, hours: int) -> str:
    prefix = "amount_zscore" if statistic == "zscore" else f"{statistic}_amount"
    return f"{prefix}_per_customer_last_{hours}h"


def window_columns(*statistics: str) -> tuple[str, ...]:
    return tuple(
        window_column(statistic, hours)
        for hours in WINDOW_HOURS
        for statistic in statistics
    )


def ratio_column(statistic: str, hours: int) -> str:
    """Return the column name for the ratio of the 1-hour ``mean`` or ``count`` to that of a longer window."""
    metric = {"mean": "mean_amount", "count": "total_transactions"}[statistic]
    return f"ratio_{metric}_per_customer_last_1h_to_{hours}h"


WINDOW_RATIOS = tuple(
    ratio_column(statistic, hours)
    for hours in WINDOW_HOURS[1:]
    for statistic in ("mean", "count")
)
ROLLING_FEATURES = (*window_columns(*WINDOW_STATISTICS, "zscore"), *WINDOW_RATIOS)
CALENDAR = (
    "tx_hour",
    "weekday_of_day",
    "month",
    "year",
    "is_weekend",
    "month_reference",
    "tx_day",
    "tx_month",
    "tx_period_day",
)
SPENDING_FEATURES = (
    "mean_amount",
    "std_amount",
    "tx_amount_median_ratio",
    "tx_amount_to_mean_ration",
)
HOURLY_FEATURES = ("nb_tx_hour", "tx_amount_hour_mean")
TIME_GAP_FEATURES = ("mean_time_between_txs", "std_time_between_txs")
AMOUNT_FLAGS = ("outlier_tx", "high_value_tx")
FLAGS = (
    "is_single_tx_customer",
    "repeated_tx",
    *AMOUNT_FLAGS,
    "unusual_hour",
    "frequent_tx",
    "consecutive_transactions_same_terminal",
)
SEQUENCE_FLAGS = tuple(flag for flag in FLAGS if flag not in AMOUNT_FLAGS)

# Features that compare a transaction with its customer's baselines.
BASELINE_FEATURES = (
    *SPENDING_FEATURES,
    *HOURLY_FEATURES,
    *TIME_GAP_FEATURES,
    *AMOUNT_FLAGS,
)

ALL_FEATURES = (
    DISTANCE,
    *ROLLING_FEATURES,
    "time_since_last_tx",
    *CALENDAR,
    *SPENDING_FEATURES,
    *HOURLY_FEATURES,
    *TIME_GAP_FEATURES,
    "tx_amount_variation",
    *FLAGS,
)

# Columns of the stored feature tables, and the non-numeric subset that cannot be used as model inputs.
HISTORY_COLUMNS = (*LABELLED_TRANSACTIONS, "tx_date", *COORDINATES, *ALL_FEATURES)
BATCH_COLUMNS = (*TRANSACTIONS, *COORDINATES, *ALL_FEATURES)
NON_NUMERIC_COLUMNS = ("tx_datetime", "tx_date", "month_reference", "tx_period_day")

RAW_INPUTS = ("tx_amount", "tx_time_seconds", "tx_time_days")
ALL_INPUTS = (
    *RAW_INPUTS,
    *(name for name in ALL_FEATURES if name not in (*NON_NUMERIC_COLUMNS, "tx_month")),
    "tx_period_day_fe",
)

# Input columns of the production model.
SELECTED_INPUTS = (
    *RAW_INPUTS,
    "total_amount_per_customer_last_1h",
    "mean_amount_per_customer_last_1h",
    "max_amount_per_customer_last_1h",
    "amount_zscore_per_customer_last_1h",
    "total_amount_per_customer_last_2h",
    "median_amount_per_customer_last_4h",
    "max_amount_per_customer_last_4h",
    "std_amount_per_customer_last_8h",
    "max_amount_per_customer_last_8h",
    "max_amount_per_customer_last_12h",
    "mean_amount_per_customer_last_24h",
    "std_amount_per_customer_last_24h",
    "max_amount_per_customer_last_24h",
    "amount_zscore_per_customer_last_24h",
    "ratio_total_transactions_per_customer_last_1h_to_2h",
    "ratio_mean_amount_per_customer_last_1h_to_24h",
    "month",
    "mean_amount",
    "tx_amount_median_ratio",
    "tx_amount_to_mean_ration",
    "tx_amount_hour_mean",
    "tx_amount_variation",
    "outlier_tx",
    "high_value_tx",
)


def overview_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns for job output, excluding coordinates and all but the shortest and longest windows."""
    excluded_suffixes = tuple(f"_{hours}h" for hours in WINDOW_HOURS[1:-1])
    return [
        name
        for name in columns
        if name not in COORDINATES and not name.endswith(excluded_suffixes)
    ]

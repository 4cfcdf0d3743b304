"""Shared feature definitions, expressed as formulas over a transaction's own columns and its *cross-row inputs*.

A cross-row input is a value computed from other rows, such as a baseline, a window aggregate or a lagged value.
Training, batch scoring and streaming differ only in which rows these are computed over. A feature without a formula,
such as ``mean_amount``, is itself a cross-row input.
"""

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.features.names import (
    COORDINATES,
    DISTANCE,
    WINDOW_HOURS,
    WINDOW_STATISTICS,
    ratio_column,
    window_column,
)
from tillwatch.functions import clock
from tillwatch.functions.geo import great_circle_km
from tillwatch.functions.statistics import exceeds, is_true, z_score
from tillwatch.operators.trailing import MICROS, TrailingWindow

# Thresholds for the behavioural flags.
OUTLIER_STD_MULTIPLIER = 2
HIGH_VALUE_MEAN_MULTIPLIER = 3
FREQUENT_TX_GAP_MICROS = 60 * clock.MICROS_PER_SECOND
USUAL_HOURS = (6, 22)
SATURDAY = 5

# Cross-row inputs that are not features. The first three come from the previous row. The next two are the reference
# values for time gaps and amount variations, which in batch scoring may come from a different row.
PREVIOUS_MICROS = "_previous_micros"
PREVIOUS_TERMINAL = "_previous_terminal"
PREVIOUS_HAD_TERMINAL = "_previous_had_terminal"
GAP_FROM = "_gap_from"
VARIATION_FROM = "_variation_from"
MEDIAN_AMOUNT = "median_amount"


class Formula(NamedTuple):
    inputs: tuple[str, ...]
    compute: Callable[..., Column]


def _timestamp_formula(compute: Callable[[Column], Column]) -> Formula:
    return Formula(("tx_datetime",), compute)


def _date_part_formula(extract_part: Callable[[Column], Column]) -> Formula:
    return _timestamp_formula(lambda time: extract_part(time).cast("long"))


def _window_formulas() -> dict[str, Formula]:
    formulas = {}
    for hours in WINDOW_HOURS:
        inputs = (
            "tx_amount",
            window_column("mean", hours),
            window_column("std", hours),
        )
        formulas[window_column("zscore", hours)] = Formula(inputs, z_score)
    for hours in WINDOW_HOURS[1:]:
        for statistic in ("mean", "count"):
            inputs = (
                window_column(statistic, WINDOW_HOURS[0]),
                window_column(statistic, hours),
            )
            formulas[ratio_column(statistic, hours)] = Formula(inputs, F.try_divide)
    return formulas


FORMULAS = _window_formulas() | {
    DISTANCE: Formula(COORDINATES, great_circle_km),
    "tx_date": _timestamp_formula(F.to_date),
    "tx_hour": _timestamp_formula(clock.hour_of_day),
    "weekday_of_day": _date_part_formula(F.weekday),
    "month": _date_part_formula(F.month),
    "year": _date_part_formula(F.year),
    "is_weekend": _timestamp_formula(lambda time: F.weekday(time) >= SATURDAY),
    "month_reference": _timestamp_formula(clock.year_and_month),
    "tx_day": _date_part_formula(F.dayofmonth),
    "tx_month": _date_part_formula(F.month),
    "tx_period_day": _timestamp_formula(clock.period_of_day),
    "unusual_hour": _timestamp_formula(
        lambda time: ~F.hour(time).between(*USUAL_HOURS)
    ),
    "time_since_last_tx": Formula((GAP_FROM, MICROS), clock.seconds_between),
    "tx_amount_median_ratio": Formula(("tx_amount", MEDIAN_AMOUNT), F.try_divide),
    "tx_amount_to_mean_ration": Formula(("tx_amount", "mean_amount"), F.try_divide),
    "tx_amount_variation": Formula(
        ("tx_amount", VARIATION_FROM),
        lambda amount, prev_amount: F.coalesce(
            F.try_divide(amount, prev_amount) - 1, F.lit(0.0)
        ),
    ),
    "outlier_tx": Formula(
        ("tx_amount", "mean_amount", "std_amount"),
        lambda amount, mean, std: exceeds(
            F.abs(amount - mean), OUTLIER_STD_MULTIPLIER * std
        ),
    ),
    "high_value_tx": Formula(
        ("tx_amount", "mean_amount"),
        lambda amount, mean: exceeds(amount, HIGH_VALUE_MEAN_MULTIPLIER * mean),
    ),
    "frequent_tx": Formula(
        (PREVIOUS_MICROS, MICROS),
        lambda prev_micros, micros: is_true(
            micros - prev_micros < FREQUENT_TX_GAP_MICROS
        ),
    ),
    "consecutive_transactions_same_terminal": Formula(
        (PREVIOUS_HAD_TERMINAL, PREVIOUS_TERMINAL, "terminal_id"),
        lambda prev_had_terminal, prev_terminal, terminal: is_true(
            prev_had_terminal & (prev_terminal == terminal)
        ),
    ),
}


def get_required_inputs(names: Iterable[str]) -> set[str]:
    """Return the source columns and cross-row inputs that the given features depend on."""
    return {
        source
        for name in names
        for source in (FORMULAS[name].inputs if name in FORMULAS else (name,))
    }


def filter_columns(
    required_inputs: Collection[str], columns: dict[str, Column]
) -> dict[str, Column]:
    return {name: column for name, column in columns.items() if name in required_inputs}


def lag_source_columns(is_gap_start: Column) -> dict[str, Column]:
    """Map each lag column name to its source expression. Null source values are skipped when lagging."""
    return {
        PREVIOUS_MICROS: F.col(MICROS),
        PREVIOUS_TERMINAL: F.col("terminal_id"),
        PREVIOUS_HAD_TERMINAL: F.isnotnull("terminal_id"),
        GAP_FROM: F.when(is_gap_start, F.col(MICROS)),
        VARIATION_FROM: F.when(is_gap_start, F.col("tx_amount")),
    }


def amount_windows(required_inputs: Collection[str]) -> list[TrailingWindow]:
    """Build the trailing amount windows, limited to the statistics in ``required_inputs``."""
    windows = []
    for hours in WINDOW_HOURS:
        columns = {
            statistic: window_column(statistic, hours)
            for statistic in WINDOW_STATISTICS
        }
        if outputs := {
            statistic: name
            for statistic, name in columns.items()
            if name in required_inputs
        }:
            windows.append(TrailingWindow("tx_amount", hours * clock.HOUR, outputs))
    return windows


def feature(name: str) -> Column:
    formula = FORMULAS[name]
    return formula.compute(*map(F.col, formula.inputs)).alias(name)


def select_features(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, computing those that have a formula."""
    return df.select(*(feature(name) if name in FORMULAS else name for name in names))

"""Aggregates and comparisons that are robust to floating-point error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces a zero standard deviation to avoid division by zero.
STD_EPSILON = 1e-6
# Absolute tolerance within which two amounts compare as equal.
TOLERANCE = 1e-9

# Adapts an aggregate to its context: returns it unchanged for ``agg``, or applies it over a window.
Over = Callable[[Column], Column]


def grouped(aggregate: Column) -> Column:
    return aggregate


def named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sample_std(value: Column, zero_variance_std: float, over: Over = grouped) -> Column:
    """Return the sample standard deviation: null for fewer than two values, ``zero_variance_std`` if all are equal."""
    std = over(F.stddev_samp(value))
    return F.when(
        std.isNotNull() & (over(F.min(value)) == over(F.max(value))), zero_variance_std
    ).otherwise(std)


def nonzero_std(std: Column, zero_variance_std: float = STD_EPSILON) -> Column:
    return F.when(std == 0, zero_variance_std).otherwise(std)


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return ``(value - mean) / std``, or 0 for a non-null value when ``std`` is 0."""
    return F.when(value.isNotNull() & (std == 0), 0.0).otherwise(
        F.try_divide(value - mean, std)
    )


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def exceeds(value: Column, threshold: Column) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than ``TOLERANCE``. False if either is null."""
    return is_true(value - threshold > TOLERANCE)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum the non-null values in rows matching ``condition``, or return 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

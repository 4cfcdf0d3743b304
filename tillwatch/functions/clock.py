"""Timezone-naive timestamp helpers, independent of the session time zone and daylight saving time."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
HOUR = 3600 * MICROS_PER_SECOND
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)

# Labels for the four six-hour periods of a day, starting at midnight.
PERIODS_OF_DAY = ("madrugada", "manhã", "tarde", "noite")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that supports predicate pushdown."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def to_epoch_micros(time: Column) -> Column:
    return F.call_function(
        "div", time - timestamp_ntz_literal(EPOCH), F.lit(timedelta(microseconds=1))
    )


def micros_to_timestamp_ntz(micros: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + F.lit(timedelta(microseconds=1)) * micros


def seconds_between(earlier_micros: Column, later_micros: Column) -> Column:
    return (later_micros - earlier_micros) / MICROS_PER_SECOND


def hour_of_day(time: Column) -> Column:
    return F.hour(time).cast("long")


def start_of_hour(time: Column) -> Column:
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def year_and_month(time: Column) -> Column:
    """Format the timestamp as a ``yyyyMM`` string."""
    return F.lpad((F.year(time) * 100 + F.month(time)).cast("string"), 6, "0")


def period_of_day(time: Column) -> Column:
    return F.lit(list(PERIODS_OF_DAY))[F.floor(F.hour(time) / 6).cast("int")]

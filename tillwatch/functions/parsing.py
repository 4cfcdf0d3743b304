"""Strict parsers for raw string columns. Each returns null for malformed input and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def parse_integer(text: Column) -> Column:
    """Parse a string of ASCII digits whose value fits in a signed 64-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse digits with an optional leading minus sign and optional fractional part as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_charge(text: Column) -> Column:
    """Parse a non-negative amount: an integer accepted by ``parse_integer``, with an optional fractional part."""
    return F.when(
        parse_integer(F.substring_index(text, ".", 1)).isNotNull(), parse_number(text)
    )


def parse_label(text: Column) -> Column:
    return F.when(text.isin("0", "1"), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits as ``timestamp_ntz``."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


# Parser for each column type in the declared schemas. The label is their only 32-bit integer column.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_number,
    "int": parse_label,
    "timestamp_ntz": parse_time,
}

# Matches the quoted part of a CSV field, where quotes are escaped by doubling.
CSV_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a CSV line ends in an unterminated quoted field. A mid-field quote does not start one."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{CSV_QUOTED_PATTERN}|(?!"))[^,]*+,)*+{CSV_QUOTED_PATTERN[:-1]}\z'
    )

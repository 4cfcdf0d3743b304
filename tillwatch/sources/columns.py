"""Helpers for validating and selecting columns by name and type."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType


class MissingColumnsError(ValueError):
    """Raised when a job's input is missing required columns. ``names`` lists all missing columns."""

    def __init__(self, description: str, names: list[str]):
        super().__init__(f"Missing {description}: {', '.join(names)}")
        self.names = names


def require_columns(
    required: Iterable[str], available: Collection[str], description: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(description, missing)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def numeric_or_boolean_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns, which can be used as model inputs."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]

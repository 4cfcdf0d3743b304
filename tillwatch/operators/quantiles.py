"""Exact quantiles for a few very large groups, using histogram refinement instead of sorting or collecting values.

Each pass counts values per bin with map-side aggregation and selects the bin containing the target rank. The first pass
uses logarithmic bins, so it needs no bounds; later passes split the selected bin into equal-width bins. Most inputs
take two to four passes.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwatch.sources.schemas import to_ddl
from tillwatch.sources.tables import create_local_table

LOG_BINS_PER_UNIT = 4096
EVEN_BINS = 65_536
# Caps the number of rows collected and broadcast in each pass.
MAX_RANKS = 200_000


def exact_quantiles(
    rows: DataFrame, value: Column, levels: Sequence[float], by: Sequence[str] = ()
) -> dict[tuple, list[Fraction]]:
    """Compute the quantiles at ``levels`` in exact arithmetic for each group with at least one finite value.

    Quantiles are linearly interpolated at the zero-based sorted position ``level * (n - 1)``. Group keys must not be
    null.
    """
    fractions = [Fraction(level).limit_denominator(100_000) for level in levels]
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"Quantile levels must lie between 0 and 1: {list(levels)}")
    values_df = rows.select(*by, value.alias("_value")).where(
        F.abs(F.col("_value").cast("double")) < math.inf
    )

    target_bins = _first_pass(values_df, by, fractions)
    group_sizes = {_group(row, by): row["size"] for row in target_bins}
    rank_values = {}
    while target_bins:
        rank_values |= {
            (_group(row, by), row["rank"]): _resolve_rank_value(row)
            for row in target_bins
        }
        unresolved_bins = [
            row for row in target_bins if _resolve_rank_value(row) is None
        ]
        target_bins = (
            _next_pass(values_df, by, unresolved_bins) if unresolved_bins else []
        )

    def interpolate(group: tuple, position: Fraction) -> Fraction:
        lower, upper = (
            Fraction(rank_values[group, rank])
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    return {
        group: [interpolate(group, q * (size - 1)) for q in fractions]
        for group, size in group_sizes.items()
    }


def _group(row: Row, by: Sequence[str]) -> tuple:
    return tuple(row[key] for key in by)


def _resolve_rank_value(row: Row) -> float | int | None:
    """Return the value at the target rank if the bin's min or max determines it, otherwise None."""
    if row["low"] == row["high"] or row["rank"] == row["below"]:
        return row["low"]
    return row["high"] if row["rank"] == row["below"] + row["n"] - 1 else None


def _histogram(
    values_df: DataFrame, keys: Sequence[str], bin_index: Column
) -> DataFrame:
    bins = values_df.groupBy(*keys, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    return bins.select(
        "*",
        (F.col("skipped") + F.sum("n").over(bin_window) - F.col("n")).alias("below"),
        F.sum("n")
        .over(
            bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("size"),
    )


def _bins_at_rank(bins: DataFrame) -> list[Row]:
    matching_df = bins.where("rank >= below AND rank < below + n")
    target_bins = matching_df.orderBy("rank").limit(MAX_RANKS + 1).collect()
    if len(target_bins) > MAX_RANKS:
        raise ValueError(
            "Too many groups for exact_quantiles; aggregate small groups with percentile instead"
        )
    return target_bins


def _first_pass(
    values_df: DataFrame, by: Sequence[str], fractions: Sequence[Fraction]
) -> list[Row]:
    value = F.col("_value").cast("double")
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * LOG_BINS_PER_UNIT)
    bins = _histogram(
        values_df.withColumn("skipped", F.lit(0)), [*by, "skipped"], bin_index
    )
    target_ranks = [
        F.expr(f"((size - 1) * {q.numerator} + {rounding_offset}) DIV {q.denominator}")
        for q in fractions
        for rounding_offset in (0, q.denominator - 1)
    ]
    return _bins_at_rank(
        bins.withColumn("rank", F.explode(F.array_distinct(F.array(*target_ranks))))
    )


def _next_pass(
    values_df: DataFrame, by: Sequence[str], unresolved_bins: Sequence[Row]
) -> list[Row]:
    group_types = dict(values_df.dtypes)
    value_type = group_types.pop("_value")
    schema = group_types | {
        "rank": "bigint",
        "skipped": "bigint",
        "start": value_type,
        "stop": value_type,
    }
    ranges = [
        (*_group(row, by), row["rank"], row["below"], row["low"], row["high"])
        for row in unresolved_bins
    ]
    if by:
        candidates = values_df.join(
            F.broadcast(create_local_table(values_df.sparkSession, ranges, schema)),
            list(by),
        )
    else:
        literals = [
            F.struct(*map(F.lit, search_range)).cast(f"struct<{to_ddl(schema)}>")
            for search_range in ranges
        ]
        candidates = values_df.select("_value", F.inline(F.array(*literals)))
    in_range_df = candidates.where("_value BETWEEN start AND stop")
    bin_index = F.floor(F.expr("(_value - start) / (stop - start)") * EVEN_BINS)
    return _bins_at_rank(_histogram(in_range_df, [*by, "rank", "skipped"], bin_index))

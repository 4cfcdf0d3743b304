"""Per-customer window operations on transactions: previous values, overall aggregates and trailing windows.

Regular customers are shuffled once, and every window operation reuses that partitioning. Hot customers, which are too
large for one task, are split into time slices that exchange only summaries. Both timeline classes have the same
interface and produce the same results, so a feature is defined once and ``Layout.apply`` runs it on each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import to_epoch_micros
from tillwatch.functions.statistics import Over, grouped, named
from tillwatch.operators.cut_points import CutPoints
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.skew import HotKeys
from tillwatch.operators.sliced_trailing import (
    SLICE,
    aggregate_across_slices,
    repartition_by_slice,
    event_key,
    estimate_slice_boundaries,
)
from tillwatch.operators.trailing import (
    CUSTOMER,
    MICROS,
    WANTED,
    RowOrder,
    TrailingWindow,
    aggregate_within_partitions,
)
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.tables import create_local_table
from tillwatch.workspace import materialize

# A task buffers its rows once per timeline sort, which totals a few hundred MB at this partition size.
ROWS_PER_PARTITION = 250_000
# Slices are few and large, so multiply the partition count by this factor to make hash collisions rare.
SLICE_SPREAD = 4

Columns = dict[str, Column]
Aggregates = Callable[[Over], Columns]


def with_timeline_columns(transactions: DataFrame, wanted: bool = True) -> DataFrame:
    """Add the columns a timeline requires. ``wanted`` marks target rows; other rows only provide history."""
    return transactions.withColumns(
        {MICROS: to_epoch_micros(F.col("tx_datetime")), WANTED: F.lit(wanted)}
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations for data where each customer's rows are in a single partition."""

    rows: DataFrame
    order: RowOrder

    def assign(self, columns: Columns) -> "Timeline":
        return replace(self, rows=self.rows.withColumns(columns))

    def without(self, *names: str) -> "Timeline":
        return replace(self, rows=self.rows.drop(*names))

    def previous(self, exprs: Columns) -> "Timeline":
        """Add the last non-null value of each expression over the customer's preceding rows."""
        return self.assign(self._last_before(exprs, [CUSTOMER]))

    def totals(self, aggregates: Aggregates, by: Sequence[str] = ()) -> "Timeline":
        """Add aggregates grouped by customer and ``by`` to the target rows. Key matching is null-safe.

        Assign the input columns for all ``totals`` calls before making the first call.
        """
        group_window = Window.partitionBy(CUSTOMER, *by)
        return self.assign(aggregates(lambda aggregate: aggregate.over(group_window)))

    def overall(self, aggregates: Aggregates, medians: Columns) -> "Timeline":
        """Add aggregates and exact medians over each customer's full history to the target rows."""
        return self.totals(
            lambda over: aggregates(over)
            | {name: over(F.median(col)) for name, col in medians.items()}
        )

    def summary(self, aggregates: Columns, medians: Columns) -> DataFrame:
        """Return one row per customer with the given aggregates and exact medians."""
        median_exprs = {name: F.median(expr) for name, expr in medians.items()}
        return self.rows.groupBy(CUSTOMER).agg(*named(aggregates | median_exprs))

    def trailing(
        self, windows: Sequence[TrailingWindow], prefilter: Column | None = None
    ) -> DataFrame:
        """Return the target rows with their trailing window statistics.

        ``prefilter`` may exclude rows that fall outside every target row's windows.
        """
        if not windows:
            return self.rows.where(F.col(WANTED))
        return self._measure(windows, F.lit(True) if prefilter is None else prefilter)

    def _measure(
        self, windows: Sequence[TrailingWindow], prefilter: Column
    ) -> DataFrame:
        return aggregate_within_partitions(
            self.rows.where(prefilter), windows, self.order
        )

    def _last_before(self, exprs: Columns, keys: Sequence[str]) -> Columns:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(*self.order.columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: F.last(expr, ignorenulls=True).over(preceding)
            for name, expr in exprs.items()
        }


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """Window operations for hot customers partitioned into time slices.

    ``stored`` holds the materialized rows without derived columns. ``untotalled`` holds the rows from before the first
    aggregate was joined. All totals and medians are computed from it, so none recomputes another's joins.
    """

    stored: DataFrame
    cuts: CutPoints
    n_partitions: int | None
    untotalled: DataFrame | None = None

    @property
    def _source(self) -> DataFrame:
        return self.rows if self.untotalled is None else self.untotalled

    def previous(self, exprs: Columns) -> Timeline:
        if not exprs:
            return self
        latest_exprs = {
            name: F.max(
                F.when(
                    expr.isNotNull(), F.struct(*self.order.columns, expr.alias("value"))
                )
            )["value"]
            for name, expr in exprs.items()
        }
        preceding = (
            Window.partitionBy(CUSTOMER)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = F.struct(
            *(
                F.last(name, ignorenulls=True).over(preceding).alias(name)
                for name in exprs
            )
        )
        latest_per_slice = self.rows.groupBy(CUSTOMER, SLICE).agg(*named(latest_exprs))
        carryover_df = materialize(
            latest_per_slice.select(CUSTOMER, SLICE, carryover.alias("_carried"))
        )
        within_slice = self._last_before(exprs, [CUSTOMER, SLICE])
        filled = {
            name: F.coalesce(expr, F.col("_carried")[name])
            for name, expr in within_slice.items()
        }
        df, carryover_df = (
            repartition_by_slice(side, self.n_partitions)
            for side in (self.rows, carryover_df)
        )
        return replace(
            self,
            rows=df.join(carryover_df, [CUSTOMER, SLICE])
            .withColumns(filled)
            .drop("_carried"),
        )

    def totals(self, aggregates: Aggregates, by: Sequence[str] = ()) -> Timeline:
        columns = aggregates(grouped)
        if not columns:
            return self
        # Replicate each total to the slices that need it to avoid skew when joining back to the rows.
        group_key = F.struct(CUSTOMER, *by).alias("_group")
        totals = (
            self._source.groupBy(CUSTOMER, *by)
            .agg(*named(columns))
            .select(group_key, *columns)
        )
        slices = (
            self._source.where(F.col(WANTED))
            .select(CUSTOMER, *by, SLICE)
            .distinct()
            .select(group_key, SLICE)
        )
        replicated_totals = materialize(slices.join(totals, "_group"))
        joined = self.rows.select("*", group_key).join(
            replicated_totals, ["_group", SLICE], "left"
        )
        return replace(self, rows=joined.drop("_group"), untotalled=self._source)

    def overall(self, aggregates: Aggregates, medians: Columns) -> Timeline:
        df = self._with_medians(self.totals(aggregates).rows, medians)
        return replace(self, rows=df, untotalled=self._source)

    def summary(self, aggregates: Columns, medians: Columns) -> DataFrame:
        return self._with_medians(
            self.rows.groupBy(CUSTOMER).agg(*named(aggregates)), medians
        )

    def _measure(
        self, windows: Sequence[TrailingWindow], prefilter: Column
    ) -> DataFrame:
        df, materialized_df = self.rows.where(prefilter), self.stored.where(prefilter)
        if any(window.value not in materialized_df.columns for window in windows):
            df = materialized_df = materialize(df)
        return aggregate_across_slices(
            df, materialized_df, self.cuts, windows, self.order, self.n_partitions
        )

    def _with_medians(self, df: DataFrame, exprs: Columns) -> DataFrame:
        for name, expr in exprs.items():
            quantiles = exact_quantiles(self._source, expr, [0.5], by=[CUSTOMER])
            medians = [
                (customer, float(median))
                for (customer,), (median,) in quantiles.items()
            ]
            # Safe to broadcast: there is at most one row per hot key, and the number of hot keys is capped.
            medians_df = F.broadcast(
                create_local_table(
                    df.sparkSession, medians, {CUSTOMER: "bigint", name: "double"}
                )
            )
            df = df.join(medians_df, CUSTOMER, "left")
        return df


@dataclass(frozen=True)
class Layout:
    """Hot customers and their slice boundaries, estimated from a sample. Affects only partitioning, never results."""

    order: RowOrder
    hot: HotKeys
    cuts: CutPoints | None

    @classmethod
    def estimate(
        cls,
        df: DataFrame,
        windows: Sequence[TrailingWindow] = (),
        order: RowOrder = RowOrder(),
    ) -> "Layout":
        hot_keys = HotKeys.find(df, CUSTOMER)
        return cls(
            order,
            hot_keys,
            (
                estimate_slice_boundaries(
                    df.where(hot_keys.contains()), hot_keys.total_rows, windows, order
                )
                if hot_keys
                else None
            ),
        )

    def apply(
        self, df: DataFrame, transform: Callable[[Timeline], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` separately to the regular and hot customers in ``df`` and union the results."""
        if not self.hot:
            return transform(Timeline(self._by_customer(df), self.order))
        is_hot = self.hot.contains()
        regular_df = transform(
            Timeline(self._by_customer(df.where(~is_hot)), self.order)
        )
        hot_df = materialize(
            df.where(is_hot).withColumn(
                SLICE, self.cuts.range_of(*event_key(F.lit(0), self.order))
            )
        )
        n_tasks = self.hot.total_rows // ROWS_PER_PARTITION + 1
        sliced = SlicedTimeline(
            hot_df,
            self.order,
            hot_df,
            self.cuts,
            SLICE_SPREAD * n_tasks if n_tasks > 1 else None,
        )
        return regular_df.unionByName(transform(sliced).drop(SLICE))

    def _by_customer(self, df: DataFrame) -> DataFrame:
        """Repartition by customer, choosing the partition count from the estimated row count.

        By default, Spark sizes partitions by compressed bytes and caps their number.
        """
        spark = df.sparkSession
        n_tasks = (self.hot.all_rows - self.hot.total_rows) // ROWS_PER_PARTITION + 1
        if n_tasks <= 1:
            return df.repartition(CUSTOMER)
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return df.repartition(max(n_tasks, parallelism), CUSTOMER)

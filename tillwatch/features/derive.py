"""Build features for a labelled history, or for a new batch against that history.

Only the cross-row inputs that the requested features need are computed, and they all share one shuffle by customer.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.features.baselines import (
    CUSTOMER_BASELINES,
    Baselines,
    amount_baseline_aggregates,
    hourly_baseline_aggregates,
    time_gap_baseline_aggregates,
)
from tillwatch.features.formulas import (
    MEDIAN_AMOUNT,
    amount_windows,
    get_required_inputs,
    lag_source_columns,
    filter_columns,
    select_features,
)
from tillwatch.features.names import (
    ALL_FEATURES,
    COORDINATES,
    HOURLY_FEATURES,
    TIME_GAP_FEATURES,
    ROLLING_FEATURES,
    window_columns,
)
from tillwatch.features.places import Profiles
from tillwatch.functions import clock
from tillwatch.functions.statistics import STD_EPSILON, Over, nonzero_std, z_score
from tillwatch.operators.skew import prefilter_by_keys
from tillwatch.operators.timeline import (
    Columns,
    Layout,
    Timeline,
    with_timeline_columns,
)
from tillwatch.operators.trailing import (
    CUSTOMER,
    MICROS,
    WANTED,
    RowOrder,
    TrailingWindow,
)
from tillwatch.sources.columns import require_columns
from tillwatch.workspace import materialize

# The only columns that features read from other transactions.
LOOKBACK_COLUMNS = (
    "transaction_id",
    "tx_datetime",
    CUSTOMER,
    "terminal_id",
    "tx_amount",
)


@dataclass(frozen=True)
class FeatureScope:
    """Settings that differ between training and scoring: row filters for cross-row inputs, and the zero-variance std."""

    feeds_baselines: Column
    starts_gaps: Column
    flat_baseline_std: float
    in_reach: Column | None = None


def build_training_features(
    history: DataFrame,
    profiles: Profiles | None = None,
    names: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Return the history with ``tx_date``, the coordinates (if ``profiles`` is given) and the requested features.

    Baselines cover all of a customer's rows, including later ones. Existing features are replaced; nulls are not imputed.
    """
    history = history.drop("tx_date", *COORDINATES, *ALL_FEATURES)
    enriched_df = _with_coordinates(history, profiles, names)
    required_inputs = get_required_inputs(names)
    scope = FeatureScope(
        feeds_baselines=F.lit(True), starts_gaps=F.lit(True), flat_baseline_std=0.0
    )
    layout = Layout.estimate(
        with_timeline_columns(history), amount_windows(required_inputs)
    )
    inputs_df = layout.apply(
        with_timeline_columns(enriched_df),
        lambda timeline: _measure(timeline, scope, required_inputs),
    )

    added_columns = [
        name for name in enriched_df.columns if name not in history.columns
    ]
    features = select_features(
        inputs_df, [*history.columns, "tx_date", *added_columns, *names]
    )
    return features.withColumns(
        {
            name: nonzero_std(F.col(name))
            for name in window_columns("std")
            if name in names
        }
    )


def build_scoring_features(
    history: DataFrame,
    batch: DataFrame,
    profiles: Profiles | None = None,
    names: Sequence[str] = ALL_FEATURES,
    baselines: Baselines | None = None,
) -> DataFrame:
    """Return the deduplicated batch with the coordinates (if ``profiles`` is given) and the requested features.

    Baselines use only the history, and are looked up instead of computed if precomputed ``baselines`` are given.
    Time gaps and amount variations use only the batch. Rolling windows and the other flags use both, with history rows
    ordered first on timestamp ties. ``history`` may have extra columns. Nulls are not imputed.

    Regardless of batch size, history for customers outside the batch is filtered out in the scan. With precomputed
    baselines, most rows before the lookback period are dropped too, so the shuffle no longer grows with history length.
    """
    enriched_df = _with_coordinates(batch.distinct(), profiles, names)
    output_columns = [*enriched_df.columns, *names]
    required_inputs = get_required_inputs(names)
    if baselines is not None:
        enriched_df = baselines.attach(enriched_df, keys_from=batch)
        required_inputs -= {*CUSTOMER_BASELINES, *HOURLY_FEATURES}
    windows = amount_windows(required_inputs)

    def union_history_and_batch(
        history_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        combined_df = with_timeline_columns(batch_df).unionByName(
            with_timeline_columns(history_df, wanted=False), allowMissingColumns=True
        )
        return combined_df.withColumn("_origin", F.col(WANTED).cast("int"))

    is_batch_row = F.col(WANTED)
    scope = FeatureScope(
        feeds_baselines=~is_batch_row,
        starts_gaps=is_batch_row,
        flat_baseline_std=STD_EPSILON,
    )
    lookback_df = history.select(*LOOKBACK_COLUMNS)
    if windows:
        scope = replace(scope, in_reach=lookback_filter(batch, windows))
    if required_inputs <= {*LOOKBACK_COLUMNS, *COORDINATES, *ROLLING_FEATURES}:
        # No requested feature looks back further than the rolling windows, so skip reading older history.
        lookback_df = lookback_df.where(scope.in_reach if windows else F.lit(False))

    matched_df = prefilter_by_keys(lookback_df, batch.select(CUSTOMER))
    if baselines is not None and windows:
        lookback_df = matched_df = materialize(
            matched_df.where(scope.in_reach).union(
                _summarize_history_for_flags(matched_df.where(~scope.in_reach), batch)
            )
        )

    layout = Layout.estimate(
        union_history_and_batch(lookback_df, batch),
        windows,
        RowOrder(("_origin", "transaction_id")),
    )
    inputs_df = layout.apply(
        union_history_and_batch(matched_df, enriched_df),
        lambda timeline: _measure(timeline, scope, required_inputs),
    )
    return select_features(inputs_df, output_columns)


def _summarize_history_for_flags(
    older_history: DataFrame, batch: DataFrame
) -> DataFrame:
    """Reduce older history to the rows flags need: each customer's latest, plus one per amount repeated in the batch."""
    key_hash = F.xxhash64(
        F.col(CUSTOMER).cast("bigint"), F.col("tx_amount").cast("double")
    ).alias("_charge")
    latest = F.max(
        F.struct(
            "tx_datetime", *(name for name in LOOKBACK_COLUMNS if name != "tx_datetime")
        )
    ).alias("latest")
    repeated_df = prefilter_by_keys(
        older_history.select("*", key_hash), batch.select(key_hash)
    )
    groups = older_history.groupBy(CUSTOMER), repeated_df.groupBy(CUSTOMER, "tx_amount")
    return DataFrame.union(
        *(
            group.agg(latest).select("latest.*").select(*LOOKBACK_COLUMNS)
            for group in groups
        )
    )


def lookback_filter(batch: DataFrame, windows: Sequence[TrailingWindow]) -> Column:
    """Build a pushdown predicate for rows recent enough to fall within a window of any batch row."""
    earliest_micros = batch.agg(clock.to_epoch_micros(F.min("tx_datetime"))).first()[0]
    if earliest_micros is None:
        return F.lit(False)
    max_lookback = F.make_dt_interval(
        secs=F.lit(
            max(window.span for window in windows) // clock.MICROS_PER_SECOND + 1
        )
    )
    return (
        F.col("tx_datetime")
        > clock.timestamp_ntz_literal(clock.from_epoch_micros(earliest_micros))
        - max_lookback
    )


def build_long_window_features(
    history: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the amount count, mean and std over rolling N-day windows, plus z-scores for all but the first window."""
    prefixes = {"count": "nb_tx", "mean": "avg_amount", "std": "std_amount"}
    windows = [
        TrailingWindow(
            "tx_amount",
            days * clock.DAY,
            {stat: f"{prefix}_last_{days}" for stat, prefix in prefixes.items()},
        )
        for days in window_days
    ]
    timeline_df = with_timeline_columns(
        history.select("transaction_id", "tx_datetime", CUSTOMER, "tx_amount")
    ).drop("tx_datetime")
    rolling_df = Layout.estimate(timeline_df, windows).apply(
        timeline_df, lambda timeline: timeline.trailing(windows)
    )

    statistics, z_scores = [], []
    for days, window in zip(window_days, windows):
        count, mean, std = window.outputs.values()
        statistics += [count, mean, nonzero_std(F.col(std)).alias(std)]
        z_scores.append(
            z_score(F.col("tx_amount"), F.col(mean), F.col(std)).alias(
                f"amount_zscore_{days}d"
            )
        )
    return rolling_df.select("transaction_id", *statistics, *z_scores[1:])


def _with_coordinates(
    transactions: DataFrame, profiles: Profiles | None, names: Sequence[str]
) -> DataFrame:
    require_columns(names, ALL_FEATURES, "feature definitions")
    enriched_df = transactions if profiles is None else profiles.locate(transactions)
    require_columns(
        sorted(get_required_inputs(names).intersection(COORDINATES)),
        enriched_df.columns,
        "profile columns",
    )
    return enriched_df


def _measure(
    timeline: Timeline, scope: FeatureScope, required_inputs: Collection[str]
) -> DataFrame:
    amount = F.when(scope.feeds_baselines, F.col("tx_amount"))
    gap = F.when(
        scope.feeds_baselines, clock.seconds_between(F.col("_pace_from"), F.col(MICROS))
    )

    def aggregate_by_customer(over: Over) -> Columns:
        single_tx_flag = {"is_single_tx_customer": over(F.count("*")) == 1}
        zero_variance_std = scope.flat_baseline_std
        return filter_columns(
            required_inputs,
            single_tx_flag
            | amount_baseline_aggregates(amount, zero_variance_std, over)
            | time_gap_baseline_aggregates(gap, zero_variance_std, over),
        )

    def aggregate_by_hour(over: Over) -> Columns:
        has_baseline_rows = over(F.max(scope.feeds_baselines))
        return {
            name: F.when(has_baseline_rows, column)
            for name, column in filter_columns(
                required_inputs, hourly_baseline_aggregates(amount, over)
            ).items()
        }

    def aggregate_by_amount(over: Over) -> Columns:
        return filter_columns(required_inputs, {"repeated_tx": over(F.count("*")) > 1})

    lag_columns = filter_columns(required_inputs, lag_source_columns(scope.starts_gaps))
    if any(name in required_inputs for name in TIME_GAP_FEATURES):
        lag_columns["_pace_from"] = F.when(scope.feeds_baselines, F.col(MICROS))
    return (
        timeline.previous(lag_columns)
        .assign({"_hour": F.hour("tx_datetime")})
        .overall(
            aggregate_by_customer,
            medians=filter_columns(required_inputs, {MEDIAN_AMOUNT: amount}),
        )
        .totals(aggregate_by_hour, by=["_hour"])
        .totals(aggregate_by_amount, by=["tx_amount"])
        .trailing(amount_windows(required_inputs), scope.in_reach)
    )

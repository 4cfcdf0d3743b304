"""DuckDB SQL queries for batch features, baselines and imputation."""

from collections.abc import Iterable

from tillwatch.features import names
from tillwatch.plans.features_sql import (
    BASELINE_COMPARISONS,
    CALENDAR_COLUMNS,
    HISTORY,
    HISTORY_BEHAVIOUR,
    TRANSACTION_COLUMNS,
    distance_expr,
    join_locations_query,
    row_number_query,
    project,
    rolling_features_query,
    lag_features_query,
    std_expr,
)

BATCH = "SELECT DISTINCT * FROM new_transactions"
BATCH_COLUMNS = list(names.BATCH_COLUMNS)


def customer_baselines_sql(source_sql: str) -> str:
    return f"""
        SELECT customer_id, count(*) AS n_tx, avg(tx_amount) AS mean_amount, {std_expr("tx_amount", 1e-6)} AS std_amount,
            median(tx_amount) AS median_amount, avg(time_since_last_tx) AS mean_time_between_txs,
            {std_expr("time_since_last_tx", 1e-6)} AS std_time_between_txs
        FROM ({lag_features_query(row_number_query(source_sql))}) GROUP BY customer_id"""


def hourly_baselines_sql(source_sql: str) -> str:
    return f"""
        SELECT customer_id, hour(tx_datetime) AS tx_hour, count(tx_amount) AS nb_tx_hour,
            avg(tx_amount) AS tx_amount_hour_mean
        FROM ({source_sql}) GROUP BY ALL"""


def enriched_transactions_sql(history_sql: str, batch_sql: str) -> str:
    """Build a query that adds coordinates, distance, calendar columns and historical baseline comparisons to new rows."""
    return f"""
        SELECT *, {BASELINE_COMPARISONS}, {distance_expr(*names.COORDINATES)} AS distance_customer_terminal
        FROM (SELECT *, {CALENDAR_COLUMNS} FROM ({join_locations_query(batch_sql)}))
        LEFT JOIN ({customer_baselines_sql(history_sql)}) USING (customer_id)
        LEFT JOIN ({hourly_baselines_sql(history_sql)}) USING (customer_id, tx_hour)"""


def scoring_features_sql(history_sql: str, batch_sql: str) -> str:
    union_sql = f"""SELECT {TRANSACTION_COLUMNS}, false AS is_new FROM ({history_sql})
        UNION ALL SELECT {TRANSACTION_COLUMNS}, true FROM ({batch_sql})"""
    joined_sql = f"""
        WITH stack AS MATERIALIZED ({row_number_query(union_sql, "tx_datetime, is_new, transaction_id")}),
        new_rows AS (FROM stack WHERE is_new),
        flags AS (
            SELECT place, frequent_tx, consecutive_transactions_same_terminal,
                count(*) OVER (PARTITION BY customer_id) = 1 AS is_single_tx_customer,
                count(*) OVER (PARTITION BY customer_id, tx_amount) > 1 AS repeated_tx
            FROM ({lag_features_query("FROM stack")})
        )
        SELECT * FROM ({enriched_transactions_sql(history_sql, "FROM new_rows")})
        JOIN flags USING (place)
        JOIN (SELECT place, time_since_last_tx, tx_amount_variation FROM ({lag_features_query("FROM new_rows")})) USING (place)
        JOIN ({rolling_features_query("FROM new_rows", "FROM stack", 0)}) USING (transaction_id)"""
    return project(BATCH_COLUMNS, joined_sql)


def fill_values_sql(features_sql: str) -> str:
    global_aggregates = {"time_since_last_tx": "max"} | dict.fromkeys(
        (*names.TIME_GAP_FEATURES, "mean_amount", "tx_amount"), "median"
    )
    queries = [
        f"SELECT '{name}', -1::BIGINT, {statistic}({name}) FROM seen"
        for name, statistic in global_aggregates.items()
    ]
    queries += [
        f"SELECT '{name}', tx_hour, median({name}) FROM seen GROUP BY tx_hour"
        for name in names.HOURLY_FEATURES
    ]
    return f"""WITH seen AS MATERIALIZED ({features_sql})
        SELECT * FROM ({" UNION ALL ".join(queries)}) AS learnt(feature, tx_hour, fill_value)"""


def imputed_features_sql(
    features_sql: str, fill_values: str = fill_values_sql("FROM unfilled")
) -> str:
    """Build a query that imputes null features from ``fill_values``, which defaults to the features' own statistics."""

    def lookup_fill_value(name: str, hour: str = "-1") -> str:
        return f"(SELECT fill_value FROM fills WHERE feature = '{name}' AND fills.tx_hour = {hour})"

    fill_exprs = dict.fromkeys((*names.window_columns("std"), "std_amount"), "1e-6")
    fill_exprs |= dict.fromkeys(names.window_columns("zscore"), "0")
    fill_exprs |= {
        name: "1" for name in names.WINDOW_RATIOS if name.startswith("ratio_mean")
    }
    fill_exprs |= {
        name: lookup_fill_value(name)
        for name in ("time_since_last_tx", *names.TIME_GAP_FEATURES, "mean_amount")
    }
    fill_exprs |= {
        name: lookup_fill_value(name, "unfilled.tx_hour")
        for name in names.HOURLY_FEATURES
    }
    fill_exprs["tx_amount_to_mean_ration"] = (
        f"tx_amount / nullif(coalesce(mean_amount, {lookup_fill_value('mean_amount')}), 0)"
    )
    fill_exprs["tx_amount_median_ratio"] = (
        f"tx_amount / nullif({lookup_fill_value('tx_amount')}, 0)"
    )
    replacements = ", ".join(
        f"coalesce({name}, {fill_expr}) AS {name}"
        for name, fill_expr in fill_exprs.items()
    )
    return f"""WITH unfilled AS MATERIALIZED ({features_sql}), fills AS MATERIALIZED ({fill_values})
        SELECT * REPLACE ({replacements}) FROM unfilled"""


def unpivot_sql(source_sql: str, columns: Iterable[str]) -> str:
    """Build a query that unpivots the numeric and boolean ``columns`` into ``(transaction_id, nome, value)`` rows."""
    value_columns = [name for name in columns if name not in names.NON_NUMERIC_COLUMNS]
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in value_columns)
    return f"SELECT transaction_id, unnest({value_columns}) AS nome, unnest([{value_exprs}]) AS value FROM ({source_sql})"


_FEATURES = scoring_features_sql(HISTORY, BATCH)
_IMPUTED_FEATURES = imputed_features_sql(_FEATURES)
_OVERVIEW_COLUMNS = names.overview_columns(BATCH_COLUMNS)

ENRICH_PROFILES = f"""
    SELECT * FROM ({BATCH})
    LEFT JOIN customer_profiles USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM terminal_profiles) USING (terminal_id)"""
CUSTOMER_REFERENCE_STATS = customer_baselines_sql(HISTORY)
CUSTOMER_HOUR_STATS = hourly_baselines_sql(HISTORY)
LOOKUP_REFERENCE_STATS = project(
    ["transaction_id", *names.BASELINE_FEATURES],
    enriched_transactions_sql(HISTORY, BATCH),
)
HISTORY_FLAGS = project(["transaction_id", *names.SEQUENCE_FLAGS], _FEATURES)
HISTORY_ROLLING = project(["transaction_id", *names.ROLLING_FEATURES], _FEATURES)
SCORING_FEATURES = project(_OVERVIEW_COLUMNS, _FEATURES)
IMPUTE_BATCH_FEATURES = project(_OVERVIEW_COLUMNS, _IMPUTED_FEATURES)
FIT_FILL_VALUES = fill_values_sql(HISTORY_BEHAVIOUR)
IMPUTE_WITH_SAVED_VALUES = project(
    _OVERVIEW_COLUMNS, imputed_features_sql(_FEATURES, FIT_FILL_VALUES)
)

_NULL_COUNTS = ", ".join(f"count(*) - count({name})" for name in BATCH_COLUMNS)
FEATURE_NULL_REPORT = f"""
    WITH batch_features AS MATERIALIZED ({_FEATURES})
    SELECT unnest({BATCH_COLUMNS}) AS column_name, (SELECT count(*) FROM batch_features) AS n_rows,
        unnest((SELECT [{_NULL_COUNTS}] FROM batch_features)) AS nulls_before,
        unnest((SELECT [{_NULL_COUNTS}] FROM ({imputed_features_sql("FROM batch_features")}))) AS nulls_after"""

SELECT_MODEL_FEATURES = f"""
    SELECT transaction_id, nome, value
    FROM ({unpivot_sql(_IMPUTED_FEATURES, BATCH_COLUMNS)}) JOIN feature_catalog USING (nome) WHERE in_model"""

BUILD_FEATURE_GROUPS = f"""
    SELECT transaction_id, nome, grupo, value
    FROM ({unpivot_sql(_FEATURES, BATCH_COLUMNS)}) JOIN feature_catalog USING (nome)
    WHERE grupo IN ('flag', 'espacial', 'variação')"""

"""The time-based train/test split and model tables in DuckDB SQL."""

from tillwatch.features import names
from tillwatch.plans.features_sql import (
    CALENDAR_COLUMNS,
    join_locations_query,
    project,
    training_features_query,
)
from tillwatch.plans.scoring_sql import imputed_features_sql, scoring_features_sql
from tillwatch.sources import schemas

# Compute the quantile index 0.8 * (n - 1) in integer fifths to avoid floating-point error.
SPLIT_CUTOFF = """(
    SELECT make_timestamp(micros + ((next_micros - micros) * (fifths % 5) + 4) // 5)
    FROM (
        SELECT epoch_us(tx_datetime) AS micros, epoch_us(lead(tx_datetime, 1, tx_datetime) OVER line) AS next_micros,
            row_number() OVER line - 1 AS place, 4 * (count(*) OVER () - 1) AS fifths
        FROM card_transactions WINDOW line AS (ORDER BY tx_datetime, transaction_id)
    ) WHERE place = fifths // 5)"""
SPLIT_HISTORY = f"SELECT *, CASE WHEN tx_datetime < {SPLIT_CUTOFF} THEN 'train' ELSE 'test' END AS split FROM card_transactions"

TIME_QUANTILE = f"""
    SELECT {SPLIT_CUTOFF} AS cut, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM ({SPLIT_HISTORY})"""

PREPARE_TRAIN_TEST = project(
    [
        *schemas.LABELLED_TRANSACTIONS,
        "tx_datetime::DATE AS tx_date",
        *names.COORDINATES,
        "split",
    ],
    join_locations_query(SPLIT_HISTORY),
)

_PERIOD_FREQUENCY = "count(*) OVER (PARTITION BY split, tx_period_day) / count(*) OVER (PARTITION BY split)"
PERIOD_FREQUENCY_ENCODING = f"""
    SELECT transaction_id, split, tx_period_day, {_PERIOD_FREQUENCY} AS tx_period_day_fe
    FROM (SELECT *, {CALENDAR_COLUMNS} FROM ({SPLIT_HISTORY}))"""

_TRAIN = "FROM sides WHERE split = 'train'"
_TEST = "FROM sides WHERE split = 'test'"
_SPLIT_COLUMNS = ["transaction_id", *names.RAW_INPUTS, *names.ALL_FEATURES]
_MODEL_TABLES = f"""
    WITH sides AS MATERIALIZED ({SPLIT_HISTORY})
    SELECT *, {_PERIOD_FREQUENCY} AS tx_period_day_fe
    FROM ({project(_SPLIT_COLUMNS, imputed_features_sql(training_features_query(_TRAIN)))}
          UNION ALL {project(_SPLIT_COLUMNS, imputed_features_sql(scoring_features_sql(_TRAIN, _TEST)))})
    JOIN (SELECT transaction_id, split, tx_fraud FROM sides) USING (transaction_id)"""
FULL_MODEL_TABLES = project(
    ["transaction_id", "split", *names.overview_columns(names.ALL_INPUTS), "tx_fraud"],
    _MODEL_TABLES,
)
SELECTED_MODEL_TABLES = project(
    ["transaction_id", "split", *names.SELECTED_INPUTS, "tx_fraud"], _MODEL_TABLES
)

ORDER_TRANSACTIONS = """
    SELECT transaction_id, customer_id, tx_datetime,
        row_number() OVER (ORDER BY tx_datetime, transaction_id) AS time_position,
        row_number() OVER (ORDER BY customer_id, tx_datetime, transaction_id) AS customer_position
    FROM card_transactions"""

CLASS_WEIGHTS = """
    SELECT transaction_id, tx_fraud,
        count(*) OVER () / (count(DISTINCT tx_fraud) OVER () * count(*) OVER (PARTITION BY tx_fraud))
            AS balanced_weight,
        (1 + 3 * tx_fraud)::DOUBLE AS fixed_weight
    FROM card_transactions WHERE tx_fraud IN (0, 1)"""

"""Historical features in DuckDB SQL, implemented naively with self-joins for windows and no skew handling.

The ``*_query`` functions take their input as a SQL query, so other modules can compute features for other tables.
"""

from collections.abc import Iterable

from tillwatch.features import names
from tillwatch.sources import schemas

TRANSACTION_COLUMNS = ", ".join(schemas.TRANSACTIONS)
HISTORY = "SELECT * FROM card_transactions"

CALENDAR_COLUMNS = """
    tx_datetime::DATE AS tx_date, hour(tx_datetime) AS tx_hour, isodow(tx_datetime) - 1 AS weekday_of_day,
    month(tx_datetime) AS month, year(tx_datetime) AS year, isodow(tx_datetime) > 5 AS is_weekend,
    strftime(tx_datetime, '%Y%m') AS month_reference, day(tx_datetime) AS tx_day, month(tx_datetime) AS tx_month,
    ['madrugada', 'manhã', 'tarde', 'noite'][hour(tx_datetime) // 6 + 1] AS tx_period_day,
    hour(tx_datetime) < 6 OR hour(tx_datetime) > 22 AS unusual_hour"""

BASELINE_COMPARISONS = """
    tx_amount / nullif(median_amount, 0) AS tx_amount_median_ratio,
    tx_amount / nullif(mean_amount, 0) AS tx_amount_to_mean_ration,
    coalesce(abs(tx_amount - mean_amount) > 2 * std_amount + 1e-9, false) AS outlier_tx,
    coalesce(tx_amount > 3 * mean_amount + 1e-9, false) AS high_value_tx"""


def project(columns: Iterable[str], source_sql: str) -> str:
    return f"SELECT {', '.join(columns)} FROM ({source_sql})"


def std_expr(value: str, std_if_constant: float, over: str = "") -> str:
    is_constant = (
        f"count({value}) {over} > 1 AND min({value}) {over} = max({value}) {over}"
    )
    return f"CASE WHEN {is_constant} THEN {std_if_constant}::DOUBLE ELSE stddev_samp({value}) {over} END"


def z_score_expr(amount: str, value: str) -> str:
    stddev = std_expr(value, 0)
    return f"CASE WHEN {stddev} = 0 THEN 0 * {amount} ELSE ({amount} - avg({value})) / {stddev} END"


def distance_expr(from_x: str, from_y: str, to_x: str, to_y: str) -> str:
    haversine = f"""sin(radians({to_y} - {from_y}) / 2) ** 2
        + cos(radians({from_y})) * cos(radians({to_y})) * sin(radians({to_x} - {from_x}) / 2) ** 2"""
    return f"CASE WHEN {haversine} IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1, greatest(0, {haversine})))) END"


def join_locations_query(source_sql: str) -> str:
    return f"""
        SELECT t.*, x_customer_id, y_customer_id, x_terminal_id, y_terminal_id
        FROM ({source_sql}) t
        LEFT JOIN customer_profiles USING (customer_id)
        LEFT JOIN (SELECT DISTINCT * FROM terminal_profiles) USING (terminal_id)"""


def rolling_features_query(
    target_sql: str, history_sql: str, std_if_constant: float, join_filter: str = "true"
) -> str:
    """Build a query for the 52 rolling features of ``target_sql`` over ``history_sql``, both numbered by ``place``."""
    columns = []
    amounts = {
        hours: f"CASE WHEN e.tx_datetime > t.tx_datetime - INTERVAL {hours} HOUR THEN e.tx_amount END"
        for hours in names.WINDOW_HOURS
    }
    for hours, amount in amounts.items():
        suffix = f"per_customer_last_{hours}h"
        columns.append(f"""
            count({amount}) AS count_amount_{suffix}, sum({amount}) AS total_amount_{suffix},
            avg({amount}) AS mean_amount_{suffix}, {std_expr(amount, std_if_constant)} AS std_amount_{suffix},
            median({amount}) AS median_amount_{suffix}, max({amount}) AS max_amount_{suffix},
            {z_score_expr("t.tx_amount", amount)} AS amount_zscore_{suffix}""")
        if hours > 1:
            ratio_suffix = f"per_customer_last_1h_to_{hours}h"
            columns.append(
                f"""
                avg({amounts[1]}) / nullif(avg({amount}), 0) AS ratio_mean_amount_{ratio_suffix},
                count({amounts[1]}) / nullif(count({amount}), 0) AS ratio_total_transactions_{ratio_suffix}"""
            )
    return f"""
        SELECT t.transaction_id, {", ".join(columns)}
        FROM ({target_sql}) t JOIN ({history_sql}) e
          ON e.customer_id = t.customer_id AND e.place <= t.place
         AND e.tx_datetime > t.tx_datetime - INTERVAL 24 HOUR AND {join_filter}
        GROUP BY t.transaction_id, t.tx_amount"""


def row_number_query(
    source_sql: str, order_by: str = "tx_datetime, transaction_id"
) -> str:
    return f"SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM ({source_sql})"


def lag_features_query(source_sql: str) -> str:
    """Build a query that adds per-customer lag features to rows numbered by ``place``."""
    return f"""
        SELECT *,
            (epoch_us(tx_datetime) - lag(epoch_us(tx_datetime)) OVER line) / 1e6 AS time_since_last_tx,
            coalesce(epoch_us(tx_datetime) - lag(epoch_us(tx_datetime)) OVER line < 60000000, false) AS frequent_tx,
            coalesce(terminal_id = lag(terminal_id) OVER line, false) AS consecutive_transactions_same_terminal,
            coalesce(tx_amount / nullif(lag(tx_amount IGNORE NULLS) OVER line, 0) - 1, 0) AS tx_amount_variation
        FROM ({source_sql}) WINDOW line AS (PARTITION BY customer_id ORDER BY place)"""


def behaviour_features_query(source_sql: str) -> str:
    """Build a query that adds all training features except the distance and rolling window features."""
    return f"""
        SELECT *, {BASELINE_COMPARISONS}, {CALENDAR_COLUMNS}
        FROM (
            SELECT *,
                avg(tx_amount) OVER own AS mean_amount, {std_expr("tx_amount", 0, "OVER own")} AS std_amount,
                median(tx_amount) OVER own AS median_amount,
                count(tx_amount) OVER own_hour AS nb_tx_hour, avg(tx_amount) OVER own_hour AS tx_amount_hour_mean,
                avg(time_since_last_tx) OVER own AS mean_time_between_txs,
                {std_expr("time_since_last_tx", 0, "OVER own")} AS std_time_between_txs,
                count(*) OVER own = 1 AS is_single_tx_customer,
                count(*) OVER (PARTITION BY customer_id, tx_amount) > 1 AS repeated_tx
            FROM ({lag_features_query(row_number_query(source_sql))})
            WINDOW own AS (PARTITION BY customer_id), own_hour AS (PARTITION BY customer_id, hour(tx_datetime))
        )"""


def training_features_query(source_sql: str) -> str:
    joined = f"""
        WITH history_rows AS MATERIALIZED ({source_sql}), placed AS MATERIALIZED ({row_number_query("FROM history_rows")})
        SELECT *, {distance_expr(*names.COORDINATES)} AS distance_customer_terminal
        FROM ({join_locations_query(behaviour_features_query("FROM history_rows"))})
        JOIN ({rolling_features_query("FROM placed", "FROM placed", 1e-6)}) USING (transaction_id)"""
    return project(names.HISTORY_COLUMNS, joined)


def _project_with_transaction_id(columns: Iterable[str], source_sql: str) -> str:
    return project(["transaction_id", *columns], source_sql)


_ROLLING_FEATURES = rolling_features_query(
    row_number_query(HISTORY), row_number_query(HISTORY), 1e-6
)
HISTORY_BEHAVIOUR = behaviour_features_query(HISTORY)
FEATURE_HISTORY = training_features_query(HISTORY)

TRAINING_FEATURES = project(
    names.overview_columns(names.HISTORY_COLUMNS), FEATURE_HISTORY
)
CALENDAR_FEATURES = _project_with_transaction_id(
    ["tx_date", *names.CALENDAR], f"SELECT *, {CALENDAR_COLUMNS} FROM ({HISTORY})"
)
CUSTOMER_TERMINAL_DISTANCE = _project_with_transaction_id(
    [f"{distance_expr(*names.COORDINATES)} AS distance_customer_terminal"],
    join_locations_query(HISTORY),
)
ROLLING_ACTIVITY = _project_with_transaction_id(
    names.window_columns("count", "total", "mean"), _ROLLING_FEATURES
)
ROLLING_MEDIAN_MAX = _project_with_transaction_id(
    names.window_columns("median", "max"), _ROLLING_FEATURES
)
ROLLING_ZSCORES = _project_with_transaction_id(
    names.window_columns("std", "zscore"), _ROLLING_FEATURES
)
ROLLING_RATIOS = _project_with_transaction_id(names.WINDOW_RATIOS, _ROLLING_FEATURES)
CUSTOMER_VALUE_FEATURES = _project_with_transaction_id(
    names.SPENDING_FEATURES, HISTORY_BEHAVIOUR
)
HOURLY_PATTERNS = _project_with_transaction_id(
    ["tx_hour", *names.HOURLY_FEATURES], HISTORY_BEHAVIOUR
)
GAP_FEATURES = _project_with_transaction_id(
    ["time_since_last_tx", *names.TIME_GAP_FEATURES], HISTORY_BEHAVIOUR
)
AMOUNT_VARIATION = _project_with_transaction_id(
    ["tx_amount_variation"], HISTORY_BEHAVIOUR
)
BEHAVIOUR_FLAGS = _project_with_transaction_id(names.FLAGS, HISTORY_BEHAVIOUR)


def _amount_within_days_expr(days: int) -> str:
    return f"CASE WHEN e.tx_datetime > t.tx_datetime - INTERVAL {days} DAY THEN e.tx_amount END"


_LONG_WINDOW_AGGREGATES = ", ".join(
    f"count({_amount_within_days_expr(days)}) AS nb_tx_last_{days}, avg({_amount_within_days_expr(days)}) AS avg_amount_last_{days}, "
    f"{std_expr(_amount_within_days_expr(days), 1e-6)} AS std_amount_last_{days}"
    for days in (1, 7, 30)
)
LONG_WINDOW_FEATURES = f"""
    WITH placed AS MATERIALIZED ({row_number_query(HISTORY)})
    SELECT t.transaction_id, {_LONG_WINDOW_AGGREGATES},
        {z_score_expr("t.tx_amount", _amount_within_days_expr(7))} AS amount_zscore_7d,
        {z_score_expr("t.tx_amount", _amount_within_days_expr(30))} AS amount_zscore_30d
    FROM placed t JOIN placed e
      ON e.customer_id = t.customer_id AND e.place <= t.place AND e.tx_datetime > t.tx_datetime - INTERVAL 30 DAY
    GROUP BY t.transaction_id, t.tx_amount"""

DISTANCE_FROM_USUAL_PLACE = f"""
    SELECT customer_id, n_located, mean_x, mean_y,
        {distance_expr("mean_x", "mean_y", "x_customer_id", "y_customer_id")} AS distance_from_customer
    FROM (
        SELECT customer_id, x_customer_id, y_customer_id, count(x_terminal_id + y_terminal_id) AS n_located,
            avg(x_terminal_id) FILTER (y_terminal_id IS NOT NULL) AS mean_x,
            avg(y_terminal_id) FILTER (x_terminal_id IS NOT NULL) AS mean_y
        FROM ({join_locations_query(HISTORY)}) GROUP BY ALL
    )"""

DAILY_BASELINE_BACKFILL = project(
    ["transaction_id", "tx_date", "n_history", *names.BASELINE_FEATURES],
    f"""
    WITH paced AS MATERIALIZED (SELECT *, {CALENDAR_COLUMNS} FROM ({lag_features_query(row_number_query(HISTORY))})),
    days AS (
        SELECT d.customer_id, d.tx_date, count(*) AS n_rows, avg(tx_amount) AS mean_amount,
            {std_expr("tx_amount", 1e-6)} AS std_amount, median(tx_amount) AS median_amount,
            avg(time_since_last_tx) AS mean_time_between_txs,
            {std_expr("time_since_last_tx", 1e-6)} AS std_time_between_txs
        FROM (SELECT DISTINCT customer_id, tx_date FROM paced) d
        JOIN paced e ON e.customer_id = d.customer_id AND e.tx_date < d.tx_date
        GROUP BY d.customer_id, d.tx_date
    ),
    hours AS (
        SELECT d.customer_id, d.tx_date, d.tx_hour, count(tx_amount) AS nb_tx_hour,
            avg(tx_amount) AS tx_amount_hour_mean
        FROM (SELECT DISTINCT customer_id, tx_date, tx_hour FROM paced) d
        JOIN paced e ON e.customer_id = d.customer_id AND e.tx_hour = d.tx_hour AND e.tx_date < d.tx_date
        GROUP BY d.customer_id, d.tx_date, d.tx_hour
    )
    SELECT *, coalesce(n_rows, 0) AS n_history, {BASELINE_COMPARISONS}
    FROM paced LEFT JOIN days USING (customer_id, tx_date) LEFT JOIN hours USING (customer_id, tx_date, tx_hour)""",
)

FEATURE_BOOK = f"""
    SELECT column_name AS nome, list_position({list(names.HISTORY_COLUMNS)}, column_name) AS position,
        coalesce(descricao, 'N/A') AS descricao,
        coalesce(tipo, MAP {{'INTEGER': 'int', 'VARCHAR': 'string', 'TIMESTAMP': 'timestamp_ntz'}}[column_type],
                 lower(column_type)) AS tipo,
        coalesce(fonte, 'desconhecida') AS fonte, coalesce(grupo, 'não categorizado') AS grupo,
        coalesce(status, 'inativa') AS status, coalesce(in_model, false) AS in_model
    FROM (DESCRIBE {FEATURE_HISTORY}) LEFT JOIN feature_catalog ON nome = column_name"""

FEATURES_BY_GROUP = """
    SELECT grupo, list(nome ORDER BY nome) AS features, count(*) AS n_features
    FROM feature_catalog WHERE in_model GROUP BY grupo"""

"""DuckDB reference queries for the exploration reports."""

from tillwatch.features import names
from tillwatch.plans.features_sql import FEATURE_HISTORY, HISTORY, join_locations_query
from tillwatch.plans.preparation_sql import SPLIT_CUTOFF
from tillwatch.plans.scoring_sql import unpivot_sql
from tillwatch.sources import schemas

_PROFILED_TABLES = {
    "card_transactions": schemas.LABELLED_TRANSACTIONS,
    "customer_profiles": schemas.CUSTOMER_PROFILES,
    "terminal_profiles": schemas.TERMINAL_PROFILES,
}
TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count(*) AS n_rows, count(*) FILTER ({name} IS NULL OR {name}::VARCHAR = 'nan') AS n_missing FROM {table}"""
    for table, schema in _PROFILED_TABLES.items()
    for position, (name, data_type) in enumerate(schema.items(), start=1)
)

FIRST_ROWS = """
    SELECT row_number() OVER (ORDER BY tx_datetime, transaction_id)::INT AS position, *
    FROM card_transactions ORDER BY position LIMIT 5"""

DAILY_FRAUD_RATE = f"""
    SELECT *, tx_date = {SPLIT_CUTOFF}::DATE AS is_cut_date
    FROM (
        SELECT tx_datetime::DATE AS tx_date, count(*) AS n_tx, count(tx_fraud) AS n_labelled,
            count(*) FILTER (tx_fraud = 1) AS n_fraud, avg(tx_fraud) AS fraud_rate
        FROM card_transactions GROUP BY ALL
    )"""

MEAN_BY_CLASS = """
    SELECT tx_fraud, count(*) AS n_tx, count(tx_amount) AS n_amounts, avg(tx_amount) AS mean_amount
    FROM card_transactions WHERE tx_fraud IN (0, 1) GROUP BY tx_fraud"""

BOX_STATS_BY_CLASS = f"""
    WITH boxed AS (
        SELECT nome AS measure, tx_fraud, value, quantile_cont(value, 0.25) OVER box AS q1,
            median(value) OVER box AS median, quantile_cont(value, 0.75) OVER box AS q3
        FROM ({unpivot_sql(HISTORY, ["tx_amount", "tx_time_seconds"])}) JOIN card_transactions USING (transaction_id)
        WHERE tx_fraud IN (0, 1) AND value IS NOT NULL WINDOW box AS (PARTITION BY nome, tx_fraud)
    )
    SELECT measure, tx_fraud, count(*) AS n, least(min(value) FILTER (inside), q1) AS whisker_low, q1, median, q3,
        greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outside
    FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside FROM boxed)
    GROUP BY measure, tx_fraud, q1, median, q3"""


def _correlations_query(unpivot_query: str, pair_condition: str) -> str:
    return f"""
        WITH shifted AS MATERIALIZED (
            SELECT * REPLACE (value - min(value) OVER (PARTITION BY nome) AS value) FROM ({unpivot_query})
        )
        SELECT column_a, column_b, count(x) AS n_pairs,
            CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
        FROM (
            SELECT a.nome AS column_a, b.nome AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
            FROM shifted a JOIN shifted b ON a.transaction_id = b.transaction_id AND {pair_condition}
        ) GROUP BY ALL"""


CORRELATION_MATRIX = _correlations_query(
    unpivot_sql(
        join_locations_query(HISTORY),
        [*schemas.LABELLED_TRANSACTIONS, *names.COORDINATES],
    ),
    "true",
)
FEATURE_CORRELATIONS = _correlations_query(
    f"""FROM ({unpivot_sql(FEATURE_HISTORY, names.HISTORY_COLUMNS)})
        WHERE nome = 'tx_fraud' OR nome IN (SELECT nome FROM feature_catalog WHERE in_model)""",
    "a.nome < b.nome",
)

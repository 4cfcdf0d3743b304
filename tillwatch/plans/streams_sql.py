"""DuckDB SQL equivalents of the streaming jobs, each computing the final result as one batch query over all input."""

from tillwatch.features import names
from tillwatch.plans.features_sql import (
    HISTORY,
    TRANSACTION_COLUMNS,
    row_number_query,
    project,
    rolling_features_query,
    std_expr,
)
from tillwatch.plans.ingestion_sql import VALIDATE_MESSAGES
from tillwatch.plans.scoring_sql import (
    BATCH,
    BATCH_COLUMNS,
    FIT_FILL_VALUES,
    enriched_transactions_sql,
    imputed_features_sql,
)

_MESSAGES = f"FROM ({VALIDATE_MESSAGES}) JOIN gateway_messages USING (message_id)"

STREAM_INTAKE = f"""
    SELECT message_id, CASE status WHEN 'accepted' THEN 'raw' ELSE 'quarantine' END AS store,
        nullif(status, 'accepted') AS reason, CASE WHEN status != 'accepted' THEN payload END AS payload,
        {TRANSACTION_COLUMNS}
    {_MESSAGES} WHERE status != 'duplicate'"""

STREAM_INTAKE_ALERTS = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_messages,
        count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'bad_id') AS n_bad_id,
        count(*) FILTER (status = 'bad_time') AS n_bad_time, count(*) FILTER (status = 'bad_amount') AS n_bad_amount,
        bool_or(status NOT IN ('accepted', 'duplicate')) AS alert
    {_MESSAGES} GROUP BY ALL"""

_ARRIVALS = f"""
    SELECT {TRANSACTION_COLUMNS}, 0 AS arrival FROM card_transactions
    UNION ALL
    SELECT {TRANSACTION_COLUMNS}, row_number() OVER (ORDER BY received_at, message_id)
    {_MESSAGES} WHERE status = 'accepted'"""

_FEATURES = project(
    BATCH_COLUMNS,
    f"""
    WITH stack AS MATERIALIZED ({row_number_query(_ARRIVALS, "tx_datetime, arrival, transaction_id")}),
    messages AS (FROM stack WHERE arrival > 0),
    looked_back AS (
        SELECT t.place, count(*) = 1 AS is_single_tx_customer,
            count(*) FILTER (e.tx_amount IS NOT DISTINCT FROM t.tx_amount) > 1 AS repeated_tx,
            min(epoch_us(t.tx_datetime) - epoch_us(e.tx_datetime)) FILTER (e.place < t.place) / 1e6
                AS time_since_last_tx,
            coalesce(time_since_last_tx < 60, false) AS frequent_tx,
            coalesce(arg_max(coalesce(e.terminal_id = t.terminal_id, false), e.place) FILTER (e.place < t.place), false)
                AS consecutive_transactions_same_terminal,
            coalesce(t.tx_amount / nullif(arg_max(e.tx_amount, e.place) FILTER (e.place < t.place), 0) - 1, 0)
                AS tx_amount_variation
        FROM messages t JOIN stack e ON e.customer_id = t.customer_id AND e.arrival <= t.arrival
        GROUP BY t.place, t.tx_amount
    )
    SELECT * FROM ({enriched_transactions_sql(HISTORY, "FROM messages")})
    JOIN looked_back USING (place)
    JOIN ({rolling_features_query("FROM messages", "FROM stack", 0, "e.arrival <= t.arrival")}) USING (transaction_id)""",
)
STREAM_FEATURES = project(names.overview_columns(BATCH_COLUMNS), _FEATURES)

_NULL_COUNTS = ", ".join(f"count(*) - count({name})" for name in BATCH_COLUMNS)
_ABSOLUTE_TOTALS = ", ".join(
    f"CASE WHEN typeof(max({name})) = 'DOUBLE' THEN coalesce(sum(abs(TRY_CAST({name} AS DOUBLE))), 0) END"
    for name in BATCH_COLUMNS
)
STREAM_HISTORY_SINKS = f"""
    WITH profile AS MATERIALIZED (
        SELECT unnest({BATCH_COLUMNS}) AS column_name, count(*) AS n_rows,
            count(DISTINCT transaction_id) AS n_transactions,
            unnest([{_NULL_COUNTS}]) AS n_null, unnest([{_ABSOLUTE_TOTALS}]) AS abs_total
        FROM ({imputed_features_sql(_FEATURES, FIT_FILL_VALUES)})
    )
    SELECT 'full' AS history, * FROM profile
    UNION ALL
    SELECT 'model', * FROM profile
    WHERE column_name = 'transaction_id' OR column_name IN (SELECT nome FROM feature_catalog WHERE in_model)"""

_ACTIVITY_COLUMNS = [
    names.window_column(statistic, hours)
    for hours in (1, 24)
    for statistic in ("count", "total", "max")
]
STREAM_TRAILING_ACTIVITY = project(
    ["transaction_id", "customer_id", *_ACTIVITY_COLUMNS],
    f"FROM ({BATCH}) JOIN ({rolling_features_query(row_number_query(BATCH), row_number_query(BATCH), 0)}) USING (transaction_id)",
)

STREAM_CUSTOMER_BASELINES = f"""
    SELECT customer_id, count(*) AS n_tx, count(tx_amount) AS n_amounts, avg(tx_amount) AS mean_amount,
        {std_expr("tx_amount", 1e-6)} AS std_amount, max(tx_datetime) AS last_tx_datetime
    FROM (
        SELECT {TRANSACTION_COLUMNS} FROM card_transactions
        UNION ALL SELECT * FROM ({BATCH}) ANTI JOIN card_transactions USING (transaction_id)
    ) GROUP BY customer_id"""

STREAM_LABEL_FEEDBACK = """
    WITH counted AS (
        SELECT run_id, known_date, tx_amount, tx_fraud = 1 AS fraud, score >= score_threshold AS flagged
        FROM (SELECT DISTINCT * FROM model_scores) JOIN model_runs USING (run_id)
        JOIN card_transactions USING (transaction_id)
        JOIN (SELECT transaction_id, min(labelled_at)::DATE AS known_date FROM label_times GROUP BY ALL)
            USING (transaction_id)
        WHERE split = 'test' AND score IS NOT NULL AND tx_fraud IN (0, 1)
    )
    SELECT d.run_id, d.known_date, count(*) FILTER (c.known_date = d.known_date) AS n_new,
        count(*) FILTER (fraud AND flagged) AS tp, count(*) FILTER (flagged AND NOT fraud) AS fp,
        count(*) FILTER (fraud AND NOT flagged) AS fn, count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        coalesce(sum(tx_amount) FILTER (fraud != flagged), 0) AS loss
    FROM (SELECT DISTINCT run_id, known_date FROM counted) d
    JOIN counted c ON c.run_id = d.run_id AND c.known_date <= d.known_date
    GROUP BY d.run_id, d.known_date"""

COMPACT_STREAM_HISTORY = f"""
    SELECT *,
        CASE WHEN compacted THEN ceil(count(*) OVER (PARTITION BY tx_date, compacted) / 2e6)::BIGINT END AS n_files
    FROM (
        SELECT message_id, received_at, {TRANSACTION_COLUMNS}, tx_datetime::DATE AS tx_date,
            received_at < (SELECT date_trunc('hour', max(received_at)) - INTERVAL 48 HOUR FROM gateway_messages)
                AS compacted
        {_MESSAGES} WHERE status = 'accepted'
    )"""

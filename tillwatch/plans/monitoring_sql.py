"""The monitoring reports in DuckDB SQL."""

from tillwatch.features.names import ALL_FEATURES, SELECTED_INPUTS
from tillwatch.plans.evaluation_sql import FOLD_SCORES, TEST_SCORES
from tillwatch.plans.features_sql import HISTORY, training_features_query
from tillwatch.plans.history_sql import MERGE_BATCH_INTO_HISTORY
from tillwatch.plans.preparation_sql import SELECTED_MODEL_TABLES
from tillwatch.plans.scoring_sql import BATCH, unpivot_sql, scoring_features_sql

TERMINAL_FRAUD_HISTORY = """
    SELECT t.transaction_id, t.terminal_id, count(e.tx_fraud) AS n_labelled,
        count(*) FILTER (e.tx_fraud = 1) AS n_fraud, avg(e.tx_fraud) AS fraud_rate
    FROM card_transactions t LEFT JOIN card_transactions e
      ON e.terminal_id = t.terminal_id
     AND e.tx_datetime::DATE BETWEEN t.tx_datetime::DATE - 20 AND t.tx_datetime::DATE - 7
    GROUP BY t.transaction_id, t.terminal_id"""

FEATURE_DRIFT = f"""
    WITH model_rows AS MATERIALIZED ({SELECTED_MODEL_TABLES}),
    cells AS MATERIALIZED (
        SELECT nome AS feature, split, value
        FROM ({unpivot_sql("FROM model_rows", SELECTED_INPUTS)}) JOIN model_rows USING (transaction_id)
    ),
    deciles AS (
        SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
        FROM cells WHERE split = 'train' GROUP BY feature
    ),
    counts AS (
        SELECT feature, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
        FROM cells LEFT JOIN deciles USING (feature)
        GROUP BY feature, value IS NULL, len([edge FOR edge IN edges IF value > edge + 1e-9]),
            len([edge FOR edge IN edges IF abs(value - edge) < 1e-9]) > 1
    ),
    shares AS (
        SELECT feature,
            CASE WHEN sum(n_train) OVER whole > 0 THEN greatest(n_train / sum(n_train) OVER whole, 1e-4) END
                AS in_train,
            greatest(n_test / sum(n_test) OVER whole, 1e-4) AS in_test
        FROM counts WINDOW whole AS (PARTITION BY feature)
    )
    SELECT feature, sum((in_test - in_train) * ln(in_test / in_train)) AS psi, psi > 0.25 AS drifted
    FROM shares GROUP BY feature"""

MIN_COST_THRESHOLD = f"""
    WITH priced AS (SELECT *, coalesce(round_even(tx_amount * 100, 0), 0)::BIGINT AS cents {FOLD_SCORES}),
    candidates AS (SELECT DISTINCT run_id, unnest([score, NULL]) AS threshold FROM priced)
    SELECT run_id, threshold, sum(cents * tx_fraud) / 100 AS baseline,
        coalesce(sum(cents) FILTER (coalesce(score >= threshold, false) != (tx_fraud = 1)), 0) / 100 AS loss,
        round((1 - loss / nullif(baseline, 0)) * 100, 2) AS reduction_pct
    FROM candidates JOIN priced USING (run_id) GROUP BY run_id, threshold
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss, threshold DESC NULLS FIRST) = 1"""

COMPROMISED_TERMINALS = """
    WITH frauds AS (
        SELECT *, tx_datetime - INTERVAL 72 HOUR > lag(tx_datetime) OVER (PARTITION BY terminal_id ORDER BY tx_datetime)
            AS after_pause
        FROM card_transactions WHERE tx_fraud = 1
    ),
    spells AS (
        SELECT terminal_id, min(tx_datetime) AS first_fraud_at, max(tx_datetime) AS last_fraud_at,
            list(DISTINCT customer_id) AS victims
        FROM (
            SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) AS spell
            FROM frauds
        ) GROUP BY terminal_id, spell HAVING count(DISTINCT customer_id) >= 2
    ),
    covered AS (
        SELECT *, list_contains(victims, customer_id) AS is_victim, EXISTS (
            FROM frauds f WHERE f.customer_id = t.customer_id
                AND f.tx_datetime > last_fraud_at AND f.tx_datetime <= last_fraud_at + INTERVAL 720 HOUR
        ) AS hit_later
        FROM spells JOIN card_transactions t USING (terminal_id)
        WHERE tx_datetime BETWEEN first_fraud_at AND last_fraud_at
    )
    SELECT terminal_id, first_fraud_at, last_fraud_at, count(DISTINCT customer_id) FILTER (is_victim) AS n_victims,
        count(*) AS n_tx, count(*) FILTER (tx_fraud = 1) AS n_fraud, avg(tx_fraud) AS fraud_rate,
        coalesce(sum(tx_amount) FILTER (tx_fraud = 1), 0) AS fraud_amount,
        count(DISTINCT customer_id) FILTER (NOT is_victim) AS n_exposed,
        count(DISTINCT customer_id) FILTER (NOT is_victim AND hit_later) AS n_hit_later
    FROM covered GROUP BY ALL"""

_MERGED_HISTORY = f"SELECT * EXCLUDE (origin) FROM ({MERGE_BATCH_INTO_HISTORY})"
TRAINING_SERVING_SKEW = f"""
    WITH compared AS (
        SELECT nome, served.value AS s, trained.value AS t,
            CASE WHEN abs(s - t) > 1e-5 * (1 + abs(t)) THEN abs(s - t) END AS difference
        FROM ({unpivot_sql(scoring_features_sql(HISTORY, BATCH), ALL_FEATURES)}) served
        JOIN ({unpivot_sql(training_features_query(_MERGED_HISTORY), ALL_FEATURES)}) trained USING (transaction_id, nome)
    )
    SELECT nome AS feature, nome IN (SELECT nome FROM feature_catalog WHERE in_model) AS in_model,
        count(*) FILTER ((s IS NULL) = (t IS NULL) AND difference IS NULL) AS n_same, count(difference) AS n_different,
        count(t) FILTER (s IS NULL) AS n_null_scoring, count(s) FILTER (t IS NULL) AS n_null_training,
        avg(difference) AS mean_abs_diff, max(difference) AS max_abs_diff
    FROM compared GROUP BY nome"""

DAILY_REVIEW_YIELD = f"""
    WITH customers AS (
        SELECT run_id, tx_datetime::DATE AS tx_date, customer_id, max(score) AS top_score, max(tx_fraud) = 1 AS victim,
            coalesce(sum(tx_amount) FILTER (tx_fraud = 1), 0) AS stolen
        {TEST_SCORES} GROUP BY ALL
    )
    SELECT run_id, tx_date, count(*) AS n_customers, count(*) FILTER (victim) AS n_victims, sum(stolen) AS fraud_amount,
        count(*) FILTER (place <= 20) AS n_reviewed, count(*) FILTER (place <= 20 AND victim) AS n_found,
        sum(stolen) FILTER (place <= 20) AS found_amount,
        n_found / n_reviewed AS "precision", n_found / nullif(n_victims, 0) AS recall
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, tx_date ORDER BY top_score DESC, customer_id) AS place
        FROM customers
    ) GROUP BY run_id, tx_date"""

SCORE_CALIBRATION = f"""
    SELECT run_id, least(floor(score * 10), 9)::INT AS band, count(*) AS n_rows,
        count(*) FILTER (tx_fraud = 1) AS n_fraud, avg(score) AS mean_score, avg(tx_fraud) AS fraud_rate,
        avg(pow(score - tx_fraud, 2)) AS brier_score
    {TEST_SCORES} GROUP BY run_id, band"""

FRAUD_CASES = """
    WITH RECURSIVE frauds AS (FROM card_transactions WHERE tx_fraud = 1),
    links AS MATERIALIZED (
        SELECT a.transaction_id AS one, b.transaction_id AS other FROM frauds a, frauds b
        WHERE (a.customer_id = b.customer_id OR a.terminal_id = b.terminal_id)
          AND abs(epoch_us(a.tx_datetime) - epoch_us(b.tx_datetime)) <= 72 * 3600e6
    ),
    reached AS (FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other),
    named AS (SELECT one AS transaction_id, min(other) AS case_id FROM reached GROUP BY ALL)
    SELECT transaction_id, case_id, count(*) OVER whole AS n_fraud,
        count(DISTINCT customer_id) OVER whole AS n_customers, count(DISTINCT terminal_id) OVER whole AS n_terminals,
        min(tx_datetime) OVER whole AS first_fraud_at, max(tx_datetime) OVER whole AS last_fraud_at,
        sum(coalesce(tx_amount, 0)) OVER whole AS fraud_amount
    FROM frauds JOIN named USING (transaction_id) WINDOW whole AS (PARTITION BY case_id)"""

_ATTRIBUTION_ROUND_TEMPLATE = """
    blame_{after} AS MATERIALIZED (
        SELECT terminal_id, week_start, n_customers, count(*) AS n_victims, sum(share) AS blame,
            (sum(share) + 0.2) / (n_customers + 15.2) AS risk
        FROM (
            SELECT terminal_id, week_start, n_customers, risk / sum(risk) OVER (PARTITION BY customer_id) AS share
            FROM suspicions JOIN blame_{before} USING (terminal_id, week_start)
        ) GROUP BY terminal_id, week_start, n_customers
    )"""

POINTS_OF_COMPROMISE = f"""
    WITH visits AS (
        SELECT *, date_trunc('week', tx_datetime)::DATE AS week_start,
            min(tx_datetime) FILTER (tx_fraud = 1) OVER (PARTITION BY customer_id) AS defrauded
        FROM card_transactions QUALIFY terminal_id IS NOT NULL
    ),
    suspicions AS MATERIALIZED (
        SELECT DISTINCT customer_id, terminal_id, week_start FROM visits
        WHERE tx_datetime < defrauded AND defrauded <= tx_datetime + INTERVAL 720 HOUR
    ),
    blame_0 AS (
        SELECT terminal_id, week_start, count(DISTINCT customer_id) AS n_customers, 1::DOUBLE AS risk
        FROM visits GROUP BY ALL
    ), {",".join(_ATTRIBUTION_ROUND_TEMPLATE.format(before=i, after=i + 1) for i in range(20))}
    FROM blame_20"""

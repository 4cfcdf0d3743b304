"""DuckDB reference queries for the model quality and cost reports."""

from tillwatch.features.names import FLAGS
from tillwatch.plans.features_sql import HISTORY_BEHAVIOUR
from tillwatch.plans.preparation_sql import SPLIT_HISTORY
from tillwatch.plans.scoring_sql import unpivot_sql

_SCORES = "(SELECT DISTINCT * FROM model_scores)"
_LABELLED_SCORES = f"FROM {_SCORES} JOIN card_transactions USING (transaction_id) WHERE score IS NOT NULL AND tx_fraud IN (0, 1)"
TEST_SCORES = f"{_LABELLED_SCORES} AND split = 'test'"
FOLD_SCORES = f"{_LABELLED_SCORES} AND split = 'validation' AND fold IS NOT NULL"


def evaluation_query(scores_query: str, group_by: str, threshold: float | str) -> str:
    """Build a query for counts, rates and costs per group. AUC is computed from the sum of the fraud rows' mid-ranks."""
    outcome_conditions = {
        "tp": "fraud AND flagged",
        "fp": "flagged AND NOT fraud",
        "fn": "fraud AND NOT flagged",
    }
    outcome_conditions["tn"] = "NOT fraud AND NOT flagged"
    aggregates = ", ".join(
        f"count(*) FILTER ({condition}) AS {name}, coalesce(sum(tx_amount) FILTER ({condition}), 0) AS {name}_amount"
        for name, condition in outcome_conditions.items()
    )
    return f"""
        SELECT *, tp + fn AS n_fraud, fp + tn AS n_legit,
            (rank_sum - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS auc,
            coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
            coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
            tp_amount + fn_amount AS baseline, fn_amount + fp_amount AS loss,
            round((1 - loss / nullif(baseline, 0)) * 100, 2) AS reduction_pct
        FROM (
            SELECT {group_by}, count(*) AS n_rows, {aggregates}, sum(mid_rank) FILTER (fraud) AS rank_sum
            FROM (
                SELECT *, tx_fraud = 1 AS fraud, score >= ({threshold})::DOUBLE AS flagged,
                    rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
                FROM ({scores_query})
            ) GROUP BY {group_by}
        )"""


WRITE_PREDICTIONS = f"""
    SELECT run_id, transaction_id, score, (score >= score_threshold)::INT AS fraude_predita,
        versao_modelo, data_execucao
    FROM {_SCORES} JOIN model_runs USING (run_id)"""

RUN_AUDIT = f"""
    SELECT r.*,
        (SELECT count(score) FROM {_SCORES} s WHERE s.run_id = r.run_id) AS n_scored,
        (SELECT count(*) FROM {_SCORES} s WHERE s.run_id = r.run_id AND score >= score_threshold) AS n_flagged,
        list_sort(ARRAY(
            SELECT name FROM unnest(features_utilizadas) AS used(name) WHERE name IS NOT NULL
            EXCEPT SELECT nome FROM feature_catalog WHERE in_model
        )) AS dropped_features,
        list_sort(ARRAY(
            SELECT nome FROM feature_catalog WHERE in_model EXCEPT SELECT unnest(features_utilizadas)
        )) AS added_features
    FROM model_runs r"""

LABEL_OUTCOMES = f"""
    SELECT run_id, transaction_id, tx_fraud, (score >= 0.4)::INT AS predicted,
        coalesce(['TN', 'FP', 'FN', 'TP'][2 * tx_fraud + predicted + 1], 'Erro') AS outcome
    FROM {_SCORES} LEFT JOIN card_transactions USING (transaction_id) WHERE split = 'test'"""

MISSED_AND_FALSE_ALARMS = f"""
    SELECT run_id, transaction_id, split, CASE tx_fraud WHEN 1 THEN 'FN' ELSE 'FP' END AS outcome, score,
        tx_datetime, customer_id, terminal_id, tx_amount
    {_LABELLED_SCORES} AND (score >= 0.3) != (tx_fraud = 1)"""

_METRICS_BY_SPLIT = evaluation_query(_LABELLED_SCORES, "run_id, split", 0.5)
CONFUSION_MATRIX = f"""
    SELECT *, 100 * n / nullif(sum(n) OVER (PARTITION BY run_id, split, actual), 0) AS pct_of_actual
    FROM (
        SELECT run_id, split, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
            unnest([tn, fp, fn, tp]) AS n
        FROM ({_METRICS_BY_SPLIT})
    )"""
ROC_AUC = f"SELECT run_id, split, n_fraud, n_legit, auc FROM ({_METRICS_BY_SPLIT})"
EVALUATE_TRAIN_TEST = f'SELECT run_id, split, tp, fp, fn, tn, auc, "precision", recall, f1 FROM ({_METRICS_BY_SPLIT})'

_QUALITY_METRICS = ("auc", "precision", "recall", "f1")
_SPLIT_METRIC_COLUMNS = ", ".join(
    f"""max("{metric}") FILTER (split = '{split}') AS {metric}_{split}"""
    for metric in _QUALITY_METRICS
    for split in ("train", "test")
)
COMPARE_MODELS = f"""
    SELECT run_id, model_name, versao_modelo, {_SPLIT_METRIC_COLUMNS}
    FROM ({evaluation_query(_LABELLED_SCORES, "run_id, split", 0.4)}) LEFT JOIN model_runs USING (run_id)
    WHERE split IN ('train', 'test') GROUP BY ALL"""

FOLD_METRIC_AGGREGATES = ", ".join(
    f'avg("{metric}") AS {metric}_mean, stddev_pop("{metric}") AS {metric}_std'
    for metric in (*_QUALITY_METRICS, "loss")
)
FOLD_SUMMARY = f"""
    SELECT run_id, count(*) AS n_folds, {FOLD_METRIC_AGGREGATES}
    FROM ({evaluation_query(FOLD_SCORES, "run_id, fold", 0.3)}) GROUP BY run_id"""

_SCORES_BY_THRESHOLD = (
    f"SELECT *, unnest(range(10, 91, 5))::INT AS threshold_pct {FOLD_SCORES}"
)
THRESHOLD_SWEEP = f"""
    WITH means AS MATERIALIZED (
        SELECT run_id, threshold_pct, avg("precision") AS precision_mean, avg(recall) AS recall_mean,
            avg(f1) AS f1_mean, avg(loss) AS loss_mean
        FROM ({evaluation_query(_SCORES_BY_THRESHOLD, "run_id, threshold_pct, fold", "threshold_pct / 100")}) GROUP BY ALL
    )
    SELECT *, threshold_pct = (
        SELECT min(threshold_pct) FROM means rival
        WHERE rival.run_id = m.run_id AND f1_mean >= (SELECT max(f1_mean) FROM means WHERE run_id = m.run_id) - 1e-12
    ) AS is_best
    FROM means m"""

BASELINE_LOSS = f"""
    SELECT split, count(*) AS n_tx, count(*) FILTER (tx_fraud = 1) AS n_fraud,
        coalesce(sum(tx_amount), 0) AS total_amount, coalesce(sum(tx_amount) FILTER (tx_fraud = 1), 0) AS baseline
    FROM ({SPLIT_HISTORY}) GROUP BY split"""

LOSS_REPORT = f"""
    SELECT run_id, tp_amount, fp_amount, fn_amount, tn_amount, baseline, loss, reduction_pct
    FROM ({evaluation_query(TEST_SCORES, "run_id", 0.4)})"""

_DATED_TEST_SCORES = f"SELECT *, tx_datetime::DATE AS tx_date FROM ({TEST_SCORES}) JOIN model_runs USING (run_id)"
DAILY_MODEL_LOSS = f"""
    SELECT run_id, tx_date, n_rows AS n_tx, fn AS n_missed, fp AS n_false_alarms, baseline, loss,
        sum(baseline - loss) OVER (PARTITION BY run_id ORDER BY tx_date) AS running_saving
    FROM ({evaluation_query(_DATED_TEST_SCORES, "run_id, tx_date", "score_threshold")})"""

SAVINGS_REPORT = f"""
    WITH judged AS ({TEST_SCORES}),
    chosen AS (
        FROM model_runs WHERE versao_modelo IN ('v1', 'v2', 'v3') AND run_id IN (SELECT run_id FROM judged)
        QUALIFY row_number() OVER (PARTITION BY model_name, versao_modelo ORDER BY data_execucao DESC, run_id DESC) = 1
    ),
    shared AS (
        SELECT transaction_id FROM judged JOIN chosen USING (run_id)
        GROUP BY transaction_id HAVING count(*) = (SELECT count(*) FROM chosen)
    ),
    losses AS (
        SELECT model_name, versao_modelo, count(transaction_id) AS n_rows,
            coalesce(sum(tx_amount * tx_fraud), 0) AS fraud_total,
            coalesce(sum(tx_amount) FILTER ((score >= score_threshold) != (tx_fraud = 1)), 0) AS loss
        FROM chosen LEFT JOIN (FROM judged JOIN shared USING (transaction_id)) USING (run_id) GROUP BY ALL
    )
    SELECT model_name, max(n_rows) AS n_tx, max(fraud_total) AS baseline,
        max(loss) FILTER (versao_modelo = 'v1') AS loss_v1, max(loss) FILTER (versao_modelo = 'v2') AS loss_v2,
        max(loss) FILTER (versao_modelo = 'v3') AS loss_v3, baseline - arg_max(loss, versao_modelo) AS saving,
        round(100 * saving / nullif(baseline, 0), 2) AS reduction_pct
    FROM losses GROUP BY model_name"""

_FLAGS_AS_SCORES = f"""
    SELECT nome AS flag, value AS score, tx_fraud, tx_amount
    FROM ({unpivot_sql(HISTORY_BEHAVIOUR, list(FLAGS))}) JOIN card_transactions USING (transaction_id)
    WHERE tx_fraud IN (0, 1)"""
FLAG_RULE_REPORT = f"""
    SELECT flag, tp, fp, fn, tn, "precision", recall, f1, baseline, loss
    FROM ({evaluation_query(_FLAGS_AS_SCORES, "flag", 1)})"""


def _placement_expr(score_col: str) -> str:
    """Build the DeLong placement value. Overall minus within-class mid-rank counts opposite-class rows ranked lower."""
    n_below = " - ".join(
        f"(rank() OVER (PARTITION BY {keys} ORDER BY {score_col}) + count(*) OVER (PARTITION BY {keys}, {score_col}) / 2)"
        for keys in ("run_a, run_b", "run_a, run_b, fraud")
    )
    n_opposite = "count(*) OVER (PARTITION BY run_a, run_b) - count(*) OVER (PARTITION BY run_a, run_b, fraud)"
    return f"abs((NOT fraud)::INT - ({n_below}) / nullif({n_opposite}, 0))"


PAIRED_MODEL_TEST = f"""
    WITH counted AS (
        SELECT run_id, transaction_id, score, tx_fraud = 1 AS fraud,
            coalesce(tx_amount, 0) * ((score >= score_threshold) != fraud)::INT AS lost
        FROM (SELECT * {TEST_SCORES}) JOIN model_runs USING (run_id)
    ),
    shared AS (
        SELECT a.run_id AS run_a, b.run_id AS run_b, a.fraud, a.score AS score_a, b.score AS score_b,
            a.lost AS lost_a, b.lost AS lost_b
        FROM counted a JOIN counted b ON a.transaction_id = b.transaction_id AND a.run_id < b.run_id
    )
    SELECT run_a, run_b, count(*) FILTER (fraud) AS n_fraud, count(*) FILTER (NOT fraud) AS n_legit,
        avg(a) FILTER (fraud) AS auc_a, avg(b) FILTER (fraud) AS auc_b,
        sqrt(var_samp(a - b) FILTER (fraud) / n_fraud + var_samp(a - b) FILTER (NOT fraud) / n_legit) AS auc_se,
        abs(auc_a - auc_b) <= 1.96 * auc_se + 1e-9 AS auc_tied,
        sum(lost_a) AS loss_a, sum(lost_b) AS loss_b, sqrt(count(*) * var_samp(lost_a - lost_b)) AS loss_se,
        abs(loss_a - loss_b) <= 1.96 * loss_se + 1e-9 AS loss_tied
    FROM (SELECT *, {_placement_expr("score_a")} AS a, {_placement_expr("score_b")} AS b FROM shared)
    GROUP BY run_a, run_b"""

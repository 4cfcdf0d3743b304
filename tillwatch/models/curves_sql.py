"""DuckDB SQL that computes a learning curve from one model's out-of-fold ``scores`` at each ``n_trees``."""

from tillwatch.evaluation.metrics import PRODUCTION_THRESHOLD

CURVE_FROM_SCORES = f"""
WITH decided AS (
    SELECT *, (score >= {PRODUCTION_THRESHOLD})::INT AS denied FROM scores
), folds AS (
    SELECT n_trees,
        -avg(ln(if(tx_fraud = 1, score, 1 - score))) AS log_loss,
        coalesce(2 * sum(denied * tx_fraud) / nullif(sum(denied + tx_fraud), 0), 0) AS f1,
        coalesce(sum(tx_amount) FILTER (denied != tx_fraud), 0) AS loss
    FROM decided GROUP BY n_trees, fold
)
SELECT n_trees,
    avg(log_loss) AS log_loss_mean, stddev_pop(log_loss) AS log_loss_std,
    avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
    avg(loss) AS loss_mean, stddev_pop(loss) AS loss_std,
    row_number() OVER (ORDER BY avg(log_loss), n_trees) = 1 AS is_best
FROM folds GROUP BY n_trees
"""

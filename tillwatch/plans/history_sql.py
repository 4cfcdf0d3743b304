"""The merged history and its derived tables in DuckDB SQL, as full rebuilds."""

from tillwatch.features.names import HISTORY_COLUMNS, overview_columns
from tillwatch.plans.features_sql import project, training_features_query
from tillwatch.plans.scoring_sql import BATCH, customer_baselines_sql

MERGE_BATCH_INTO_HISTORY = f"""
    SELECT *, 'history' AS origin FROM card_transactions ANTI JOIN new_transactions USING (transaction_id)
    UNION ALL
    SELECT b.*, tx_fraud, CASE WHEN h.transaction_id IS NULL THEN 'inserted' ELSE 'updated' END
    FROM ({BATCH}) b LEFT JOIN card_transactions h ON h.transaction_id = b.transaction_id"""

REFRESH_REFERENCE_STATS = f"""
    SELECT *, customer_id IN (
        SELECT customer_id FROM new_transactions
        UNION SELECT customer_id FROM card_transactions SEMI JOIN new_transactions USING (transaction_id)
    ) AS refreshed
    FROM ({customer_baselines_sql(MERGE_BATCH_INTO_HISTORY)})"""

REFRESH_FEATURE_HISTORY = project(
    overview_columns(HISTORY_COLUMNS), training_features_query(MERGE_BATCH_INTO_HISTORY)
)

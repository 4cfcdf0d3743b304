"""Message validation in DuckDB SQL."""

from tillwatch.sources.schemas import TRANSACTIONS


def _validated_cast_expr(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


def _integer_expr(expr: str) -> str:
    return _validated_cast_expr(expr, "[0-9]+", "BIGINT")


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_AMOUNT_PATTERN = r"\d+(\.\d+)?"
_COLUMNS_IF_VALID = ", ".join(
    f"CASE WHEN reason IS NULL THEN {name} END AS {name}" for name in TRANSACTIONS
)

VALIDATE_MESSAGES = f"""
    WITH typed AS (
        SELECT *, {_integer_expr("fields[1]")} AS transaction_id,
            CASE WHEN fields[2] >= '0001' THEN {_validated_cast_expr("fields[2]", _TIMESTAMP_PATTERN, "TIMESTAMP")} END AS tx_datetime,
            {_integer_expr("fields[3]")} AS customer_id, {_integer_expr("fields[4]")} AS terminal_id,
            CASE WHEN {_integer_expr("split_part(fields[5], '.', 1)")} IS NOT NULL
                 THEN {_validated_cast_expr("fields[5]", _AMOUNT_PATTERN, "DOUBLE")} END AS tx_amount,
            {_integer_expr("fields[6]")} AS tx_time_seconds, {_integer_expr("fields[7]")} AS tx_time_days
        FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(payload, ',')] AS fields FROM gateway_messages)
    ),
    judged AS (
        SELECT *, CASE
            WHEN len(fields) IS DISTINCT FROM 7 THEN 'malformed'
            WHEN transaction_id IS NULL OR customer_id IS NULL OR terminal_id IS NULL THEN 'bad_id'
            WHEN tx_datetime IS NULL OR tx_time_seconds IS NULL OR tx_time_days IS NULL THEN 'bad_time'
            WHEN tx_amount IS NULL THEN 'bad_amount' END AS reason
        FROM typed
    )
    SELECT message_id,
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN row_number() OVER (PARTITION BY reason, transaction_id ORDER BY received_at, message_id) > 1
             THEN 'duplicate' ELSE 'accepted' END AS status,
        {_COLUMNS_IF_VALID}
    FROM judged"""

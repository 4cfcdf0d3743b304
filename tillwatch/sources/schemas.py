"""Input table schemas, declared as mappings from column name to SQL type."""

Schema = dict[str, str]

TRANSACTIONS: Schema = {
    "transaction_id": "bigint",
    "tx_datetime": "timestamp_ntz",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_amount": "double",
    "tx_time_seconds": "bigint",
    "tx_time_days": "bigint",
}
LABELLED_TRANSACTIONS: Schema = TRANSACTIONS | {"tx_fraud": "int"}
CUSTOMER_PROFILES: Schema = {
    "customer_id": "bigint",
    "x_customer_id": "double",
    "y_customer_id": "double",
    "mean_amount": "double",
    "std_amount": "double",
}
TERMINAL_PROFILES: Schema = {
    "terminal_id": "bigint",
    "x_terminal_id": "double",
    "y_terminal_id": "double",
}
GATEWAY_MESSAGES: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
LABEL_TIMES: Schema = {"transaction_id": "bigint", "labelled_at": "timestamp_ntz"}
LANDING_FILES: Schema = {"file_path": "string", "content": "string"}
MODEL_SCORES: Schema = {
    "transaction_id": "bigint",
    "run_id": "bigint",
    "split": "string",
    "fold": "int",
    "score": "double",
}
RUN_METADATA: Schema = {
    "versao_modelo": "string",
    "data_execucao": "string",
    "features_utilizadas": "array<string>",
    "arquivo_entrada": "string",
    "arquivo_modelo": "string",
    "score_threshold": "double",
}
MODEL_RUNS: Schema = {"run_id": "bigint", "model_name": "string"} | RUN_METADATA
FEATURE_CATALOG: Schema = {
    "nome": "string",
    "descricao": "string",
    "tipo": "string",
    "fonte": "string",
    "grupo": "string",
    "status": "string",
    "in_model": "boolean",
}


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )

"""Input table schemas, as ordered mappings of column name to SQL type."""

from collections.abc import Iterable, Mapping


def _columns_of_type(data_type: str, names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def _numbered_columns(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


EVENT_TIME_COLUMN = "transaction_dt"
# Event time is measured in seconds since 2024-01-01 00:00 UTC.
EVENT_TIME_ORIGIN = 1_704_067_200
TIME_ORDER = ("transaction_dt", "transaction_id")
ARRIVAL_ORDER = ("logged_at", "transaction_id")
NON_NULLABLE_COLUMNS = ("transaction_id", "stream_id", "transaction_dt")
NON_FEATURE_COLUMNS = ("transaction_id", "stream_id", "is_fraud")
MONITORED_FEATURES = (
    "transaction_amt",
    "c1",
    "c2",
    "c3",
    "d1",
    "d2",
    "v1",
    "v2",
    "v3",
    "v4",
)
# Sorted by name, which is also the tie-breaking order.
CANDIDATE_MODELS = ("gradient_boosting", "logistic_regression", "random_forest")

TRANSACTION_SCHEMA = {
    "transaction_id": "bigint",
    "stream_id": "bigint",
    "is_fraud": "int",
    "transaction_dt": "bigint",
    "transaction_amt": "double",
    **_columns_of_type(
        "string", ["product_code", "card_token", "card_network", "card_type"]
    ),
    **_columns_of_type(
        "string", ["payer_domain", "recipient_domain", "memo", "m1", "m2"]
    ),
    **_columns_of_type("double", ["billing_region", "distance1", "distance2"]),
    **_columns_of_type(
        "double",
        _numbered_columns("c", 5)
        + _numbered_columns("d", 4)
        + _numbered_columns("v", 24),
    ),
}

IDENTITY_SCHEMA = {
    "transaction_id": "bigint",
    **_columns_of_type(
        "string", ["device_type", "device_info", "browser", "proxy_kind"]
    ),
    **_columns_of_type("double", _numbered_columns("id_0", 5)),
}

EXPORT_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MODEL_SCHEMA = {
    "model_name": "string",
    "intercept": "double",
    "terms": "array<struct<feature:string,center:double,spread:double,weight:double>>",
    "nodes": (
        "array<struct<tree_no:int,node_no:int,feature:string,threshold:double,"
        "low_child:int,high_child:int,gain:double,leaf_value:double>>"
    ),
}

TABLE_SCHEMAS = {
    "card_transactions": TRANSACTION_SCHEMA,
    "device_identities": IDENTITY_SCHEMA,
    "transaction_lines": EXPORT_LINE_SCHEMA,
    "identity_lines": EXPORT_LINE_SCHEMA,
    "served_scores": {
        **_columns_of_type("bigint", ["transaction_id", "stream_id", "transaction_dt"]),
        "logged_at": "timestamp",
        "score": "double",
        "is_fraud": "int",
        **_columns_of_type("double", MONITORED_FEATURES),
    },
    "shadow_scores": {
        "transaction_id": "bigint",
        **_columns_of_type("double", CANDIDATE_MODELS),
    },
    "fold_scores": {
        "run_id": "bigint",
        "model_name": "string",
        "fold_no": "int",
        "transaction_id": "bigint",
        "is_fraud": "int",
        "score": "double",
    },
    "baseline_files": {
        "baseline_id": "bigint",
        "stream_id": "bigint",
        "json_text": "string",
    },
    "stored_models": {"model_version": "bigint", **MODEL_SCHEMA},
}

"""DuckDB SQL equivalents of the final output of the `live_scoring` jobs."""

from modelwarden.plans.ingest_sql import latest_records_sql
from modelwarden.plans.scoring_sql import CURRENT_MODEL_SCORES
from modelwarden.sources.schemas import TRANSACTION_SCHEMA

LATEST_TRANSACTIONS = f"""
    select transaction_id, stream_id, is_fraud, transaction_dt, transaction_amt, card_token,
        file_name, line_no, record_count
    from {latest_records_sql("transaction_lines", TRANSACTION_SCHEMA)}"""

SCORES_OF_DISTINCT_TRANSACTIONS = f"""
    select distinct transaction_id, stream_id,
        transaction_id in (select transaction_id from device_identities) as has_identity,
        model_version, score, predicted
    from ({CURRENT_MODEL_SCORES})"""

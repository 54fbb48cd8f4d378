"""DuckDB SQL equivalents of the final output of the `live_monitoring` jobs that use no drift detector."""

from modelwarden.plans.ingest_sql import SAVED_BASELINES
from modelwarden.plans.inputs_sql import (
    PER_BATCH_METRICS,
    IS_VALID_SCORE,
    VALID_SCORES,
    batching_ctes,
    log_loss_sql,
    feature_shifts_sql,
    streaks,
)

_ARRIVAL_BATCH_CTES = batching_ctes(VALID_SCORES, "logged_at, transaction_id")

ARRIVAL_BATCH_METRICS = f"""
    with {_ARRIVAL_BATCH_CTES}
    select stream_id, batch_id, transaction_id as last_transaction_id, fraud_count, pr_auc, roc_auc,
        log_loss as avg_log_loss, f1, error_rate
    from {PER_BATCH_METRICS} join (from batched where row_no % 500 = 499) using (stream_id, batch_id)"""

ARRIVAL_STREAKS = f"""
    with recursive {_ARRIVAL_BATCH_CTES}, {streaks(SAVED_BASELINES, feature_shifts_sql())}
    select stream_id, batch_id, pr_auc, drift_count, streak, retrain_trigger from streaks"""

DAILY_QUALITY = f"""
    select stream_id, floor(transaction_dt / 86400)::bigint as day_no, count(*) as row_count,
        count(*) filter (epoch(logged_at) - epoch(date '2024-01-01') - transaction_dt > 3600) as late_count,
        count(*) filter (usable) as usable_count, count(*) filter (usable and is_fraud = 1) as fraud_count,
        count(*) filter (usable and (score >= 0.5)::int != is_fraud) as error_count,
        avg({log_loss_sql()}) filter (usable) as avg_loss
    from (select distinct *, {IS_VALID_SCORE} as usable from served_scores) group by all"""

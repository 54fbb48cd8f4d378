"""DuckDB SQL reference queries for the jobs in `quality`."""

from modelwarden.plans.ingest_sql import SAVED_BASELINES
from modelwarden.plans.inputs_sql import (
    PER_BATCH_METRICS,
    GUARDED_DROP,
    COMPUTED_BASELINES,
    RAW_DROP,
    VALID_SCORES,
    batching_ctes,
    log_loss_sql,
    metrics_sql,
)

ERROR_SIGNALS = f"""
    select transaction_id, stream_id, (score >= 0.5)::int as predicted, (predicted != is_fraud)::int as error_signal,
        {log_loss_sql()} as loss_signal
    from {VALID_SCORES}"""

BATCH_ASSIGNMENTS = f"""
    with {batching_ctes(VALID_SCORES)}
    select stream_id, row_no, transaction_id,
        case when row_no // 500 < stream_rows // 500 then row_no // 500 end as batch_id
    from numbered"""

BATCH_METRICS = f"""
    with {batching_ctes(VALID_SCORES)}
    select stream_id, batch_id, 500 * (batch_id + 1) as rows_seen, fraud_count, pr_auc, roc_auc,
        log_loss as avg_log_loss, f1, error_rate
    from {PER_BATCH_METRICS}"""

STREAM_BASELINES = f"""
    select stream_id, row_count, pr_auc, roc_auc, log_loss, f1, [[tn, fp], [fn, tp]] as confusion_matrix
    from {metrics_sql(VALID_SCORES, "stream_id")}"""

OUTCOMES_BY_THRESHOLD = f"""
    with tried as (select *, unnest(range(10, 91, 5))::int as threshold_percent from {VALID_SCORES})
    select stream_id, threshold_percent, tn, fp, fn, tp, f1, error_rate
    from {metrics_sql("tried", "stream_id, threshold_percent", "score >= threshold_percent / 100")}"""

SEGMENT_METRICS = f"""
    with segmented as (
        select score, is_fraud, coalesce(product_code, 'UNKNOWN') as product_code,
            coalesce(device_type, 'UNKNOWN') as device_type
        from {VALID_SCORES}
        left join (select distinct transaction_id, product_code from card_transactions) using (transaction_id)
        left join (select distinct transaction_id, device_type from device_identities) using (transaction_id))
    select product_code, device_type, row_count, fraud_count, pr_auc, roc_auc, error_rate
    from {metrics_sql("segmented", "product_code, device_type", "score >= 0.5")}"""

DROPS_FROM_SAVED_BASELINES = f"""
    with {batching_ctes(VALID_SCORES)}
    select stream_id, batch_id, pr_auc, baseline_pr_auc,
        {RAW_DROP} as raw_drop, coalesce(raw_drop > 0.2, false) as rolling_drift,
        case when baseline_pr_auc is not null then greatest({GUARDED_DROP}, 0) end as clamped_drop,
        coalesce(clamped_drop >= 0.2, false) as detector_drift
    from {PER_BATCH_METRICS} left join {SAVED_BASELINES} using (stream_id)"""

NOISE_BY_BATCH_SIZE = f"""
    with {batching_ctes(VALID_SCORES)},
    sized as (
        select *, row_no // batch_size as batch_id
        from (select *, unnest(range(250, 2001, 250))::int as batch_size from numbered)
        where batch_id < stream_rows // batch_size)
    select batch_size, count(batch_id) as batch_count,
        (select count(*) from numbered) - count(batch_id) * batch_size as dropped_rows,
        count(batch_id) - count(roc_auc) as one_class_batches, avg(pr_auc) as mean_pr_auc,
        stddev_pop(pr_auc) as std_pr_auc, count(*) filter ({GUARDED_DROP} >= 0.2) as degraded_batches
    from (select unnest(range(250, 2001, 250))::int as batch_size)
    left join {metrics_sql("sized", "stream_id, batch_size, batch_id")} using (batch_size)
    left join {COMPUTED_BASELINES} using (stream_id)
    group by batch_size"""

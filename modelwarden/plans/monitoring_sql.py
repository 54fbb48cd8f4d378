"""DuckDB reference queries for the jobs in `monitoring` that do not use an online drift detector."""

from modelwarden.plans import inputs_sql as sql
from modelwarden.plans.scoring_sql import TOP_FEATURES

_HOLDOUT_CTES = f"""
    {sql.scoring_ctes(sql.LABELLED, sql.FIRST_MODEL)},
    holdout as (
        select 0 as stream_id, transaction_id, transaction_dt, is_fraud, model_version, score
        from {sql.time_split_sql(sql.LABELLED)} join scores using (transaction_id) where row_no >= train_rows)"""

_MONITORED_FEATURE_VALUES = f"""(
    from batched join filled using (transaction_id) join ({TOP_FEATURES}) using (model_version, feature))"""
_MONITORING_CTES = f"""
    {_HOLDOUT_CTES}, {sql.batching_ctes("holdout")},
    shifts as materialized {sql.feature_shifts_sql(values=_MONITORED_FEATURE_VALUES)},
    {sql.streaks(sql.COMPUTED_BASELINES, "shifts")}"""

HOLDOUT_BASELINE = f"""
    with recursive {_HOLDOUT_CTES}
    select model_version, row_count as holdout_rows, pr_auc, roc_auc, log_loss, f1, tn, fp, fn, tp
    from {sql.metrics_sql("holdout", "model_version")}"""

HOLDOUT_STREAKS = f"""
    with recursive {_MONITORING_CTES}
    select batch_id, pr_auc, baseline_pr_auc, drift_features, streak, retrain_trigger from streaks"""

CHART_SERIES = f"""
    with recursive {_MONITORING_CTES}
    select 'baseline' as series, '' as item, baseline_pr_auc as amount from {sql.COMPUTED_BASELINES}
    union all select 'pr_auc', batch_id::text, pr_auc from streaks
    union all select 'trigger', batch_id::text, 1 from streaks where retrain_trigger
    union all select 'feature_drift', feature, count(*) from shifts where mean_drift or std_drift group by feature"""

"""DuckDB SQL reference queries for the jobs in `shifts`."""

from modelwarden.plans.inputs_sql import (
    LABELLED,
    NUMERIC_FEATURES,
    COMPUTED_BASELINES,
    VALID_SCORES,
    batching_ctes,
    feature_shifts_sql,
    unpivot_features_sql,
    streaks,
)

FEATURE_SHIFTS = (
    f"with {batching_ctes(VALID_SCORES)} select * from {feature_shifts_sql()}"
)

SHIFT_FREQUENCIES = f"""
    select stream_id, feature, count(*) as drift_count,
        row_number() over (partition by stream_id order by count(*) desc, feature)::int as drift_rank
    from ({FEATURE_SHIFTS}) where mean_drift or std_drift group by stream_id, feature"""

_NON_TIME_FEATURES = [name for name in NUMERIC_FEATURES if name != "transaction_dt"]
SHIFTS_OF_ALL_FEATURES = f"""
    with {batching_ctes(LABELLED)},
    medians as (
        select feature, median(value) as fill from {unpivot_features_sql("numbered", "stream_id", _NON_TIME_FEATURES)}
        group by feature having (count(*) - count(value)) / count(*) <= 0.95),
    filled as (
        select stream_id, batch_id, feature, coalesce(value, fill) as value
        from {unpivot_features_sql("batched", "stream_id, batch_id", _NON_TIME_FEATURES)} join medians using (feature))
    select feature, count(*) filter (batch_id > 0) as compared_batches,
        count(*) filter (mean_drift or std_drift) as drift_count,
        count(distinct stream_id) filter (mean_drift or std_drift) as drifting_streams
    from medians left join {feature_shifts_sql(values="filled")} using (feature) group by feature"""

STREAKS = f"""
    with recursive {batching_ctes(VALID_SCORES)}, {streaks(COMPUTED_BASELINES, feature_shifts_sql())}
    select stream_id, batch_id, pr_auc, baseline_pr_auc, drift_count, streak, retrain_trigger from streaks"""

_GRID = """
    unnest([5 + 5 * (cell // 10) for cell in range(100)])::int as drop_percent,
    unnest([1 + cell % 10 for cell in range(100)])::int as min_features"""
STREAK_TRIGGERS_BY_SETTING = f"""
    with recursive {batching_ctes(VALID_SCORES)}, {streaks(COMPUTED_BASELINES, feature_shifts_sql(), _GRID)}
    select drop_percent, min_features, count(stream_id) as trigger_count, count(distinct stream_id) as triggered_streams
    from (select {_GRID}) left join (from streaks where retrain_trigger) using (drop_percent, min_features)
    group by all"""

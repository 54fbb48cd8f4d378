"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

Each query defines a job's expected output under the default settings in plain single-node SQL, over views
named after the input tables. The queries document the jobs, and the tests compare job output against them.
"""

from collections.abc import Sequence

from modelwarden.sources.schemas import (
    CANDIDATE_MODELS,
    IDENTITY_SCHEMA,
    MONITORED_FEATURES,
    NON_FEATURE_COLUMNS,
    TRANSACTION_SCHEMA,
)

COLUMNS = TRANSACTION_SCHEMA | IDENTITY_SCHEMA
STRING_COLUMNS = sorted(name for name, dtype in COLUMNS.items() if dtype == "string")
NUMERIC_FEATURES = sorted(set(COLUMNS) - {*STRING_COLUMNS, *NON_FEATURE_COLUMNS})

TIME_ORDER = "transaction_dt, transaction_id"
JOINED = "(select * from card_transactions left join device_identities using (transaction_id))"
LABELLED = f"(select * from {JOINED} where is_fraud in (0, 1))"
IS_VALID_SCORE = "is_fraud in (0, 1) and not isnan(score) and score between 0 and 1"
VALID_SCORES = f"(select * from served_scores where {IS_VALID_SCORE})"
SCORES_WITH_SHADOW = f"""(
    select * from {VALID_SCORES} join (select distinct * from shadow_scores) using (transaction_id)
    where {" and ".join(f"not isnan({name}) and {name} between 0 and 1" for name in CANDIDATE_MODELS)})"""

RAW_DROP = "(baseline_pr_auc - pr_auc) / nullif(baseline_pr_auc, 0)"
GUARDED_DROP = "(baseline_pr_auc - pr_auc) / greatest(baseline_pr_auc, 1e-8)"


def number(column: str) -> str:
    return f"case when not isnan({column}::double) then {column}::double end"


def log_loss_sql(epsilon: str = "1e-6") -> str:
    clipped_score = f"least(greatest(score, {epsilon}), 1 - {epsilon})"
    return (
        f"-ln(case when is_fraud = 1 then {clipped_score} else 1 - {clipped_score} end)"
    )


def unpivot_features_sql(
    relation: str, id_columns: str, features: Sequence[str]
) -> str:
    """Build a subquery that unpivots numeric features into one row per input row and feature."""
    values = ", ".join(map(number, features))
    return f"(select {id_columns}, unnest({list(features)}) as feature, unnest([{values}]) as value from {relation})"


def time_split_sql(relation: str) -> str:
    """Build a subquery that numbers rows in time order and adds the total and training row counts."""
    return f"""(
        select *, row_number() over (order by {TIME_ORDER}) - 1 as row_no, count(*) over () as all_rows,
            floor(0.7::double * count(*) over ())::bigint as train_rows
        from {relation})"""


def batching_ctes(relation: str, order_by: str = TIME_ORDER) -> str:
    """Build the CTEs `numbered` (row numbers per stream) and `batched` (complete batches only)."""
    return f"""
    numbered as materialized (
        select *, row_number() over (partition by stream_id order by {order_by}) - 1 as row_no,
            count(*) over (partition by stream_id) as stream_rows
        from {relation}),
    batched as (select *, row_no // 500 as batch_id from numbered where row_no // 500 < stream_rows // 500)"""


def metrics_sql(
    relation: str,
    group_keys: str,
    predicted_fraud: str = "score > 0.5",
    ranked_by: str = "score",
) -> str:
    """Build a subquery of all metrics per group. ROC-AUC counts the fraud rows ranked above each non-fraud row."""
    return f"""(
        select {group_keys}, count(*) as row_count, sum(is_fraud)::bigint as fraud_count,
            coalesce(avg(caught / seen) filter (is_fraud = 1), 0) as pr_auc,
            avg(caught - tied / 2) filter (is_fraud = 0) / nullif(fraud_count, 0) as roc_auc,
            avg({log_loss_sql("pow(2, -52)")}) as log_loss,
            count(*) filter (not {predicted_fraud} and is_fraud = 0) as tn, count(*) filter ({predicted_fraud} and is_fraud = 0) as fp,
            count(*) filter (not {predicted_fraud} and is_fraud = 1) as fn, count(*) filter ({predicted_fraud} and is_fraud = 1) as tp,
            coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1, (fp + fn) / row_count as error_rate
        from (
            select *, sum(is_fraud) over from_top as caught, count(*) over from_top as seen,
                sum(is_fraud) over (partition by {group_keys}, {ranked_by}) as tied
            from {relation} window from_top as (partition by {group_keys} order by {ranked_by} desc))
        group by {group_keys})"""


PER_BATCH_METRICS = metrics_sql("batched", "stream_id, batch_id", "score >= 0.5")
COMPUTED_BASELINES = f"""(
    select stream_id, row_count as stream_rows, pr_auc as baseline_pr_auc from {metrics_sql("numbered", "stream_id")})"""


def feature_shifts_sql(
    features: Sequence[str] = MONITORED_FEATURES, values: str | None = None
) -> str:
    """Build a subquery of mean and standard deviation per batch and feature, flagging drift from the previous batch."""

    def drift_condition_sql(statistic: str) -> str:
        previous = (
            f"lag({statistic}) over (partition by stream_id, feature order by batch_id)"
        )
        return f"coalesce(abs({statistic} - {previous}) / (abs({previous}) + 1e-8) > 0.35, false)"

    return f"""(
        select *, {drift_condition_sql("mean_value")} as mean_drift, {drift_condition_sql("std_value")} as std_drift
        from (
            select stream_id, batch_id, feature, count(value) as value_count, avg(value) as mean_value,
                stddev_samp(value) as std_value
            from {values or unpivot_features_sql("batched", "stream_id, batch_id", features)} group by all))"""


def streaks(
    baselines: str,
    feature_shifts: str,
    settings: str = "20 as drop_percent, 3 as min_features",
) -> str:
    """Build the CTEs `rated` (batch metrics per setting) and `streaks` (degradation streaks and retrain triggers)."""
    return f"""
    rated as materialized (
        select *, {settings}
        from {PER_BATCH_METRICS}
        left join {baselines} using (stream_id)
        join (
            select stream_id, batch_id, count(*) filter (mean_drift or std_drift)::int as drift_count,
                coalesce(string_agg(feature, ', ' order by feature) filter (mean_drift or std_drift), '')
                    as drift_features
            from {feature_shifts} group by all) using (stream_id, batch_id)),
    streaks as (
        select *, 0::bigint as streak, false as retrain_trigger from rated where batch_id = 0
        union all
        select *, streak >= 3 and drift_count >= min_features from (
            select rated.*, case when {RAW_DROP} > drop_percent / 100 then carried + 1 else 0 end as streak
            from rated join (
                select stream_id, drop_percent, min_features, batch_id + 1 as batch_id,
                    case when retrain_trigger then 0 else streak end as carried
                from streaks) using (stream_id, drop_percent, min_features, batch_id)))"""


def scoring_ctes(relation: str, model_filter: str) -> str:
    """Build the CTEs for imputed inputs (`filled`) and `scores` per transaction and model matching `model_filter`."""
    return f"""
    models as materialized (select * from stored_models where {model_filter}),
    terms as materialized (
        select model_version, generate_subscripts(terms, 1) as part_no, unnest(terms, recursive := true) from models),
    nodes as materialized (select model_version, unnest(nodes, recursive := true) from models),
    filled as materialized (
        select distinct transaction_id, feature, coalesce(value, median(value) over (partition by feature), 0) as value
        from {unpivot_features_sql(relation, "transaction_id", NUMERIC_FEATURES)}
        where feature in (select feature from terms union select feature from nodes)),
    descent as (
        select transaction_id, model_version, tree_no, node_no
        from (select distinct transaction_id, 0 as node_no from {relation}) join nodes using (node_no)
        union all
        select transaction_id, model_version, tree_no, case when value <= threshold then low_child else high_child end
        from descent join nodes using (model_version, tree_no, node_no) join filled using (transaction_id, feature)),
    scores as materialized (
        select transaction_id, model_version, model_name,
            case when model_name = 'random_forest' then avg(part order by part_no)
                else 1 / (1 + exp(-intercept - sum(part order by part_no))) end as score
        from (
            select transaction_id, model_version, part_no, weight * (value - center) / spread as part
            from filled join terms using (feature)
            union all
            select transaction_id, model_version, tree_no, leaf_value
            from descent join nodes using (model_version, tree_no, node_no) where feature is null)
        join (select model_version, model_name, intercept from models) using (model_version)
        group by transaction_id, model_version, model_name, intercept)"""


FIRST_MODEL = "model_version = (select min(model_version) from stored_models)"
LATEST_MODEL = "model_version = (select max(model_version) from stored_models)"

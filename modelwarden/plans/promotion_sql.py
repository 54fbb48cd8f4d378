"""DuckDB SQL reference queries for the jobs in `promotion` that do not fit a model."""

from modelwarden.plans.inputs_sql import (
    PER_BATCH_METRICS,
    GUARDED_DROP,
    IS_VALID_SCORE,
    COMPUTED_BASELINES,
    SCORES_WITH_SHADOW,
    VALID_SCORES,
    batching_ctes,
    metrics_sql,
)
from modelwarden.sources.schemas import CANDIDATE_MODELS


def _unpivot_model_scores_sql(relation: str) -> str:
    return f"""(
        select * exclude (score), unnest({["champion", *CANDIDATE_MODELS]}) as model_name,
            unnest([score, {", ".join(CANDIDATE_MODELS)}]) as score
        from {relation})"""


def _best_challengers_sql(metrics_relation: str, group_keys: str) -> str:
    return f"""(
        select {group_keys}, min(model_name) as best_challenger, arg_min(pr_auc, model_name) as challenger_pr_auc
        from (
            from {metrics_relation} where model_name != 'champion' and roc_auc is not null
            qualify max(pr_auc) over (partition by {group_keys}) - pr_auc < 1e-9)
        group by all)"""


MODEL_COMPARISONS = f"""
    select run_id, model_name, count(*) as fold_count, avg(pr_auc) as mean_pr_auc, stddev_pop(pr_auc) as std_pr_auc,
        case when bool_and(roc_auc is not null) then avg(roc_auc) end as mean_roc_auc,
        avg(log_loss) as mean_logloss, avg(f1) as mean_f1
    from {metrics_sql(f"(from fold_scores where {IS_VALID_SCORE})", "run_id, model_name, fold_no")} group by all"""

CHAMPIONS = f"""
    select run_id, model_name, mean_pr_auc, mean_roc_auc, mean_logloss,
        count(*) over (partition by run_id) as candidate_count
    from ({MODEL_COMPARISONS})
    qualify 1 = row_number() over (
        partition by run_id order by
        round(mean_pr_auc, 9) desc, round(mean_roc_auc, 9) desc nulls last, round(mean_logloss, 9), model_name)"""

CHALLENGER_METRICS = f"""
    select stream_id, model_name, row_count, pr_auc, roc_auc, log_loss
    from {metrics_sql(_unpivot_model_scores_sql(SCORES_WITH_SHADOW), "stream_id, model_name")}"""

PROMOTIONS = f"""
    with {batching_ctes(SCORES_WITH_SHADOW)},
    latest as {metrics_sql(_unpivot_model_scores_sql("(from numbered where row_no >= stream_rows - 1000)"), "stream_id, model_name")}
    select stream_id, row_count as eval_rows, pr_auc as champion_pr_auc, best_challenger, challenger_pr_auc,
        case when challenger_pr_auc - pr_auc - 0.02 >= 1e-9 then 'promoted:' || best_challenger else 'retained' end
            as promotion
    from latest join {_best_challengers_sql("latest", "stream_id")} using (stream_id) where model_name = 'champion'"""

_DEGRADED_BATCH_CTES = f"""
    {batching_ctes(VALID_SCORES)},
    degraded as (
        select stream_id, batch_id from {PER_BATCH_METRICS} join {COMPUTED_BASELINES} using (stream_id)
        where {GUARDED_DROP} >= 0.2)"""

RETRAINING_WINDOWS = f"""
    with {_DEGRADED_BATCH_CTES},
    windows as (
        select stream_id, batch_id, anchor, greatest(train_end - 5000, 0) as train_start, train_end,
            least(train_end + 1000, stream_rows) as eval_end,
            count(*) filter (is_fraud = 1 and row_no - train_end between -5000 and -1) as train_frauds,
            count(*) filter (is_fraud = 1 and row_no - train_end between 0 and 999) as eval_frauds
        from (
            select *, unnest(['start', 'end']) as anchor, 500 * unnest([batch_id, batch_id + 1]) as train_end
            from degraded)
        join numbered using (stream_id) group by all)
    select *, train_end - train_start >= 500 and train_frauds between 1 and train_end - train_start - 1
        and eval_frauds between 1 and eval_end - train_end - 1 as can_retrain
    from windows"""

RETRAINING_ROWS = f"""
    with {_DEGRADED_BATCH_CTES}
    select stream_id, batch_id, row_no, case when row_no < 500 * (batch_id + 1) then 'train' else 'eval' end as side,
        transaction_id, is_fraud
    from degraded join numbered using (stream_id) where row_no - 500 * (batch_id + 1) between -5000 and 999"""

ACTIVE_MODELS = f"""
    with recursive {batching_ctes(SCORES_WITH_SHADOW)},
    following_rows as (select *, row_no // 500 - unnest([1, 2]) as batch_id from numbered),
    ahead as materialized {metrics_sql(_unpivot_model_scores_sql("following_rows"), "stream_id, batch_id, model_name")},
    outcomes as materialized (
        select stream_id, batch_id, model_name as active_model, pr_auc, {GUARDED_DROP} >= 0.2 as triggered,
            case when triggered and challenger_pr_auc - to_beat - 0.02 >= 1e-9 then best_challenger end
                as promoted_model
        from {metrics_sql(_unpivot_model_scores_sql("batched"), "stream_id, batch_id, model_name")}
        join {COMPUTED_BASELINES} using (stream_id)
        left join (select stream_id, batch_id, model_name, pr_auc as to_beat from ahead)
            using (stream_id, batch_id, model_name)
        left join {_best_challengers_sql("ahead", "stream_id, batch_id")} using (stream_id, batch_id)),
    history as (
        from outcomes where batch_id = 0 and active_model = 'champion'
        union all
        select outcomes.* from history join outcomes
            on outcomes.stream_id = history.stream_id and outcomes.batch_id = history.batch_id + 1
            and outcomes.active_model = coalesce(history.promoted_model, history.active_model))
    select * from history"""

"""DuckDB SQL reference queries that compute exact results for the jobs in `scoring`."""

from modelwarden.plans.inputs_sql import (
    JOINED,
    LABELLED,
    LATEST_MODEL,
    time_split_sql,
    metrics_sql,
    scoring_ctes,
)

CURRENT_MODEL_SCORES = f"""
    with recursive {scoring_ctes(JOINED, LATEST_MODEL)}
    select transaction_id, stream_id, model_version, score, (score >= 0.5)::int as predicted
    from {JOINED} join scores using (transaction_id)"""

TREE_MODEL_SCORES = f"""
    with recursive {scoring_ctes(JOINED, "model_name in ('random_forest', 'gradient_boosting')")}
    select transaction_id, model_version, score from scores"""

VERSION_COMPARISON = f"""
    with recursive {scoring_ctes(LABELLED, "true")},
    holdout as (from {time_split_sql(LABELLED)} join scores using (transaction_id) where row_no >= train_rows)
    select model_version, model_name, row_count as holdout_rows, pr_auc, roc_auc, log_loss
    from {metrics_sql("holdout", "model_version, model_name", ranked_by="round(score, 9)")}"""

TOP_FEATURES = """
    with importances as (
        select model_version, feature, abs(weight) as importance
        from (select model_version, unnest(terms, recursive := true) from stored_models)
        union all
        select model_version, feature, sum(gain) / sum(sum(gain)) over (partition by model_version)
        from (select model_version, unnest(nodes, recursive := true) from stored_models)
        where feature is not null group by model_version, feature)
    select model_version,
        row_number() over (partition by model_version order by importance desc, feature)::int as importance_rank,
        feature, importance
    from importances where feature != 'transaction_dt' qualify importance_rank <= 10"""

EXACT_HISTORY_QUALITY = f"""
    with recursive {scoring_ctes(LABELLED, LATEST_MODEL)},
    history as (from {LABELLED} join scores using (transaction_id))
    select model_version, row_count, fraud_count, pr_auc, roc_auc from {metrics_sql("history", "model_version")}"""

"""DuckDB reference queries for the jobs in `features`."""

from modelwarden.plans.inputs_sql import (
    LABELLED,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
    time_split_sql,
    unpivot_features_sql,
)


def _preprocessing_ctes(fit_condition: str) -> str:
    """Build CTEs for the `codes` and `medians` fitted on rows matching `fit_condition`, and all preprocessed `cells`."""
    passthrough_cols = (
        f"row_no, train_rows, transaction_id, is_fraud, {fit_condition} as learns"
    )
    return f"""
    timeline as materialized {time_split_sql(LABELLED)},
    numbers as {unpivot_features_sql("timeline", passthrough_cols, NUMERIC_FEATURES)},
    strings as (
        select *, coalesce(value, 'UNKNOWN') as category
        from (select {passthrough_cols}, unnest({STRING_COLUMNS}) as feature, unnest([{", ".join(STRING_COLUMNS)}]) as value from timeline)),
    medians as (
        select feature, median(value) as fill from numbers where learns
        group by feature having (count(*) - count(value)) / count(*) <= 0.95),
    codes as (
        select feature, category, row_number() over (partition by feature order by category) - 1 as code,
            count(*) as row_count
        from strings where learns group by feature, category
        window whole as (partition by feature)
        qualify sum(count(*) - count(value)) over whole / sum(count(*)) over whole <= 0.95),
    cells as (
        select numbers.* replace (coalesce(value, fill) as value), false as unseen
        from numbers join medians using (feature)
        union all
        select strings.* exclude (category) replace (coalesce(code, -1) as value), code is null
        from strings left join codes using (feature, category) where feature in (select feature from codes))"""


CATEGORY_CODES = f"with {_preprocessing_ctes('true')} select feature as column_name, category, code, row_count from codes"

PREPROCESSED_ROWS = f"""
    with {_preprocessing_ctes("true")}
    select transaction_id, is_fraud, list(value order by feature) as features
    from cells group by row_no, transaction_id, is_fraud"""

PREPROCESSED_HOLDOUT = f"""
    with {_preprocessing_ctes("row_no < train_rows")}
    select transaction_id, is_fraud, list(value order by feature) as features,
        count(*) filter (unseen)::int as unseen_count
    from cells where not learns group by row_no, transaction_id, is_fraud"""

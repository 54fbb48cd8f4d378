"""DuckDB SQL reference queries for the exact (non-approximate) jobs in `profiles`."""

from modelwarden.plans.inputs_sql import (
    COLUMNS,
    JOINED,
    LABELLED,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
    number,
    unpivot_features_sql,
)


def _missing_counts_sql(relation: str) -> str:
    count_exprs = ", ".join(
        f"count(*) - count({name if name in STRING_COLUMNS else number(name)})"
        for name in COLUMNS
    )
    return f"""(
        select *, row_number() over (order by missing_count desc, column_name)::int as missing_rank
        from (
            select unnest({list(COLUMNS)}) as column_name, unnest([{count_exprs}]) as missing_count, count(*) as all_rows
            from {relation}))"""


_AMOUNT = number("transaction_amt")
_QUARTILES = f"""
    quantile_cont({_AMOUNT}, 0.25) as amount_q25, quantile_cont({_AMOUNT}, 0.5) as amount_median,
    quantile_cont({_AMOUNT}, 0.75) as amount_q75, max({_AMOUNT}) as amount_max"""

DATASET_OVERVIEW = f"""
    select count(*) as row_count, {len(COLUMNS)}::bigint as column_count,
        avg(is_fraud) filter (is_fraud in (0, 1)) as fraud_rate, '{", ".join(STRING_COLUMNS)}' as categorical_columns,
        (select string_agg(column_name, ', ' order by missing_rank) from {_missing_counts_sql(JOINED)} where missing_rank <= 10)
            as top_missing,
        count({_AMOUNT}) as amount_count, avg({_AMOUNT}) as amount_mean, stddev_samp({_AMOUNT}) as amount_std,
        min({_AMOUNT}) as amount_min, {_QUARTILES}, min(transaction_dt) as min_dt, max(transaction_dt) as max_dt
    from {JOINED}"""

MISSING_VALUES = f"""
    select column_name, missing_count, missing_count / all_rows as missing_fraction,
        missing_fraction > 0.95 as dropped, missing_rank
    from {_missing_counts_sql(LABELLED)} where all_rows > 0"""

FEATURE_MEDIANS = f"""
    select feature, count(value) as present_count, count(transaction_id) - count(value) as missing_count,
        median(value) as median_value
    from (select unnest({NUMERIC_FEATURES}) as feature) left join {unpivot_features_sql(LABELLED, "transaction_id", NUMERIC_FEATURES)} using (feature)
    group by feature"""

DAILY_FRAUD_AND_AMOUNTS = f"""
    select floor(transaction_dt / 86400)::bigint as day_no, count(*) as row_count,
        count(*) filter (is_fraud in (0, 1)) as labelled_count, count(*) filter (is_fraud = 1) as fraud_count,
        fraud_count / nullif(labelled_count, 0) as fraud_rate, avg({_AMOUNT}) as amount_mean, {_QUARTILES}
    from card_transactions group by day_no"""

"""DuckDB SQL reference queries for the jobs in `splits` that do not use random sampling."""

from modelwarden.plans.inputs_sql import time_split_sql

_TIME_ORDERED_ROWS = time_split_sql(
    "(select * from card_transactions where is_fraud in (0, 1))"
)

TIME_SPLIT_ASSIGNMENTS = f"""
    select row_no, transaction_id, transaction_dt, case when row_no < train_rows then 'train' else 'holdout' end as side
    from {_TIME_ORDERED_ROWS}"""

SPLIT_PROFILES = f"""
    select train_percent,
        case when row_no < floor(all_rows * (train_percent / 100)) then 'train' else 'holdout' end as side,
        count(*) as row_count, sum(is_fraud)::bigint as fraud_count, avg(is_fraud) as fraud_rate,
        min(transaction_dt) as min_dt, max(transaction_dt) as max_dt
    from (select *, unnest(range(50, 91, 5))::int as train_percent from {_TIME_ORDERED_ROWS}) group by all"""

CLASS_WEIGHTS = f"""
    select is_fraud, count(*) as row_count, any_value(train_rows) / (2 * count(*)) as class_weight
    from {_TIME_ORDERED_ROWS} where row_no < train_rows group by is_fraud"""

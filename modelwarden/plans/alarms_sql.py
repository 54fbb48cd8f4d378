"""DuckDB reference queries for the two jobs in `alarms` whose detectors never reset."""

from modelwarden.plans.inputs_sql import (
    VALID_SCORES,
    batching_ctes,
    log_loss_sql,
    unpivot_features_sql,
)
from modelwarden.sources.schemas import MONITORED_FEATURES

STRONGEST_ADWIN_CUTS = f"""
    with {batching_ctes(VALID_SCORES)},
    splits as (
        select stream_id, feature, count(*) over so_far as n0, count(*) over whole as n,
            avg(value) over so_far as early_mean, sum(value) over whole - sum(value) over so_far as late_sum,
            var_pop(value) over whole as variance
        from {unpivot_features_sql("numbered", "stream_id, row_no", MONITORED_FEATURES)} where value is not null
        window whole as (partition by stream_id, feature), so_far as (partition by stream_id, feature order by row_no)),
    margins as (
        select *, (1 / n0 + 1 / (n - n0)) * ln(2 * n / 0.002::double) as slack,
            abs(early_mean - late_sum / (n - n0)) - sqrt(2 * variance * slack) - 2 * slack / 3 as margin
        from splits where n0 >= 5 and n - n0 >= 5)
    select stream_id, feature, n as value_count, count(*) filter (margin > 0) as cut_count,
        first(n0 order by margin desc, n0) filter (margin > 0) as best_split,
        max(margin) filter (margin > 0) as best_margin
    from margins group by all"""

FIRST_LOSS_INCREASES = f"""
    with {batching_ctes(VALID_SCORES)},
    excesses as (
        select *, {log_loss_sql()} - avg({log_loss_sql()}) over (partition by stream_id order by row_no) - 0.01 as excess
        from numbered),
    levels as (select *, sum(excess) over (partition by stream_id order by row_no) as total from excesses),
    rises as (select *, total - min(total) over (partition by stream_id order by row_no) as rise from levels)
    select stream_id, count(*) as row_count, min(alarm) as alarm_row_no,
        arg_min(transaction_id, alarm) as alarm_transaction_id, arg_min(rise, alarm) as test_value
    from (select *, case when row_no >= 29 and rise > 30 then row_no end as alarm from rises) group by stream_id"""

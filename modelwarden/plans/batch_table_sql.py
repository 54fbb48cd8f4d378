"""DuckDB reference query for the job in `batch_table`."""

from modelwarden.plans.inputs_sql import PER_BATCH_METRICS, VALID_SCORES, batching_ctes

_BATCH_MEMBERS = "select stream_id, batch_id, list(transaction_id order by row_no) as ids from batched group by all"

BATCHES_AFTER_TWO_LOADS = f"""
    with first_load as (
        with {batching_ctes(f"(from {VALID_SCORES} where logged_at < timestamptz '2024-06-01 00:00:00+00')")} {_BATCH_MEMBERS}),
    {batching_ctes(VALID_SCORES)}
    select stream_id, batch_id,
        case when first_load.ids is null then 'inserted' when first_load.ids = members.ids then 'kept'
            else 'updated' end as outcome,
        members.ids[1] as first_transaction_id, members.ids[-1] as last_transaction_id, fraud_count, pr_auc
    from {PER_BATCH_METRICS}
    join ({_BATCH_MEMBERS}) members using (stream_id, batch_id)
    left join first_load using (stream_id, batch_id)"""

"""DuckDB reference queries for the jobs in `ingest`."""

from collections.abc import Mapping

from modelwarden.plans.inputs_sql import JOINED, number
from modelwarden.sources.schemas import (
    IDENTITY_SCHEMA,
    NON_NULLABLE_COLUMNS,
    TRANSACTION_SCHEMA,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_CSV_FIELDS_EXPR = f"""
    case when regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') then list_transform(
        regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda field: case when field[1] = '"' then replace(field[2:-2], '""', '"') else field end) end"""
_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null')"


def _cast_field_sql(field: str, dtype: str) -> str:
    if dtype == "string":
        return f"case when {field} not in {_NULL_MARKERS} then {field} end"
    pattern = (
        r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?" if dtype == "double" else "-?[0-9]+"
    )
    cast_expr = f"try_cast({field} as {dtype})"
    return f"case when regexp_full_match({field}, '{pattern}') and isfinite({cast_expr}) then {cast_expr} end"


def _parse_lines_sql(table: str, schema: Mapping[str, str]) -> str:
    fields = {name: f"fields[{index}]" for index, name in enumerate(schema, start=1)}
    return f"""(
        select file_name, line_no, len(list_filter(fields, lambda field: field in {_NULL_MARKERS}))::int as null_fields,
            {", ".join(f"{_cast_field_sql(fields[name], dtype)} as {name}" for name, dtype in schema.items())},
            case when line_text = '' then 'blank'
                when len(fields) is distinct from {len(schema)} then 'bad_shape'
                when {" or ".join(f"({name} is null and {fields[name]} not in {_NULL_MARKERS})" for name in schema)}
                    then 'bad_number'
                when {" or ".join(f"{name} is null" for name in NON_NULLABLE_COLUMNS if name in schema)} then 'missing_key'
                else 'ok' end as status
        from (with split as materialized (select *, {_CSV_FIELDS_EXPR} as fields from {table} where line_no > 1) from split))"""


def latest_records_sql(table: str, schema: Mapping[str, str]) -> str:
    return f"""(
        select *, count(*) over (partition by transaction_id) as record_count
        from {_parse_lines_sql(table, schema)} where status = 'ok'
        qualify row_number() over (partition by transaction_id order by file_name desc, line_no desc) = 1)"""


TYPED_TRANSACTION_LINES = f"""
    with parsed as materialized {_parse_lines_sql("transaction_lines", TRANSACTION_SCHEMA)}
    select file_name, line_no, line.status, ok.transaction_id, ok.stream_id, ok.is_fraud, ok.transaction_dt,
        ok.transaction_amt, ok.product_code, ok.memo, ok.null_fields
    from parsed line left join (from parsed where status = 'ok') ok using (file_name, line_no)"""

LATEST_IDENTITIES = f"select {', '.join(IDENTITY_SCHEMA)}, record_count from {latest_records_sql('identity_lines', IDENTITY_SCHEMA)}"

INFERRED_EXPORT_TYPES = f"""
    with lines as materialized (
        select *, {_CSV_FIELDS_EXPR} as fields from (
            select 'transaction' as export_kind, * from transaction_lines
            union all select 'identity', * from identity_lines)),
    fields as (
        select export_kind, unnest(head.fields) as column_name, unnest(line.fields) as field
        from lines line join lines head using (export_kind, file_name)
        where head.line_no = 1 and line.line_text != head.line_text and len(line.fields) = len(head.fields))
    select export_kind, column_name,
        case when text_count > 0 then 'string' when integers = field_count then 'bigint' else 'double' end
            as inferred_type,
        field_count, null_count, text_count
    from (
        select export_kind, column_name, count(*) as field_count, count(*) filter (field in {_NULL_MARKERS}) as null_count,
            field_count - null_count - count({_cast_field_sql("field", "double")}) as text_count,
            count({_cast_field_sql("field", "bigint")}) as integers
        from fields group by export_kind, column_name)"""

_OUTPUT_COLUMNS = f"stream_id, is_fraud, transaction_dt, {number('transaction_amt')} as transaction_amt, card_token"
MERGED_TRANSACTIONS = f"""
    with updates as materialized {latest_records_sql("transaction_lines", TRANSACTION_SCHEMA)},
    labels as (select distinct transaction_id, is_fraud as old_label, true as known from card_transactions)
    select transaction_id, case when known then 'updated' else 'inserted' end as outcome, {_OUTPUT_COLUMNS},
        known is not null and is_fraud is distinct from old_label as label_changed
    from updates left join labels using (transaction_id)
    union all
    select distinct transaction_id, 'kept', {_OUTPUT_COLUMNS}, false
    from card_transactions where transaction_id not in (select transaction_id from updates)"""

ENRICHED_TRANSACTIONS = f"""
    select transaction_id, stream_id, transaction_dt, is_fraud, {number("transaction_amt")} as transaction_amt,
        transaction_id in (select transaction_id from device_identities) as has_identity,
        device_type, device_info, {number("id_01")} as id_01, {number("id_02")} as id_02
    from {JOINED}"""


def _count_unmatched_sql(left_table: str, right_table: str) -> str:
    return f"count(*) from {left_table} where transaction_id not in (select transaction_id from {right_table})"


_DUPLICATE_COUNT_EXPR = "count(*) - count(distinct transaction_id)"
DATA_QUALITY_CHECKS = f"""
    select 'transaction_rows' as check_name, count(*) as row_count from card_transactions
    union all select 'repeated_transactions', {_DUPLICATE_COUNT_EXPR} from card_transactions
    union all select 'pending_labels', count(*) from card_transactions where is_fraud is null
    union all select 'invalid_labels', count(*) from card_transactions where is_fraud not in (0, 1)
    union all select 'without_identity', {_count_unmatched_sql("card_transactions", "device_identities")}
    union all select 'never_scored', {_count_unmatched_sql("card_transactions", "served_scores")}
    union all select 'join_extra_rows', count(*) - (select count(*) from card_transactions) from {JOINED}
    union all select 'repeated_identities', {_DUPLICATE_COUNT_EXPR} from device_identities
    union all select 'orphan_identities', {_count_unmatched_sql("device_identities", "card_transactions")}
    union all select 'repeated_scores', {_DUPLICATE_COUNT_EXPR} from served_scores
    union all select 'invalid_scores', count(*) - count(*) filter ({number("score")} between 0 and 1)
        from served_scores
    union all select 'orphan_scores', {_count_unmatched_sql("served_scores", "card_transactions")}"""


def _extract_metric_sql(name: str) -> str:
    is_number = f"json_type(document, '$.{name}') in ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"case when {is_number} then nullif(try_cast(document ->> '$.{name}' as double), 'nan') end"


BASELINE_DOCUMENTS = f"""
    with readable as (
        select baseline_id, baseline_id = max(baseline_id) over (partition by stream_id) as is_current,
            {", ".join(f"{_extract_metric_sql(name)} as {name}" for name in ("pr_auc", "roc_auc", "log_loss", "f1"))},
            case when regexp_replace(document -> '$.confusion_matrix', '-?[0-9]+', '0', 'g') = '[[0,0],[0,0]]'
                then try_cast(document -> '$.confusion_matrix' as bigint[][]) end as cells
        from (select *, try_cast(json_text as json) as document from baseline_files)
        where {_extract_metric_sql("pr_auc")} between 0 and 1)
    select baseline_id, stream_id, pr_auc is not null as readable, coalesce(is_current, false) as is_current,
        pr_auc, roc_auc, log_loss, f1, cells[1][1] as tn, cells[1][2] as fp, cells[2][1] as fn, cells[2][2] as tp
    from baseline_files left join readable using (baseline_id)"""

SAVED_BASELINES = f"(select stream_id, pr_auc as baseline_pr_auc from ({BASELINE_DOCUMENTS}) where is_current)"

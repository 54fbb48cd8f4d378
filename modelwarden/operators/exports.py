"""Parse CSV export lines into typed records and report why invalid lines are rejected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    monotonically_increasing_id,
    struct,
)

from modelwarden.functions.csv_fields import (
    is_null_sql,
    build_record_pattern,
    split_fields,
    cast_field_sql,
)
from modelwarden.functions.values import texts
from modelwarden.operators.ordering import number_rows_by_key
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources.schemas import NON_NULLABLE_COLUMNS
from modelwarden.sources.workspace import stage

LOCATION_COLUMNS = ["file_name", "line_no"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as `file_name`, `line_no` and `line_text`. Large files are split across tasks."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line_text"),
    )
    numbered_df = number_rows_by_key(
        stage(lines_df), "file_name", ["block", "place_in_block"]
    ).rows
    return numbered_df.selectExpr("file_name", "row_no + 1 as line_no", "line_text")


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse and validate each line after the header, returning one row with its location and `status`.

    An 'ok' line has the schema's columns and `null_fields`. A line with status 'blank', 'bad_shape',
    'bad_number' or 'missing_key' keeps its `line_text` instead. Filtering on the status would repeat
    the parsing, so stage the result first.
    """
    line = col("line_text")
    split_df = repartition_if_small(
        lines_df.filter("line_no > 1"), *LOCATION_COLUMNS
    ).withColumns(
        {
            "_fields": split_fields(line),
            "_well_written": line.rlike(build_record_pattern(schema.values())),
        }
    )
    # Cast only lines whose numeric fields are all well-formed. The values may still overflow.
    values_sql = f"if(_well_written, transform(_fields, field -> if({is_null_sql('field')}, null, field)), null) as _values"
    typed_df = split_df.selectExpr("*", values_sql).selectExpr(
        *LOCATION_COLUMNS,
        "line_text",
        "_well_written",
        f"size(_fields) <=> {len(schema)} as _fits",
        f"{len(schema)} - size(array_compact(_values)) as null_fields",
        *(
            f"try_cast(_values[{i}] as {dtype}) as `{name}`"
            for i, (name, dtype) in enumerate(schema.items())
        ),
    )
    null_count_sql = " + ".join(f"int(`{name}` is null)" for name in schema)
    abs_doubles_sql = ", ".join(
        f"abs(`{name}`)" for name, dtype in schema.items() if dtype == "double"
    )
    missing_key_sql = " or ".join(
        f"`{name}` is null" for name in NON_NULLABLE_COLUMNS if name in schema
    )
    status_sql = f"""
        case when line_text = '' then 'blank'
             when not _fits then 'bad_shape'
             when not _well_written or {null_count_sql} > null_fields then 'bad_number'
             when array_max(array({abs_doubles_sql})) = double('inf') then 'bad_number'
             when {missing_key_sql} then 'missing_key'
             else 'ok' end as status"""
    return typed_df.selectExpr("*", status_sql).selectExpr(
        *LOCATION_COLUMNS,
        "status",
        "if(status = 'ok', null, line_text) as line_text",
        *(
            f"if(status = 'ok', `{name}`, null) as `{name}`"
            for name in (*schema, "null_fields")
        ),
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'ok'").drop("status", "line_text", "null_fields")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status != 'ok'").select(
        *LOCATION_COLUMNS, "status", "line_text"
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per transaction, ordered by file and line, and add `record_count`.

    Partial results can be unioned and deduplicated again, in any order.
    """
    record_count = (
        F.sum("record_count") if "record_count" in records.columns else count("*")
    )
    payload = struct(
        *(
            name
            for name in records.columns
            if name not in ("transaction_id", "record_count")
        )
    )
    latest_df = records.groupBy("transaction_id").agg(
        max_by(payload, struct(*LOCATION_COLUMNS)).alias("record"),
        record_count.alias("record_count"),
    )
    return latest_df.select("transaction_id", "record.*", "record_count")


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as `header_text`, along with its parsed `column_names`."""
    header = col("line_text")
    return lines_df.filter("line_no = 1").select(
        "file_name",
        header.alias("header_text"),
        split_fields(header).alias("column_names"),
    )


def unexpected_headers(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    return extract_headers(lines_df).filter(
        ~col("column_names").eqNullSafe(texts(schema))
    )


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Profile each column named in the headers and infer the narrowest type that fits all its values."""
    headers_df = stage(extract_headers(lines_df))
    header_lines_df = headers_df.selectExpr("file_name", "header_text as line_text")
    fields_df = (
        repartition_if_small(
            lines_df.join(header_lines_df, ["file_name", "line_text"], "left_anti"),
            *LOCATION_COLUMNS,
        )
        .select("file_name", split_fields(col("line_text")).alias("fields"))
        .selectExpr("file_name", "size(fields) as width", "fields")
        .selectExpr(
            "file_name", "width", "posexplode_outer(fields) as (position, field)"
        )
    )
    is_null = is_null_sql("field")
    count_conditions = {
        "field_count": "true",
        "null_count": is_null,
        "text_count": f"not {is_null} and {cast_field_sql('field', 'double')} is null",
        "integer_count": f"{cast_field_sql('field', 'bigint')} is not null",
    }
    # Aggregate before joining the headers. The join also drops lines whose field count differs from the header's.
    join_keys = ["file_name", "width", "position"]
    file_counts_df = fields_df.groupBy(*join_keys).agg(
        *(
            expr(f"count_if({condition}) as {name}")
            for name, condition in count_conditions.items()
        )
    )
    names_df = headers_df.selectExpr(
        "*",
        "size(column_names) as width",
        "posexplode(column_names) as (position, column_name)",
    )
    column_counts_df = (
        file_counts_df.join(names_df, join_keys)
        .groupBy("column_name")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    type_sql = "case when text_count > 0 then 'string' when integer_count = field_count then 'bigint' else 'double' end"
    return column_counts_df.selectExpr(
        "column_name",
        f"{type_sql} as inferred_type",
        "field_count",
        "null_count",
        "text_count",
    )

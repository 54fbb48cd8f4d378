"""Read input tables from Parquet, or from CSV with a header and one record per line."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelwarden.functions.csv_fields import NULL_MARKERS, is_null_sql
from modelwarden.functions.values import text_sql
from modelwarden.sources import files
from modelwarden.sources.schemas import (
    EVENT_TIME_COLUMN,
    TABLE_SCHEMAS,
    NON_FEATURE_COLUMNS,
)

CSV_OPTIONS = {"header": True, "escape": '"', "mode": "FAILFAST"}


class MissingInput(ValueError):
    """Raised when an input table or required column is missing."""


@dataclass(frozen=True)
class Source:
    """A transaction or identity source with custom feature columns instead of the declared ones.

    `renames` maps the source's key, label and event time columns to `transaction_id`, `is_fraud` and
    `transaction_dt`. A CSV column is inferred as numeric if all its values are numbers or null, and as
    categorical otherwise. Transactions without a `stream_id` column are assigned to a single stream.
    """

    location: str
    renames: Mapping[str, str] = field(default_factory=dict)


# A folder containing the tables by name, or a mapping of table name to location.
Inputs = str | Mapping[str, str | Source]
# Mapping key of the fallback folder for tables that are not listed explicitly.
TABLE_WILDCARD = "*"


def locate_table(spark: SparkSession, data: Inputs, table: str) -> str | Source:
    if isinstance(data, Mapping):
        if table in data:
            return data[table] if isinstance(data[table], Source) else str(data[table])
        if TABLE_WILDCARD not in data:
            raise MissingInput(f"no location is given for {table}")
        data = data[TABLE_WILDCARD]
    for suffix in (".parquet", ".csv", ""):
        location = f"{str(data).rstrip('/')}/{table}{suffix}"
        if files.exists(spark, location):
            return location
    raise MissingInput(f"{data} holds no {table}, {table}.parquet or {table}.csv")


def has_table(spark: SparkSession, data: Inputs, table: str) -> bool:
    try:
        locate_table(spark, data, table)
    except MissingInput:
        return False
    return True


def is_csv(location: str) -> bool:
    return location.rstrip("/").endswith((".csv", ".csv.gz"))


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str
) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingInput(f"{table} lacks the required columns {', '.join(missing)}")


def read_table(spark: SparkSession, data: Inputs, table: str) -> DataFrame:
    """Read a table and enforce its declared schema, raising `MissingInput` if any columns are missing."""
    location = locate_table(spark, data, table)
    if isinstance(location, Source):
        return _read_custom_source(spark, location, table)
    schema = TABLE_SCHEMAS[table]
    df = _read_raw(spark, location)
    require_columns(df.columns, schema, table)
    if is_csv(location):
        return df.selectExpr(
            *(
                _cast_from_text_sql(name, data_type)
                for name, data_type in schema.items()
            )
        )
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(
            f"cast(`{name}` as {data_type}) as `{name}`"
            for name, data_type in schema.items()
        )
    )


def _read_custom_source(spark: SparkSession, source: Source, table: str) -> DataFrame:
    df, schema = (
        _read_raw(spark, source.location).withColumnsRenamed(dict(source.renames)),
        TABLE_SCHEMAS[table],
    )
    if "stream_id" in schema and "stream_id" not in df.columns:
        df = df.withColumn("stream_id", lit("0"))
    required = {
        name: schema[name]
        for name in (*NON_FEATURE_COLUMNS, EVENT_TIME_COLUMN)
        if name in schema
    }
    require_columns(df.columns, required, table)
    if not is_csv(source.location):
        return df.withColumns(
            {name: col(name).cast(data_type) for name, data_type in required.items()}
        )

    exprs = {name: _number_text_sql(name) for name in df.columns}
    is_numeric_df = df.selectExpr(
        *(
            f"count({text}) = count(try_cast({text} as double))"
            for text in exprs.values()
        )
    )
    inferred = {
        name: "double" if is_numeric else "string"
        for name, is_numeric in zip(exprs, is_numeric_df.first())
    }
    return df.selectExpr(
        *(
            _cast_from_text_sql(name, data_type)
            for name, data_type in (inferred | required).items()
        )
    )


def _read_raw(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.csv(location, **CSV_OPTIONS)
        if is_csv(location)
        else spark.read.parquet(location)
    )


def _number_text_sql(column: str) -> str:
    """Build SQL that replaces null markers with null. Matching is case-insensitive for numeric columns."""
    return f"if(lower(`{column}`) in {tuple(map(str.lower, NULL_MARKERS))}, null, `{column}`)"


def _cast_from_text_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column, preserving its name and failing on the first invalid value."""
    if data_type == "string":
        return f"if({is_null_sql(f'`{column}`')}, null, `{column}`) as `{column}`"
    text = _number_text_sql(column)
    # Tools that store nullable integers as doubles write them as `1.0`.
    value = (
        rf"regexp_replace({text}, r'\.0+$', '')"
        if data_type in ("int", "bigint")
        else text
    )
    error_sql = f"""raise_error({text_sql(column)} || ' holds "' || {text} || '", which is no {data_type}')"""
    return f"if({text} is null, null, coalesce(try_cast({value} as {data_type}), {error_sql})) as `{column}`"

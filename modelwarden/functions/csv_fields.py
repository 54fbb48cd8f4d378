"""SQL expressions for strict parsing of the CSV exports.

Spark's built-in CSV reader tolerates malformed quotes and parses `1d`, `+1` or `Infinity` as numbers.
Such lines must be quarantined, so exports are parsed with regular expressions instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = "-?[0-9]++"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+",
}


def build_record_pattern(data_types: Iterable[str]) -> str:
    """Build a regex for a line with one field per data type. Numeric fields must be valid numbers or null markers."""

    def build_field_pattern(data_type: str) -> str:
        if data_type not in _NUMERIC_PATTERNS:
            return f"(?:{_FIELD_PATTERN})"
        alternatives = "|".join([_NUMERIC_PATTERNS[data_type], *NULL_MARKERS])
        return f'(?:{alternatives}|"(?:{alternatives})")'

    return rf"\A{','.join(map(build_field_pattern, data_types))}\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, unquote)
    )


def is_null_sql(field_expr: str) -> str:
    return f"({field_expr} in {NULL_MARKERS})"


def cast_field_sql(field_expr: str, data_type: str) -> str:
    """Build SQL that casts a field to the numeric `data_type`. Null markers and invalid numbers become null."""
    cast_expr = f"try_cast({field_expr} as {data_type})"
    is_finite = f"abs({cast_expr}) < double('inf')" if data_type == "double" else "true"
    return rf"if({field_expr} rlike r'\A{_NUMERIC_PATTERNS[data_type]}\z', if({is_finite}, {cast_expr}, null), null)"

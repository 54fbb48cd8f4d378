"""Helper expressions for missing values, categories and SQL literals.

Expressions applied to many columns of a wide table are built as SQL strings, which take a single
JVM call instead of several per column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, array_sort, col, explode, expr

# Placeholder category for null strings.
UNKNOWN = "UNKNOWN"

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def double_sql(value: float) -> str:
    return f"({float(value)!r}D)"


def double_array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double_sql, values))})"


def text_sql(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(column: str) -> str:
    """Build SQL that casts the column to double, replacing NaN with null."""
    return f"nanvl(cast(`{column}` as double), null)"


def to_numeric(column: str) -> Column:
    return expr(f"{number_sql(column)} as `{column}`")


def to_numeric_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, replacing NaN with null."""
    return expr(f"cast(array({', '.join(map(number_sql, columns))}) as array<double>)")


def fill_null_category(column: str) -> Column:
    return expr(f"coalesce(`{column}`, '{UNKNOWN}')")


def floor_div(column: str, divisor: int) -> Column:
    """Floor-divide using integer arithmetic only. Negative values also round down."""
    return expr(f"(`{column}` - pmod(`{column}`, {divisor})) div {divisor}")


def explode_literals(values: Iterable[int]) -> Column:
    """Explode a short list of literals into one row per value."""
    return explode(expr(f"array({', '.join(map(str, values))})"))


def texts(values: Iterable[str]) -> Column:
    return expr(f"cast(array({', '.join(map(text_sql, values))}) as array<string>)")


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by the 0-based index in `index_col`."""
    return texts(names)[col(index_col).cast("int")]


def join_sorted_names(names: Column | str) -> Column:
    """Sort an array of names and join it into a comma-separated string."""
    return array_join(array_sort(names), ", ")

"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from modelwarden.kernels.models import MODEL_STRUCT
from modelwarden.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = {
        name: _ARROW_TYPES.get(dtype) or MODEL_STRUCT.field(name).type
        for name, dtype in TABLE_SCHEMAS[table_name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(schema))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_rows(folder: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        table_path = Path(folder, f"{table_name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_name)
    return connection


def to_records(data) -> list[dict]:
    """Convert a DataFrame, DuckDB relation, Arrow table or Parquet directory to a list of dicts."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    elif isinstance(data, duckdb.DuckDBPyRelation):
        data = data.to_arrow_table()
    elif isinstance(data, Path | str):
        data = pq.read_table(data)
    return data.to_pylist() if isinstance(data, pa.Table) else list(data)


def select_columns(rows: Iterable[Mapping], columns: Iterable[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def _sort_key(row: dict) -> str:
    def normalize_floats(value):
        if isinstance(value, list):
            return [normalize_floats(element) for element in value]
        return f"{value + 0.0:.5g}" if isinstance(value, float) else value

    exact_values = [
        value for value in row.values() if not isinstance(value, float | list)
    ]
    return repr((exact_values, normalize_floats(list(row.values()))))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row) and _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"

"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa

from tonewatch.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in tables:
            path = table_path(data_dir, table)
            if Path(path).exists():
                files = f"{path}/*.parquet" if Path(path).is_dir() else path
                conn.read_parquet(files).create_view(table)
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point summation error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, _type_name(column.type)) for column in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    arrays = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    non_float_cols = [
        column.name for column in table.schema if not pa.types.is_floating(column.type)
    ]
    sort_cols = non_float_cols + [
        name for name in table.column_names if name not in non_float_cols
    ]
    rows = pa.table(arrays, table.column_names).to_pylist()
    return sorted(rows, key=lambda row: [repr(row[name]) for name in sort_cols])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

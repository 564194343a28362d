"""Helpers for comparing a query result against reference SQL run by DuckDB on the same data."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(result: pa.Table, sql: str, folder: str) -> None:
    """Assert that columns and rows match the output of ``sql``, ignoring row order and floating-point error."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = sorted((tuple(row.values()) for row in result.to_pylist()), key=_sort_key)
    assert result.column_names == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"

"""Helpers for collecting query results and comparing them with each other or with reference SQL."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tellerlake import plain_sql

_JSON_COLUMNS = {"payload_before", "payload_after", "labels"}


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder: Path | str, name: str) -> pa.Table:
    """Run the named reference SQL statement and return its result."""
    return run_sql(folder, plain_sql.build_statement(name))


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the selected columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*column_values), key=_sort_key)


def sorted_values(result: DataFrame | pa.Table, column: str) -> list:
    """Return the sorted values of a column."""
    return [value for (value,) in sorted_rows(result, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and small float differences."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))


def _normalize_value(column_name: str, value):
    if isinstance(value, list):
        return [_normalize_value(column_name, element) for element in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column_name in _JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]

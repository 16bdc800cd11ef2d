"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from quadloom.sources.tables import SCHEMAS


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(tables_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_rows_equal(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert rows are equal, with floats within ``tolerance``. Rows pair up by non-float values."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        for a, b in zip(actual_row, expected_row):
            use_tolerance = isinstance(a, float) and b is not None
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if use_tolerance
                else a == b
            )
            assert is_equal, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]

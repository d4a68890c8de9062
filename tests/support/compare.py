"""Compare a DataFrame with expected rows or a DuckDB query result, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import INPUT_TABLES

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates."""
    actual_rows = _sort_rows(actual_df.collect())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query over the same tables."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPE_NAMES.get(name, name)
        for name in (str(t).lower() for t in expected.types)
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types))
    assert_rows(actual_df, expected.fetchall())

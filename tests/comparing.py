"""Helpers for comparing a job's output with a DuckDB reference query over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect(config={"threads": 4})
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, so rounding errors do not affect the order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the query result."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"got {df.dtypes}, expected types {expected_types}"
        assert_same_rows(df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

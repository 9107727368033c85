"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from funnelboard.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted deterministically with nulls first."""
    return _sort_rows(map(tuple, df.collect()))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the DuckDB result in column names, column order, data types and rows."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"columns are {actual.dtypes}, expected {expected_dtypes}"
        assert_same_rows(collect_sorted(actual), expected.fetchall(), data_dir)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], label: str = "result"
) -> None:
    """Assert that the rows match regardless of order, comparing doubles with a relative tolerance of 1e-12."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    if len(actual) == len(expected) and all(
        all(map(_values_match, *pair)) for pair in zip(actual, expected)
    ):
        return
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    count_message = f"{label}: {len(actual)} rows, expected {len(expected)}"
    raise AssertionError(
        f"{count_message}\nsurplus: {list(unexpected)[:4]}\nmissing: {list(missing)[:4]}"
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        same_sign = math.copysign(1, actual) == math.copysign(1, expected)
        return same_sign and math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)

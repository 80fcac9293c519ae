"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return [_sort_key(element) for element in value]
    return value is None, f"{value + 0.0:.6e}" if isinstance(value, float) else value


def _close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert [pair for pair in zip(actual_rows, expected_rows) if not _close(*pair)][
        :3
    ] == []
    assert len(actual_rows) == len(expected_rows)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        type_names = [str(data_type).lower() for data_type in expected.types]
        assert actual.dtypes == list(
            zip(
                expected.columns,
                [SPARK_TYPE_NAMES.get(name, name) for name in type_names],
            )
        )
        assert_rows_equal(actual, expected.fetchall())

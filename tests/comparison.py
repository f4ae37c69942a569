"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from omicweave.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus: {actual_rows[len(expected_rows):][:3]}, lacking: {expected_rows[len(actual_rows):][:3]}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected

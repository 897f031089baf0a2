"""Assertions that compare results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fundcast import schemas


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} in place of {expected_row}"


def assert_matches_sql(
    result_df: DataFrame,
    query: str,
    data_dir: str,
    tables: Iterable[str] = schemas.TABLES,
) -> None:
    """Assert that the columns and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        relation = connection.sql(query)
        assert result_df.columns == list(relation.columns)
        assert_same_rows(result_df, relation.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, dict) else row for row in collected)
    return sorted(map(tuple, values), key=_row_sort_key)


def _row_sort_key(row: Sequence) -> list:
    """Build a sort key with floats last, so that rounding errors rarely reorder rows."""
    return [
        _value_sort_key(value)
        for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _value_sort_key(value) -> tuple:
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("float", float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return ("list", [_value_sort_key(item) for item in value])
    return (type(value).__name__, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected

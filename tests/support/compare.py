"""Helpers for comparing results as multisets of rows."""

import datetime
import functools
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalise_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _to_naive_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_to_naive_utc(column).to_pylist() for column in result.columns))
    return [tuple(map(_normalise_value, row)) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            matches
        ), f"found {actual_row}, expected {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


@functools.cache
def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement over the tables in `data_dir`. Results are cached, so the tables must not change."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)

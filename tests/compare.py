"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, using Arrow to avoid conversion to Python's local time zone."""
    return _to_tuples(df.toArrow())


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL query result."""
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right

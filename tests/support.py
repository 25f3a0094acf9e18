"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.definitions import build_definition_sql

START = datetime(2024, 1, 1, tzinfo=UTC)


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(**offset)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(map(_normalize_value, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples with datetimes normalized to UTC."""
    return sorted(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )


def _row_sort_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} / {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows as tuples."""
    return _arrow_to_tuples(run_sql(data_dir, query))


def fetch_reference_rows(name: str, data_dir: str, columns: str = "*") -> list[tuple]:
    """Return the rows produced by the reference SQL for `name`."""
    return fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM ({build_definition_sql(name)})"
    )


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that a job's column names and rows match the output of its reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, build_definition_sql(name))
    assert actual.column_names == expected.column_names
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))

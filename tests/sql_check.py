"""Helpers to run a SQL definition in DuckDB and compare a DataFrame with its result."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.sources.dataset import TABLE_DDL

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(dataset: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_DDL:
        connection.read_parquet(f"{dataset}/{name}.parquet").create_view(name)
    return connection


def _normalize_nan(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if value != value else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_nan(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other


def assert_same_result(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    types = [
        _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types)), (actual.dtypes, types)
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected.to_arrow_table())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"

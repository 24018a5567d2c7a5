"""Helpers for comparing Spark results against DuckDB and inspecting Spark query plans."""

import math
import os
import re
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from channelmart.schemas import INPUT_TABLES
from channelmart.sources.datasets import table_path

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            conn.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows (in any order) match the DuckDB query, and return the row count."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scans(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Scan ", physical_plan(df), re.MULTILINE))


def shuffled_columns(df: DataFrame) -> set[str]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", physical_plan(df), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]

"""Helpers for comparing query results against DuckDB SQL and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the landing directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(landing_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def rows_of(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect a result as tuples, normalizing timestamps to naive UTC."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else pa.table(result.arrow())
    )
    return list(
        zip(
            *[
                [_to_naive_utc(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"\n   got {row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, landing_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query over the landing directory."""
    with connect(landing_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower().replace(" ", ""))
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(rows_of(result_df), rows_of(expected))


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other

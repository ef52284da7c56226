"""Helpers for comparing Spark results with DuckDB results and plain Python rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_rows(result: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in result.collect()]


def tuples_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(result: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in columns]
        floats = [value for value in values if isinstance(value, float)]
        return repr([0.0 if isinstance(value, float) else value for value in values]), [
            f"{v:.9e}" for v in floats
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    columns = result.columns
    actual = sorted(collect_rows(result), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            values_equal(actual_row[name], expected_row[name]) for name in columns
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        result.schema.simpleString() == expected_schema
    ), f"\n got    {result.schema.simpleString()}\n wanted {expected_schema}"
    assert_same_rows(result, expected.to_pylist())

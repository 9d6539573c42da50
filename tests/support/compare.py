"""Helpers for comparing job output with independently computed results."""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sitelabels.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB SQL query over the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only the given columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing rounding error in doubles only."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def read_and_verify_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a table as plain Parquet and verify that Spark and PyArrow return the same row count."""
    df = spark.read.parquet(table_dir)
    assert pq.read_table(table_dir).num_rows == df.count()
    return df


def read_json_lines(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(directory).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the final plan if the DataFrame has been collected, else the initial plan."""
    with redirect_stdout(io.StringIO()) as captured_stdout:
        df.explain()
    return captured_stdout.getvalue()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point rounding cannot reorder rows."""
    exact_key = tuple(
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )
    return exact_key, tuple(value for value in row if isinstance(value, float))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted

"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import io
import math
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# stdout is shared across threads, so only one thread may capture it at a time.
_CAPTURE_LOCK = threading.Lock()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, and NaN equals NaN."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(left, right):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{len(left)} rows against {len(right)}; first difference:\n  got    {got}\n  wanted {wanted}"
    assert len(left) == len(
        right
    ), f"unmatched rows: {(left[len(right) :] or right[len(left) :])[:3]}"


def read_output_rows(
    spark: SparkSession, out_dir: str, table: str, *columns: str
) -> list[tuple]:
    """Read the given columns from a job's Parquet output table and collect all rows."""
    return collect_rows(spark.read.parquet(f"{out_dir}/{table}").select(*columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the full physical plan. Once the DataFrame has been collected, this is the executed plan."""
    with _CAPTURE_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, base types and rows match the DuckDB query result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} against {_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("<", "[").split("[")[0])
        for field in table.schema
    ]


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact, rounded


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

"""Helpers for comparing results with their reference SQL definitions."""

import csv
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linefill.definitions import build_definition_sql
from linefill.sources.tables import SCHEMAS


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS.keys() - {"file_ranges"}:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, input_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` and return the result as an Arrow table."""
    return connect(input_dir).sql(build_definition_sql(name)).to_arrow_table()


def collect_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_by_key(df: DataFrame, key: str, *exprs: str) -> dict:
    """Collect SQL expressions into a dict by unique ``key``. Values are scalars for one expression, otherwise tuples."""
    rows = collect_tuples(df.selectExpr(key, *exprs))
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(exprs) == 1 else row[1:] for row in rows}


def list_files(folder: str) -> set[Path]:
    """List all files under a folder recursively."""
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def read_csv_rows(folder: str) -> list[dict]:
    """Read all CSV files under a folder with the standard library reader, in path order."""
    files = sorted(Path(folder.removeprefix("file:")).rglob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(io.StringIO(file.read_bytes().decode(), newline=""))
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error caused by summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(
    result: pa.Table | DataFrame, name: str, input_dir: str
) -> None:
    """Assert that the result has the same columns and rows as the SQL definition ``name``."""
    expected = run_reference_sql(name, input_dir)
    assert result.schema.names == expected.column_names
    assert_same_rows(collect_tuples(result), collect_tuples(expected))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) if isinstance(value, str) else str(value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

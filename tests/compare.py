"""Helpers for order-insensitive comparison of Spark results with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sparkspread.sources.outputs import OutputFolder

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors rarely affect the order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return found == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def read_exported_lines(outputs: OutputFolder, name: str) -> list[str]:
    """Return a CSV export's common header, followed by the data lines of its part files in file name order."""
    export_dir = Path(outputs.location(f"{name}_csv"))
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(export_dir.glob("*.csv"))
    ]
    (header,) = {lines[0] for lines in parts}
    return [header, *(line for lines in parts for line in lines[1:])]

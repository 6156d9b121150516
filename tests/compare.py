"""Compare Spark results with DuckDB query results, and with each other, as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, snapshot: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(snapshot).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with floats last, so rounding errors in sums do not change how rows are paired."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, [isinstance(value, float) for value in row], float_keys


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, snapshot: str) -> None:
    """Assert that ``result_df`` has the same column names, column order, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, snapshot)
    actual_columns, expected_columns = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    try:
        assert_same_rows(collect_rows(actual), collect_rows(expected))
    except AssertionError as error:
        error.add_note(f"on {snapshot}")
        raise

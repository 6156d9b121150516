"""Builders for small test rows, DataFrames and landing files. All orders, customers and files are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import Lake, schemas
from orderlake.operators.ingest import with_file_name
from orderlake.operators.summaries import summarize
from orderlake.plans.gold import read_summaries
from orderlake.sources.landing import HEADER
from tests.compare import assert_same_rows, collect_rows

MONDAY, TUESDAY, WEDNESDAY = (datetime(2031, 3, day, 6) for day in (10, 11, 12))

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "3g",
    "spark.sql.shuffle.partitions": "8",
    # Tests run thousands of tiny jobs, so fast JIT compilation and codegen caching matter most.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def record(**overrides: object) -> dict:
    """Build a landed record from valid defaults, with ``overrides`` applied."""
    defaults = {
        "order_id": "A1",
        "customer_id": "K1",
        "order_date": "2031-03-05",
        "product_category": "Tools",
        "region": "North",
        "quantity": 2,
        "unit_price": 10.0,
        "order_status": "Shipped",
        "last_updated_at": "2031-03-05 09:00:00",
        "batch_id": "B-1",
        "source_file_path": "/in/a.csv",
    }
    return defaults | overrides


def line(**overrides: object) -> str:
    """Format a ``record`` as a CSV line. Values are written verbatim, without quoting."""
    values = record(**overrides)
    return ",".join(str(values[name]) for name in schemas.RECORD_FIELDS)


def make_silver_row(**overrides: object) -> dict:
    """Build a silver row."""
    row = (
        record(
            order_date=date(2031, 3, 5), source_file="a.csv", etl_processed_at=MONDAY
        )
        | overrides
    )
    return {"total_amount": row["quantity"] * row["unit_price"]} | row


def entry(file_name: str, **overrides: object) -> dict:
    """Build a ledger row."""
    return {
        "file_name": file_name,
        "batch_id": "B-1",
        "processed_at": MONDAY,
        "status": "SUCCESS",
    } | overrides


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_records_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return with_file_name(make_df(spark, schemas.LANDING_ORDERS, rows))


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.SILVER, rows)


def make_lines_df(
    spark: SparkSession, lines_by_path: Mapping[str, list[str]]
) -> DataFrame:
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, schemas.LANDING_LINES, rows)


def upload(
    lake: Lake,
    file_name: str,
    *lines: str,
    header: str | None = HEADER,
    ending: str = "\n",
) -> Path:
    """Write a CSV file to the lake's landing directory."""
    path = Path(lake.landing.location.path) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            text + ending for text in (lines if header is None else (header, *lines))
        ).encode()
    )
    return path


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, preserving row order."""
    return [value for (value,) in collect_rows(df.select(column))]


def get_file_stats(directory: str) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every path under a directory, to detect writes."""
    return {
        str(path): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
    }


def assert_summaries_current(lake: Lake) -> None:
    assert_same_rows(read_summaries(lake), summarize(lake.silver.read()))


def assert_same_lakes(actual: Lake, expected: Lake) -> None:
    for actual_table, expected_table in zip(
        actual.loaded_tables, expected.loaded_tables
    ):
        assert_same_rows(
            actual_table.read().drop("source_file_path"),
            expected_table.read().drop("source_file_path"),
        )


class Crash(Exception):
    """Simulated application crash."""


def crash_after(last_step: str) -> Callable[[str], None]:
    def listener(step: str) -> None:
        if step == last_step:
            raise Crash(step)

    return listener


def run_with_crash_after_each_step(job: Callable[..., DataFrame]) -> list[tuple]:
    """Crash and restart the job after each step until it completes, and return its final report."""
    completed_steps = []

    def inject_crash(step: str) -> None:
        assert step not in completed_steps
        completed_steps.append(step)
        raise Crash

    while True:
        try:
            report = collect_rows(job(on_step=inject_crash))
        except Crash:
            continue
        assert completed_steps
        return report


def assert_changes_nothing(lake: Lake, job: Callable[[], DataFrame]) -> None:
    stats_before = [get_file_stats(table.location.path) for table in lake.loaded_tables]
    job()
    assert [
        get_file_stats(table.location.path) for table in lake.loaded_tables
    ] == stats_before

"""Queries that run the load and its write steps on a scratch lake restored from a snapshot."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.functions.dates import time_literal
from orderlake.operators import ingest, load_audits
from orderlake.operators.skew import lookup
from orderlake.operators.unions import union_all
from orderlake.plans.audit import key_figures, run_audit
from orderlake.plans.gold import SUMMARIES_STEP, ensure_summaries, read_summaries
from orderlake.plans.load import append_if_not_empty, load_new_files
from orderlake.queries import records
from orderlake.queries.common import (
    CSV_RECORDS_SQL,
    LANDED_CSV_SQL,
    NEW_SILVER_ROWS_SQL,
    RUN_TIME,
    RUN_TIME_SQL,
    validated_records_sql,
    silver_rows_sql,
    summaries_sql,
    unprocessed_records_sql,
)
from orderlake.session import run_concurrently
from orderlake.sources.catalog import register_tables
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize
from orderlake.sources.snapshot import open_snapshot
from orderlake.sources.table import Table

ALL_LAKE_PARTS = ("landing", "silver", "quarantine", "ledger")
WEEKLY_RUN_TIMES = (
    datetime(2025, 12, 8),
    datetime(2025, 12, 15),
    datetime(2025, 12, 22),
)

NEW_CSV_RECORDS_SQL = unprocessed_records_sql(CSV_RECORDS_SQL)
LOADED_SILVER_SQL = (
    f"FROM silver_orders UNION ALL FROM ({silver_rows_sql(NEW_CSV_RECORDS_SQL)})"
)
LOADED_LAKE_SQL = f"""
WITH silver AS ({LOADED_SILVER_SQL}),
quarantine AS (
    SELECT file_name FROM quarantine_orders
    UNION ALL SELECT file_name FROM ({validated_records_sql(NEW_CSV_RECORDS_SQL)}) WHERE error_reason <> ''
),
ledger AS (
    SELECT file_name, batch_id FROM processed_files
    UNION ALL SELECT DISTINCT file_name, batch_id FROM ({NEW_CSV_RECORDS_SQL})
),
gold AS ({summaries_sql("FROM silver")})
"""


def _build_loaded_lake(
    spark: SparkSession, sf_dir: str, parts: Sequence[str] = ALL_LAKE_PARTS
) -> Lake:
    """Restore a lake and run the load. Snapshots have no summaries, so build them even if there are no new files."""
    lake = open_snapshot(spark, sf_dir).restore(*parts)
    load_new_files(lake, RUN_TIME)
    ensure_summaries(lake)
    return lake


def landing_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all landing CSV records as parsed by the load, with their source file names."""
    return (
        open_snapshot(spark, sf_dir)
        .restore("landing")
        .landing.records()
        .drop("source_file_path")
    )


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files not yet in the ledger and return the resulting silver table."""
    return _build_loaded_lake(spark, sf_dir).silver.read()


LOAD_COUNTS_SQL = f"""
SELECT count(*) AS new_rows, count(*) FILTER (error_reason = '') AS accepted_rows,
    count(*) FILTER (error_reason <> '') AS rejected_rows
FROM ({validated_records_sql(NEW_CSV_RECORDS_SQL)})
"""


def incremental_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files not yet in the ledger and return the new, accepted and rejected row counts."""
    reports = load_new_files(
        open_snapshot(spark, sf_dir).restore(*ALL_LAKE_PARTS), RUN_TIME
    )
    counts = {
        name: sum(getattr(r, name) for r in reports)
        for name in ("new_rows", "accepted_rows", "rejected_rows")
    }
    return spark.range(1, numPartitions=1).select(
        [lit(n).cast("long").alias(name) for name, n in counts.items()]
    )


FIRST_SUMMARIES_SQL = summaries_sql(silver_rows_sql(CSV_RECORDS_SQL))


def first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an initial load from the landing folder into an empty lake and return the three summary tables."""
    return read_summaries(_build_loaded_lake(spark, sf_dir, ["landing"]))


WEEKLY_LOADS_SQL = f"""
WITH taken AS (
    SELECT *, CASE
        WHEN uploaded_at < TIMESTAMP '2025-12-08' THEN TIMESTAMP '2025-12-08'
        WHEN uploaded_at < TIMESTAMP '2025-12-15' THEN TIMESTAMP '2025-12-15'
        WHEN uploaded_at < TIMESTAMP '2025-12-22' THEN TIMESTAMP '2025-12-22'
        ELSE {RUN_TIME_SQL} END AS run_time
    FROM ({validated_records_sql(LANDED_CSV_SQL)}) LEFT JOIN landing_files USING (file_path)
    QUALIFY run_time = min(run_time) OVER (PARTITION BY file_name)
)
SELECT file_name AS source_file, batch_id, count(*) AS row_count, sum(total_amount) AS total_sales,
    min(run_time) AS first_processed_time, max(run_time) AS last_processed_time
FROM taken WHERE error_reason = '' GROUP BY ALL
"""


def successive_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay uploads in arrival order as weekly loads, followed by a final load for the remaining files.

    Loaded files remain in landing. Returns silver row counts, sales and processing times per file and batch.
    """
    snapshot = open_snapshot(spark, sf_dir)
    lake = snapshot.restore()
    run_times = (*WEEKLY_RUN_TIMES, RUN_TIME)
    eligible_runs = [
        when(col("uploaded_at") < time_literal(cutoff), i)
        for i, cutoff in enumerate(WEEKLY_RUN_TIMES)
    ]
    first_run_index = coalesce(*eligible_runs, lit(len(WEEKLY_RUN_TIMES)))
    lines_df = snapshot.lines()
    uploads_df = lookup(lines_df, snapshot.listing(), "file_path", how="left")
    for i, run_time in enumerate(run_times):
        lake.landing.upload(
            uploads_df.filter(first_run_index == i).select(lines_df.columns)
        )
        load_new_files(lake, run_time)
    return load_audits.profile_batches(lake.silver.read()).drop(
        "total_quantity", "min_order_date", "max_order_date"
    )


UNTOUCHED_TABLES_SQL = f"""{LOADED_LAKE_SQL}
SELECT table_name, row_count AS rows_before, row_count AS rows_after, false AS rewritten
FROM (
    SELECT 'silver' AS table_name, count(*) AS row_count FROM silver
    UNION ALL SELECT 'quarantine', count(*) FROM quarantine
    UNION ALL SELECT 'processed_files', count(*) FROM ledger
    UNION ALL SELECT 'daily_sales_summary', count(*) FROM gold WHERE summary = 'daily'
    UNION ALL SELECT 'region_sales_summary', count(*) FROM gold WHERE summary = 'region'
    UNION ALL SELECT 'category_sales_summary', count(*) FROM gold WHERE summary = 'category'
)
"""


def noop_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check idempotency by rerunning the load a day later and comparing each table's row count and data files."""
    lake = _build_loaded_lake(spark, sf_dir)
    before_df = materialize(_get_table_states(lake)).toDF(
        "table_name", "rows_before", "files_before"
    )
    load_new_files(lake, RUN_TIME + timedelta(days=1))
    after_df = _get_table_states(lake).toDF("table_name", "rows_after", "files_after")
    is_rewritten = (~col("files_before").eqNullSafe(col("files_after"))).alias(
        "rewritten"
    )
    return before_df.join(after_df, "table_name").select(
        "table_name", "rows_before", "rows_after", is_rewritten
    )


def _get_table_states(lake: Lake) -> DataFrame:
    """Return each table's ``row_count`` and a ``files`` checksum of its file paths, sizes and modification times."""

    def get_state(table: Table) -> DataFrame:
        count_df = table.read().agg(F.count("*").alias("row_count"))
        hash_df = table.data_files().agg(
            bit_xor(xxhash64("path", "length", "modificationTime")).alias("files")
        )
        return count_df.unionByName(hash_df, allowMissingColumns=True).withColumn(
            "table_name", lit(table.name)
        )

    states_df = union_all(
        run_concurrently(
            lake.spark, [partial(get_state, table) for table in lake.loaded_tables]
        )
    )
    return states_df.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"), F.max("files").alias("files")
    )


LOADED_FILES_SQL = f"""{LOADED_LAKE_SQL}
SELECT file_name, count(*) FILTER (origin = 'silver') AS silver_rows,
    count(*) FILTER (origin = 'quarantine') AS quarantine_rows, count(*) FILTER (origin = 'ledger') AS ledger_rows,
    sum(total_amount) AS total_sales
FROM (
    SELECT source_file AS file_name, 'silver' AS origin, total_amount FROM silver
    UNION ALL SELECT file_name, 'quarantine', NULL FROM quarantine
    UNION ALL SELECT file_name, 'ledger', NULL FROM ledger
) GROUP BY file_name
"""


class _SimulatedFailure(Exception):
    """Raised to interrupt a load between two write steps."""


def load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test recovery by injecting a failure after each of the first three writes, then running the load to completion.

    Returns per-file row counts in silver, quarantine and the ledger, which match those of an uninterrupted run.
    """

    def inject_failure(failure_step: str, step: str) -> None:
        if step == failure_step:
            raise _SimulatedFailure

    lake = open_snapshot(spark, sf_dir).restore(*ALL_LAKE_PARTS)
    for failure_step in ("append_quarantine", "append_silver", SUMMARIES_STEP):
        with suppress(_SimulatedFailure):
            load_new_files(
                lake, RUN_TIME, on_step=partial(inject_failure, failure_step)
            )
    load_new_files(lake, RUN_TIME)
    counts_df = load_audits.count_rows_by_file(
        lake.silver.read(), quarantine=lake.quarantine.read(), ledger=lake.ledger.read()
    )
    return counts_df.drop("loaded_twice")


AUDIT_METRICS_SQL = f"""{LOADED_LAKE_SQL}
SELECT 'total_silver_records' AS check_name, count(*) AS check_value FROM silver
UNION ALL SELECT 'total_processed_files', count(DISTINCT file_name) FROM ledger
UNION ALL SELECT 'amount_mismatches', count(*) FROM silver WHERE total_amount <> quantity * unit_price
UNION ALL SELECT 'files_missing_from_ledger', count(*)
    FROM (SELECT source_file FROM silver EXCEPT SELECT file_name FROM ledger)
UNION ALL SELECT 'files_missing_from_silver', count(*)
    FROM (SELECT file_name FROM ledger EXCEPT SELECT source_file FROM silver)
UNION ALL SELECT 'summary_groups_differing', 0
"""


def load_and_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the load, register the tables, generate all standard reports and return the six key audit metrics."""
    return key_figures(run_audit(_build_loaded_lake(spark, sf_dir)))


PUBLISHED_DATES_SQL = f"""
WITH report AS ({LOAD_COUNTS_SQL})
SELECT order_date, coalesce(any_value(earlier), 0) AS rows_before, count(*) AS rows_after, count(*) AS summary_orders,
    (SELECT count(*) FROM ({CSV_RECORDS_SQL})) AS landing_rows, (SELECT new_rows FROM report) AS unprocessed_rows,
    (SELECT accepted_rows FROM report) AS valid_rows, (SELECT rejected_rows FROM report) AS invalid_rows
FROM ({LOADED_SILVER_SQL})
LEFT JOIN (SELECT order_date, count(*) AS earlier FROM silver_orders GROUP BY ALL) USING (order_date)
GROUP BY order_date
"""


def load_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load into catalog tables and return per-date SQL row counts before and after, with the load metrics."""
    lake = open_snapshot(spark, sf_dir).restore(*ALL_LAKE_PARTS)
    database = f"rehearsal_{uuid.uuid4().hex}"
    ensure_summaries(lake)
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        args={"folder": (lake.root / database).qualified()},
    )

    def count_rows_by_date(alias: str) -> DataFrame:
        return spark.sql(
            f"SELECT order_date, count(*) AS {alias} FROM {database}.silver GROUP BY order_date"
        )

    try:
        register_tables(lake, database)
        before_df = materialize(count_rows_by_date("rows_before"))
        (report,) = load_new_files(lake, RUN_TIME, count_landing=True)
        summary_df = spark.sql(
            f"SELECT order_date, total_orders AS summary_orders FROM {database}.daily_sales_summary"
        )
        after_df = materialize(
            count_rows_by_date("rows_after").join(summary_df, "order_date", "left")
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    counts = {
        "landing_rows": report.landing_rows,
        "unprocessed_rows": report.new_rows,
        "valid_rows": report.accepted_rows,
        "invalid_rows": report.rejected_rows,
    }
    return after_df.join(before_df, "order_date", "left").select(
        "order_date",
        zeroifnull("rows_before").alias("rows_before"),
        "rows_after",
        "summary_orders",
        *[lit(count).cast("long").alias(name) for name, count in counts.items()],
    )


APPENDED_QUARANTINE_SQL = f"""
FROM quarantine_orders
UNION ALL BY NAME SELECT *, {RUN_TIME_SQL} AS etl_processed_at FROM ({records.INVALID_ROWS_SQL})
"""


def quarantine_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the invalid new records to the quarantine table and read it back."""
    quarantine = open_snapshot(spark, sf_dir).restore("quarantine").quarantine
    append_if_not_empty(
        quarantine,
        ingest.quarantine_rows(records.checked_rows(spark, sf_dir), RUN_TIME),
    )
    return quarantine.read()


APPENDED_DATES_SQL = f"""
SELECT order_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, sum(total_amount) AS sales_after
FROM (SELECT *, false AS added FROM silver_orders UNION ALL SELECT *, true FROM ({NEW_SILVER_ROWS_SQL}))
GROUP BY order_date
"""


def silver_partitioned_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the valid new records to silver and report row count changes per order date partition."""
    snapshot = open_snapshot(spark, sf_dir)
    lake, new_rows_df = run_concurrently(
        spark,
        [
            partial(snapshot.restore, "silver"),
            partial(materialize, records.silver_projection(spark, sf_dir)),
        ],
    )
    if not new_rows_df.isEmpty():
        lake.silver.append(new_rows_df)

    row_count = F.count("*")
    sales = F.sum("total_amount")
    after_df = (
        lake.silver.read()
        .groupBy("order_date")
        .agg(row_count.alias("rows_after"), sales.alias("sales_after"))
    )
    return (
        after_df.join(
            snapshot.silver().groupBy("order_date").agg(row_count.alias("rows_before")),
            "order_date",
            "left",
        )
        .join(
            new_rows_df.groupBy("order_date").agg(row_count.alias("rows_added")),
            "order_date",
            "left",
        )
        .fillna(0, ["rows_before", "rows_added"])
        .select("order_date", "rows_before", "rows_added", "rows_after", "sales_after")
    )


APPENDED_LEDGER_SQL = (
    f"FROM processed_files UNION ALL FROM ({records.LEDGER_ENTRIES_SQL})"
)


def ledger_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append entries for the new files and batches to the ledger and read it back."""
    snapshot = open_snapshot(spark, sf_dir)
    ledger = snapshot.restore("ledger").ledger
    append_if_not_empty(
        ledger,
        ingest.filter_unprocessed(
            ingest.build_ledger_entries(snapshot.records(), RUN_TIME), ledger.read()
        ),
    )
    return ledger.read()


SILVER_HISTORY_SQL = "FROM silver_orders"


def silver_history_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all date partitions of the silver table with the declared schema."""
    return open_snapshot(spark, sf_dir).restore("silver").silver.read()

"""Queries that replay a snapshot's rows through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import read_summaries
from orderlake.queries.common import (
    LANDED_SQL,
    NEW_SILVER_ROWS_SQL,
    RECORD_FIELDS_SQL,
    STATUS_RANK_SQL,
    UPDATE_TIME_SQL,
    validated_records_sql,
)
from orderlake.sources.snapshot import open_snapshot, create_scratch_lake
from orderlake.streaming import aggregates, ingest
from orderlake.streaming.runner import replay


def _read_landing_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return open_snapshot(spark, sf_dir).landed()


# The processing timestamp depends on when the micro-batch runs, so the SQL excludes it.
STREAMED_SILVER_SQL = (
    f"SELECT * EXCLUDE (etl_processed_at) FROM ({NEW_SILVER_ROWS_SQL})"
)


def stream_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the landing records into empty silver and quarantine tables, and return the final silver table."""
    lake = open_snapshot(spark, sf_dir).restore("ledger")
    replay(_read_landing_records(spark, sf_dir), partial(ingest.start_load, lake))
    return lake.silver.read()


# The arrival order of duplicates is nondeterministic, so the SQL excludes the source file path.
DISTINCT_RECORDS_SQL = f"SELECT DISTINCT {RECORD_FIELDS_SQL} FROM landing_orders"


def stream_drop_redelivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stream of landing records within and across files, and return the distinct records."""
    lake = create_scratch_lake(spark)
    replay(
        _read_landing_records(spark, sf_dir),
        partial(ingest.start_distinct_records, lake),
    )
    return lake.distinct_records.read().drop("micro_batch")


def stream_sales_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the three sales summaries from a stream of silver rows, and return the final stored summaries."""
    lake = create_scratch_lake(spark)
    silver_df = open_snapshot(spark, sf_dir).silver()
    sales_df = silver_df.select(
        "order_date", "region", "product_category", "quantity", "total_amount"
    )
    replay(sales_df, partial(aggregates.start_sales_summaries, lake))
    return read_summaries(lake)


HOURLY_REJECTS_SQL = f"""
SELECT date_trunc('hour', uploaded_at) AS upload_hour, count(*) AS total_rows,
    count(*) FILTER (error_reason <> '') AS rejected_rows, rejected_rows / total_rows AS reject_rate,
    10 * rejected_rows > total_rows AS alert
FROM ({validated_records_sql(LANDED_SQL)}) LEFT JOIN landing_files ON file_path = source_file_path GROUP BY upload_hour
"""


def stream_reject_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the reject rate of incoming records by upload hour, and return the final counts and alerts."""
    snapshot = open_snapshot(spark, sf_dir)
    lake = snapshot.restore()
    listing = snapshot.listing()
    replay(
        _read_landing_records(spark, sf_dir),
        partial(aggregates.start_reject_monitor, lake, listing=listing),
    )
    return lake.hourly_rejects.read()


ORDER_STATUSES_SQL = f"""
SELECT order_id, order_status, {UPDATE_TIME_SQL} AS updated_at, count(*) OVER (PARTITION BY order_id) AS record_count
FROM ({validated_records_sql(LANDED_SQL)}) WHERE error_reason = ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, {STATUS_RANK_SQL} DESC) = 1
"""


def stream_current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each order's latest status across out-of-order updates, and return the final table."""
    lake = open_snapshot(spark, sf_dir).restore()
    replay(
        _read_landing_records(spark, sf_dir),
        partial(aggregates.start_order_statuses, lake),
    )
    return aggregates.order_statuses(lake)


HOURLY_UPDATES_SQL = f"""
SELECT date_trunc('hour', {UPDATE_TIME_SQL}) AS window_start, region, count(*) AS update_count,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled_count, sum(total_amount) AS total_sales
FROM silver_orders WHERE window_start IS NOT NULL GROUP BY ALL
"""


def stream_hourly_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate updates, cancellations and sales per region in hourly windows, and return the final windows."""
    lake = create_scratch_lake(spark)
    updates = (
        open_snapshot(spark, sf_dir)
        .silver()
        .select("last_updated_at", "region", "order_status", "total_amount")
    )
    replay(updates, partial(aggregates.start_hourly_updates, lake))
    return lake.hourly_updates.read()

"""Queries for duplicate orders, redelivered files and order versions in a snapshot's silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import duplicates, lateness, order_versions
from orderlake.plans.gold import build_current_orders, merge_current_orders
from orderlake.queries.common import (
    NEW_SILVER_ROWS_SQL,
    RECORD_FIELDS_SQL,
    STATUS_RANK_SQL,
    UPDATE_TIME_SQL,
)
from orderlake.queries.records import silver_projection
from orderlake.sources.snapshot import open_snapshot, create_scratch_lake

REPEATED_ORDERS_SQL = """
SELECT order_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT (customer_id, order_date, product_category, region, quantity, unit_price, order_status,
        last_updated_at)) AS version_count,
    sum(total_amount) AS counted_sales
FROM silver_orders GROUP BY order_id HAVING count(*) > 1
"""


def repeated_order_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders counted more than once in the summaries, distinguishing exact duplicates from updated versions."""
    return duplicates.find_duplicate_orders(open_snapshot(spark, sf_dir).silver())


FILE_RECORDS_SQL = f"""
SELECT source_file, etl_processed_at, dense_rank() OVER (ORDER BY {RECORD_FIELDS_SQL}) AS record FROM silver_orders
"""

REDELIVERED_FILES_SQL = f"""
SELECT source_file, first(source_file) OVER (PARTITION BY content ORDER BY loaded_at, source_file) AS original_file,
    len(content) AS record_count
FROM (
    SELECT source_file, min(etl_processed_at) AS loaded_at, list(DISTINCT record ORDER BY record) AS content
    FROM ({FILE_RECORDS_SQL}) GROUP BY source_file
) QUALIFY source_file <> original_file
"""


def redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's records under a new name, causing double counting."""
    return duplicates.redelivered_files(open_snapshot(spark, sf_dir).silver())


FILE_GROUPS_SQL = f"""
WITH RECURSIVE holdings AS (SELECT DISTINCT source_file, record FROM ({FILE_RECORDS_SQL})),
links AS (SELECT DISTINCT a.source_file, b.source_file AS other FROM holdings a JOIN holdings b USING (record)),
reach AS (
    FROM links
    UNION SELECT reach.source_file, links.other FROM reach JOIN links ON links.source_file = reach.other
)
SELECT source_file, min(other) AS group_file, count(*) AS group_size FROM reach GROUP BY source_file
"""


def overlapping_file_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group files into connected components by shared records, so overlapping exports can be cleaned up together."""
    return duplicates.overlapping_file_groups(open_snapshot(spark, sf_dir).silver())


def _latest_versions_sql(silver_sql: str) -> str:
    return f"""
SELECT order_id, {UPDATE_TIME_SQL} AS updated_at, order_status, customer_id, order_date, product_category, region,
    quantity, unit_price, total_amount
FROM ({silver_sql})
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC, {STATUS_RANK_SQL} DESC, order_status DESC, customer_id DESC,
        order_date DESC, product_category DESC, region DESC, quantity DESC, unit_price DESC, total_amount DESC
)
"""


CURRENT_ORDERS_SQL = _latest_versions_sql(
    f"FROM silver_orders UNION ALL FROM ({NEW_SILVER_ROWS_SQL})"
)


def current_orders_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest version of each silver order, upsert the valid new records and return the resulting table."""
    lake = create_scratch_lake(spark)
    build_current_orders(lake, open_snapshot(spark, sf_dir).silver())
    merge_current_orders(lake, silver_projection(spark, sf_dir))
    return lake.current_orders.read()


STATUS_HISTORY_SQL = f"""
WITH points AS (
    SELECT order_id, {UPDATE_TIME_SQL} AS valid_from, arg_max(order_status, {STATUS_RANK_SQL}) AS order_status
    FROM silver_orders WHERE order_status IN ('Pending', 'Shipped', 'Cancelled') GROUP BY ALL
),
changes AS (
    SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY valid_from) AS previous_status
    FROM points WHERE valid_from IS NOT NULL QUALIFY previous_status IS DISTINCT FROM order_status
)
SELECT order_id, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
    order_status, previous_status
FROM changes
"""


def order_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each order's SCD Type 2 status history, with one validity interval per status change."""
    return order_versions.build_status_history(open_snapshot(spark, sf_dir).silver())


NET_DAILY_SALES_SQL = f"""
SELECT order_date, count(*) AS gross_orders, sum(total_amount) AS gross_sales,
    count(*) FILTER (is_current AND is_cancelled) AS cancelled_orders,
    count(*) FILTER (is_current AND NOT is_cancelled) AS net_orders,
    coalesce(sum(total_amount) FILTER (is_current AND NOT is_cancelled), 0) AS net_sales
FROM (
    SELECT *, order_status IS NOT DISTINCT FROM 'Cancelled' AS is_cancelled, 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY {UPDATE_TIME_SQL} DESC, {STATUS_RANK_SQL} DESC, order_date DESC, total_amount DESC
    ) AS is_current
    FROM silver_orders
) GROUP BY order_date
"""


def net_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily gross and net sales. Net sales use only each order's latest version and exclude cancellations."""
    return order_versions.net_daily_sales(open_snapshot(spark, sf_dir).silver())


OPEN_BACKLOG_SQL = f"""
SELECT region, floor(((SELECT max(etl_processed_at)::DATE FROM silver_orders) - order_date) / 7)::BIGINT AS weeks_open,
    count(*) AS open_orders, sum(total_amount) AS open_sales
FROM ({_latest_versions_sql("FROM silver_orders")}) WHERE order_status = 'Pending' GROUP BY region, weeks_open
"""


def open_order_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize orders still pending as of the last load, by region and age in weeks."""
    silver_df = open_snapshot(spark, sf_dir).silver()
    current_orders_df = order_versions.latest_versions(
        order_versions.to_order_versions(silver_df)
    )
    return order_versions.summarize_open_backlog(
        current_orders_df, lateness.get_last_load_date(silver_df)
    )


CONFLICTING_VERSIONS_SQL = f"""
SELECT order_id, {UPDATE_TIME_SQL} AS updated_at,
    count(DISTINCT (customer_id, order_date, product_category, region, quantity, unit_price, order_status))
        AS version_count,
    min(total_amount) AS least_amount, max(total_amount) AS greatest_amount
FROM silver_orders WHERE updated_at IS NOT NULL GROUP BY ALL HAVING version_count > 1
"""


def conflicting_order_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders that have conflicting versions with the same update timestamp."""
    return duplicates.find_conflicting_versions(open_snapshot(spark, sf_dir).silver())

"""Checks on a snapshot's silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import silver_checks
from orderlake.operators.summaries import to_sales_facts
from orderlake.sources.snapshot import open_snapshot

ALL_RECORDS_SQL = "FROM silver_orders ORDER BY order_date, order_id"


def silver_all_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all silver rows, globally sorted by order date and order ID."""
    return silver_checks.all_records(open_snapshot(spark, sf_dir).silver())


DETAIL_SQL = f"SELECT * EXCLUDE (last_updated_at) {ALL_RECORDS_SQL}"


def silver_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted silver rows without the sender's raw ``last_updated_at`` column."""
    return silver_checks.detail(open_snapshot(spark, sf_dir).silver())


RECORD_COUNT_SQL = "SELECT count(*) AS total_silver_records FROM silver_orders"


def silver_record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver rows, including duplicates."""
    return silver_checks.record_count(open_snapshot(spark, sf_dir).silver())


AMOUNT_MISMATCHES_SQL = """
SELECT order_id, quantity, unit_price, total_amount, quantity * unit_price AS expected_total_amount
FROM silver_orders WHERE total_amount <> expected_total_amount
"""


def amount_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver rows whose total amount differs from quantity times unit price. The result should be empty."""
    return silver_checks.amount_mismatches(open_snapshot(spark, sf_dir).silver())


SALES_BY_STATUS_SQL = """
SELECT order_status, count(*) AS order_count, sum(total_amount) AS total_sales FROM silver_orders GROUP BY ALL
"""


def sales_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate record counts and sales by order status, sorted by count descending."""
    return silver_checks.sales_by_status(
        to_sales_facts(open_snapshot(spark, sf_dir).silver())
    )


SALES_BY_DATE_SQL = """
SELECT order_date, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_sales
FROM silver_orders GROUP BY ALL
"""


def sales_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate record counts, units and sales by order date, directly from silver."""
    return silver_checks.sales_by_date(
        to_sales_facts(open_snapshot(spark, sf_dir).silver())
    )

"""Data quality checks on the silver table: listings, counts and the consistency of stored amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from orderlake.functions.orders import order_amount
from orderlake.operators.skew import sort_with_salt
from orderlake.operators.summaries import sum_measures_by
from orderlake.schemas import SILVER

DETAIL_COLUMNS = tuple(name for name in SILVER.names if name != "last_updated_at")


def all_records(silver: DataFrame) -> DataFrame:
    """Return all rows, sorted by date and then lexicographically by order ID."""
    return sort_with_salt(silver, "order_date", "order_id")


def detail(silver: DataFrame) -> DataFrame:
    """Return ``all_records`` without the source's raw ``last_updated_at`` column."""
    return all_records(silver.select(*DETAIL_COLUMNS))


def record_count(silver: DataFrame) -> DataFrame:
    """Count all rows, including duplicates."""
    return silver.agg(count("*").alias("total_silver_records"))


def amount_mismatches(silver: DataFrame) -> DataFrame:
    """Return rows whose stored amount is not exactly quantity times unit price. NaN is treated as equal to NaN."""
    amounts = silver.select(
        "order_id",
        "quantity",
        "unit_price",
        "total_amount",
        order_amount().alias("expected_total_amount"),
    )
    return amounts.filter(col("total_amount") != col("expected_total_amount"))


def sales_by_status(facts: DataFrame) -> DataFrame:
    """Aggregate order count and sales by status, sorted by descending order count."""
    totals = sum_measures_by(facts, "order_status").withColumnRenamed(
        "total_orders", "order_count"
    )
    return totals.drop("total_quantity").orderBy(
        desc("order_count"), asc_nulls_last("order_status")
    )


def sales_by_date(facts: DataFrame) -> DataFrame:
    """Aggregate order count, quantity and sales by date, sorted by date."""
    return (
        sum_measures_by(facts, "order_date")
        .withColumnRenamed("total_orders", "order_count")
        .orderBy("order_date")
    )

"""Sales reports from a snapshot's silver table. On a lake, the ``top_sales_*`` queries read its stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import sales_reports
from orderlake.operators.summaries import to_sales_facts, summary
from orderlake.sources.snapshot import open_snapshot


def _compute_summary(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return summary(to_sales_facts(open_snapshot(spark, sf_dir).silver()), name)


def _totals_sql(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_sales
FROM silver_orders GROUP BY ALL
"""


def _top_by_sales_sql(totals_sql: str) -> str:
    return f"SELECT * FROM ({totals_sql}) ORDER BY round(total_sales, 2) DESC, 1 NULLS LAST LIMIT 1"


DAILY_SALES_SQL = _totals_sql("order_date")
REGION_SALES_SQL = f"SELECT * EXCLUDE (total_quantity) FROM ({_totals_sql('region')})"
CATEGORY_SALES_SQL = (
    f"SELECT * EXCLUDE (total_quantity) FROM ({_totals_sql('product_category')})"
)


def daily_recomputed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute orders, units and sales per day, sorted by date, for comparison with the stored summary."""
    return sales_reports.sort_summary(_compute_summary(spark, sf_dir, "daily"))


def region_recomputed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute orders and sales per region, highest sales first, for comparison with the stored summary."""
    return sales_reports.sort_summary(_compute_summary(spark, sf_dir, "region"))


def category_recomputed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute orders and sales per category, highest sales first, for comparison with the stored summary."""
    return sales_reports.sort_summary(_compute_summary(spark, sf_dir, "category"))


TOP_DAY_SQL = _top_by_sales_sql(DAILY_SALES_SQL)
TOP_REGION_SQL = _top_by_sales_sql(REGION_SALES_SQL)
TOP_CATEGORY_SQL = _top_by_sales_sql(CATEGORY_SALES_SQL)


def top_sales_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day with the highest sales, breaking ties by earliest date."""
    return sales_reports.get_top_group(open_snapshot(spark, sf_dir).summary("daily"))


def top_sales_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the region with the highest sales."""
    return sales_reports.get_top_group(open_snapshot(spark, sf_dir).summary("region"))


def top_sales_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product category with the highest sales."""
    return sales_reports.get_top_group(open_snapshot(spark, sf_dir).summary("category"))


REGION_CATEGORY_SALES_SQL = _totals_sql("region, product_category")


def region_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate orders, units and sales by region and category."""
    return sales_reports.region_category_sales(
        to_sales_facts(open_snapshot(spark, sf_dir).silver())
    )


SALES_CUBE_SQL = """
SELECT grouping(order_date, region, product_category)::INTEGER AS grouping_level, order_date, region,
    product_category, count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount) AS total_sales, count(DISTINCT customer_id) AS customer_count
FROM silver_orders GROUP BY CUBE (order_date, region, product_category) HAVING count(*) > 0
"""


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales and distinct customers over a cube of date, region and category, with all subtotals."""
    return sales_reports.sales_cube(open_snapshot(spark, sf_dir).silver())


REGIONAL_TREND_SQL = f"""
WITH daily AS ({_totals_sql("region, order_date")})
SELECT today.region, today.order_date, any_value(today.total_sales) AS total_sales,
    sum(past.total_sales) FILTER (today.order_date - past.order_date < 7) AS sales_7d,
    sum(past.total_sales) AS sales_to_date,
    sum(past.total_sales) FILTER (today.order_date - past.order_date = 7) AS week_ago_sales
FROM daily today
JOIN daily past ON past.region IS NOT DISTINCT FROM today.region AND past.order_date <= today.order_date
GROUP BY today.region, today.order_date
"""


def regional_sales_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily sales per region with a 7-day rolling total, a running total and sales from a week earlier."""
    return sales_reports.compute_regional_sales_trend(
        open_snapshot(spark, sf_dir).silver()
    )


TOP_CUSTOMERS_SQL = f"""
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY round(total_sales, 2) DESC, customer_id))::INTEGER AS sales_rank,
    customer_id, total_orders, total_sales
FROM ({_totals_sql("region, customer_id")}) QUALIFY sales_rank <= 10
"""


def top_customers_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by sales in each region."""
    return sales_reports.top_customers_by_region(open_snapshot(spark, sf_dir).silver())

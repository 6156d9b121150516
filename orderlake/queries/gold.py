"""Queries that rebuild, merge, register and report on the gold summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderlake.operators.sales_reports import sort_summary
from orderlake.operators.summaries import summarize
from orderlake.operators.unions import union_all
from orderlake.plans import gold
from orderlake.queries.common import (
    NEW_SILVER_ROWS_SQL,
    RUN_TIME,
    SILVER_SUMMARIES_SQL,
    summaries_sql,
)
from orderlake.queries.records import silver_projection
from orderlake.sources.catalog import register_views
from orderlake.sources.lake import Lake
from orderlake.sources.snapshot import open_snapshot, create_scratch_lake


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the three summary tables from the date-partitioned silver table and read them back."""
    lake = open_snapshot(spark, sf_dir).restore("silver")
    gold.refresh_summaries(lake)
    return gold.read_summaries(lake)


def _build_lake_with_summaries(spark: SparkSession, sf_dir: str) -> Lake:
    lake = create_scratch_lake(spark)
    gold.store_summaries(lake, summarize(open_snapshot(spark, sf_dir).silver()))
    return lake


def gold_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three summary tables directly from the snapshot's silver rows and read them back."""
    return gold.read_summaries(_build_lake_with_summaries(spark, sf_dir))


MERGED_SUMMARIES_SQL = summaries_sql(
    f"FROM silver_orders UNION ALL FROM ({NEW_SILVER_ROWS_SQL})"
)


def gold_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally merge the valid new records into the summary tables and read them back."""
    lake = _build_lake_with_summaries(spark, sf_dir)
    gold.merge_into_summaries(
        lake, silver_projection(spark, sf_dir), run_key=f"{RUN_TIME:%Y%m%dT%H%M%S}"
    )
    return gold.read_summaries(lake)


REGISTERED_TABLES_SQL = """
SELECT 'silver' AS table_name, count(*) AS row_count,
    (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE silver_orders)) AS column_names
FROM silver_orders
UNION ALL SELECT 'processed_files', count(*), 'batch_id,file_name,processed_at,status' FROM processed_files
UNION ALL SELECT 'daily_sales_summary', count(*), 'order_date,total_orders,total_quantity,total_sales'
    FROM (SELECT DISTINCT order_date FROM silver_orders)
UNION ALL SELECT 'region_sales_summary', count(*), 'region,total_orders,total_sales'
    FROM (SELECT DISTINCT region FROM silver_orders)
UNION ALL SELECT 'category_sales_summary', count(*), 'product_category,total_orders,total_sales'
    FROM (SELECT DISTINCT product_category FROM silver_orders)
"""


def catalog_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and register silver, the ledger and the summaries, and return each view's row count and column names."""
    lake = open_snapshot(spark, sf_dir).restore("silver", "ledger")
    gold.refresh_summaries(lake)

    def describe_view(name: str) -> DataFrame:
        view_df = spark.table(name)
        column_names = lit(",".join(sorted(view_df.columns))).alias("column_names")
        return view_df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), column_names
        )

    return union_all(map(describe_view, register_views(lake)))


def _build_stored_report(
    spark: SparkSession, sf_dir: str, summary_name: str
) -> DataFrame:
    lake = create_scratch_lake(spark)
    gold.store_summary(lake, summary_name, open_snapshot(spark, sf_dir).silver())
    return sort_summary(lake.summaries[summary_name].read())


def daily_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write total orders, quantity and sales per day, and return the table sorted by date."""
    return _build_stored_report(spark, sf_dir, "daily")


def region_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write total orders and sales per region, and return the table sorted by sales descending."""
    return _build_stored_report(spark, sf_dir, "region")


def category_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write total orders and sales per product category, and return the table sorted by sales descending."""
    return _build_stored_report(spark, sf_dir, "category")


def gold_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored daily summary sorted by date, falling back to silver if it is missing."""
    return sort_summary(open_snapshot(spark, sf_dir).summary("daily"))


def gold_region_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored region summary sorted by sales descending, falling back to silver if it is missing."""
    return sort_summary(open_snapshot(spark, sf_dir).summary("region"))


def gold_category_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored category summary sorted by sales descending, falling back to silver if it is missing."""
    return sort_summary(open_snapshot(spark, sf_dir).summary("category"))


STORED_REPORTS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY summary ORDER BY group_value) AS by_name,
        row_number() OVER (PARTITION BY summary ORDER BY round(total_sales, 2) DESC, group_value NULLS LAST) AS by_sales
    FROM ({SILVER_SUMMARIES_SQL})
)
SELECT summary AS report, if(summary = 'daily', by_name, by_sales)::INTEGER AS position, group_value, total_orders,
    total_quantity, total_sales
FROM ranked
UNION ALL SELECT 'top_' || replace(summary, 'daily', 'day'), 1, group_value, total_orders, total_quantity, total_sales
FROM ranked WHERE by_sales = 1
"""


def stored_summary_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three summary tables, then query only those for sorted reports and the top day, region and category."""
    lake = _build_lake_with_summaries(spark, sf_dir)
    return union_all(gold.stored_report(lake, report) for report in gold.STORED_REPORTS)

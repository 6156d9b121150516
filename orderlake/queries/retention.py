"""Queries that run the retention jobs on a scratch lake restored from a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from orderlake.operators.skew import lookup
from orderlake.operators.summaries import STACKED_KEY, summarize
from orderlake.operators.unions import union_all
from orderlake.plans.gold import read_summaries, refresh_summaries
from orderlake.plans.load import append_if_not_empty
from orderlake.plans.retention import archive_silver, erase_customers
from orderlake.queries.common import NEW_SILVER_ROWS_SQL, summaries_sql
from orderlake.queries.records import silver_projection
from orderlake.sources.snapshot import open_snapshot

RETAINED_FROM = datetime(2025, 11, 1)

ARCHIVED_SUMMARIES_SQL = f"""
WITH history AS (FROM silver_orders UNION ALL FROM ({NEW_SILVER_ROWS_SQL}))
SELECT whole.*, coalesce(live.total_orders, 0) AS live_rows, whole.total_orders - live_rows AS archived_rows
FROM ({summaries_sql("FROM history")}) whole
LEFT JOIN ({summaries_sql(f"FROM history WHERE order_date >= DATE '{RETAINED_FROM.date()}'")}) live
    ON live.summary = whole.summary AND live.group_value IS NOT DISTINCT FROM whole.group_value
"""


def silver_archival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive old orders, load late rows, archive again, and return the summaries with live and archived row counts."""
    lake = open_snapshot(spark, sf_dir).restore("silver")
    archive_silver(lake, RETAINED_FROM.date())
    append_if_not_empty(lake.silver, silver_projection(spark, sf_dir))
    archive_silver(lake, RETAINED_FROM.date())
    refresh_summaries(lake)

    summaries_df = read_summaries(lake)
    tables_by_count_col = {"live_rows": lake.silver, "archived_rows": lake.archive}
    for count_col, table in tables_by_count_col.items():
        counts_df = summarize(table.read()).select(
            *STACKED_KEY, col("total_orders").alias(count_col)
        )
        summaries_df = lookup(summaries_df, counts_df, *STACKED_KEY, how="left")
    return summaries_df.fillna(0, list(tables_by_count_col))


RETAINED_CUSTOMERS_SQL = f"""
SELECT if(is_due, 'ERASED', customer_id) AS customer_id, count(total_amount) AS silver_rows,
    count(*) - silver_rows AS quarantine_rows, coalesce(sum(total_amount), 0) AS total_sales
FROM (
    SELECT *, customer_id <> '' AND max(etl_processed_at) OVER (PARTITION BY customer_id) < '{RETAINED_FROM}' AS is_due
    FROM (
        SELECT customer_id, etl_processed_at, total_amount FROM silver_orders
        UNION ALL SELECT customer_id, etl_processed_at, NULL FROM quarantine_orders
    )
) GROUP BY 1
"""


def customer_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase the IDs of long-inactive customers, and return the resulting row counts and sales per customer ID."""
    lake = open_snapshot(spark, sf_dir).restore("silver", "quarantine")
    erase_customers(lake, RETAINED_FROM)
    silver_df = lake.silver.read().withColumns(
        {"silver_rows": lit(1), "total_sales": col("total_amount")}
    )
    union_df = union_all(
        [
            silver_df,
            lake.quarantine.read().select(
                "customer_id", lit(1).alias("quarantine_rows")
            ),
        ]
    )
    agg_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("silver_rows", "quarantine_rows", "total_sales")
    ]
    return union_df.groupBy("customer_id").agg(*agg_exprs)

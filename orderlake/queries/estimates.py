"""Sketch and model queries over a snapshot. They have no exact SQL equivalent, so tests check error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from orderlake.functions.dates import time_literal
from orderlake.models import (
    cancellation,
    file_anomalies,
    forecast,
    price_limits,
    segments,
)
from orderlake.operators import sketches
from orderlake.operators.skew import lookup
from orderlake.queries.common import RUN_TIME
from orderlake.sources.snapshot import read_incoming_records, open_snapshot

# Models are trained on orders before this date and applied to orders on or after it.
HOLDOUT_START = date(2025, 11, 10)


def approx_distinct_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct customer counts per region."""
    return sketches.estimate_distinct_customers(open_snapshot(spark, sf_dir).silver())


def approx_amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts per category."""
    return sketches.estimate_amount_percentiles(open_snapshot(spark, sf_dir).silver())


def approx_heavy_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter customers that account for at least 0.5% of all records."""
    return sketches.find_heavy_hitter_customers(open_snapshot(spark, sf_dir).silver())


def price_outlier_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price outlier bounds and outlier count per category."""
    return price_limits.compute_price_limits(open_snapshot(spark, sf_dir).silver())


def price_outlier_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows outside their category's price bounds, with a suggested price correction."""
    silver_df = open_snapshot(spark, sf_dir).silver()
    return price_limits.find_price_outliers(
        silver_df, price_limits.compute_price_limits(silver_df)
    )


def daily_sales_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a two-week forecast of orders and sales per region, alongside actuals."""
    return forecast.daily_forecast(open_snapshot(spark, sf_dir).silver(), HOLDOUT_START)


def cancellation_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each recent order's cancellation probability with a model trained on earlier closed orders."""
    return cancellation.cancellation_risks(
        open_snapshot(spark, sf_dir).silver(), HOLDOUT_START
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(open_snapshot(spark, sf_dir).silver())


def unusual_file_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each new upload against historical files for anomalies in size, rejection reasons, dates and prices."""
    snapshot = open_snapshot(spark, sf_dir)
    uploads_df = snapshot.listing().select(
        col("file_path").alias("source_file_path"), "uploaded_at"
    )
    records_df = lookup(
        snapshot.new_records(), uploads_df, "source_file_path", how="left"
    )
    timestamped_df = records_df.withColumn(
        "uploaded_at", coalesce("uploaded_at", time_literal(RUN_TIME))
    )
    return file_anomalies.detect_file_anomalies(
        snapshot.silver(), snapshot.quarantine(), timestamped_df, snapshot.rules
    )


def incoming_upload_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute file anomaly scores for pending uploads in ``incoming_orders.parquet``, before they reach landing."""
    snapshot = open_snapshot(spark, sf_dir)
    records_df = read_incoming_records(spark, sf_dir).withColumn(
        "file_name", col("upload_id").cast("string")
    )
    alerts_df = file_anomalies.detect_file_anomalies(
        snapshot.silver(), snapshot.quarantine(), records_df, snapshot.rules
    )
    return alerts_df.withColumn(
        "file_name", col("file_name").cast("long")
    ).withColumnRenamed("file_name", "upload_id")

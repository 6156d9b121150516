"""Late-arriving data analysis: arrival lag, restatements of published dates, and possible missing deliveries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

# Number of preceding weeks in the same-weekday baseline.
BASELINE_WEEKS = 4
# Below this baseline, random variation alone often halves the daily order count.
MIN_BASELINE_ORDERS = 20
# A date is evaluated once this fraction of its rows would typically have arrived.
COMPLETENESS_THRESHOLD = 0.9


def profile_late_arrivals(silver: DataFrame) -> DataFrame:
    """Return row counts, sales and the cumulative share of rows by lag in days from order date to load date.

    The unpartitioned window processes one row per lag, so its size is bounded by the date range.
    """
    lag_days = datediff(col("etl_processed_at").cast("date"), "order_date")
    lag_window = Window.orderBy("lag_days")
    cumulative_rows = F.sum("row_count").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_rows = F.sum("row_count").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        silver.groupBy(lag_days.alias("lag_days"))
        .agg(count("*").alias("row_count"), F.sum("total_amount").alias("total_sales"))
        .withColumn("share_arrived", cumulative_rows / total_rows)
    )


def find_restated_days(silver: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the order dates already in ``silver`` that ``new_rows`` restate, with the order and sales deltas."""
    published_totals = silver.groupBy("order_date").agg(
        count("*").alias("orders_before"), F.sum("total_amount").alias("sales_before")
    )
    late_totals = new_rows.groupBy("order_date").agg(
        count("*").alias("late_orders"),
        F.sum("total_amount").alias("late_sales"),
        count_distinct("source_file").alias("late_files"),
    )
    return published_totals.join(late_totals, "order_date").withColumn(
        "sales_after", col("sales_before") + col("late_sales")
    )


def compute_sales_revisions(silver: DataFrame) -> DataFrame:
    """Return each order date's daily summary as of every load date that changed it.

    ``share_of_orders`` is the fraction of the date's current orders that had arrived by then. The windows
    process one row per order date and load date.
    """
    date_window = Window.partitionBy("order_date")
    cumulative_window = date_window.orderBy("loaded_on")
    return (
        silver.groupBy(
            "order_date", col("etl_processed_at").cast("date").alias("loaded_on")
        )
        .agg(
            count("*").alias("added_orders"), F.sum("total_amount").alias("added_sales")
        )
        .withColumn("total_orders", F.sum("added_orders").over(cumulative_window))
        .withColumn("total_sales", F.sum("added_sales").over(cumulative_window))
        .withColumn(
            "share_of_orders",
            col("total_orders") / F.sum("added_orders").over(date_window),
        )
    )


def get_last_load_date(silver: DataFrame) -> date | None:
    """Return the latest load date in silver, or None if it is empty."""
    return silver.agg(F.max("etl_processed_at").cast("date")).first()[0]


def get_last_complete_date(
    silver: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> date | None:
    """Estimate from arrival lags the latest order date to reach ``threshold`` completeness before the last load date."""
    last_load_date = get_last_load_date(silver)
    (lag,) = (
        profile_late_arrivals(silver)
        .filter(col("share_arrived") >= threshold)
        .agg(F.min("lag_days"))
        .first()
    )
    return last_load_date and last_load_date - timedelta(max(lag, 0) + 1)


def find_low_volume_days(
    silver: DataFrame, until: date | None, min_baseline: int = MIN_BASELINE_ORDERS
) -> DataFrame:
    """Return dates through ``until`` when a region has under half its baseline orders, suggesting a missing delivery.

    The baseline, ``usual_orders``, is the median for the same weekday in the preceding weeks. Each daily count
    is exploded onto the later dates that use it as a baseline, so dates with no rows are also detected.
    """
    week_offset = col("weeks_later")
    order_count = col("count")
    baseline = col("usual_orders")
    counts = [
        F.sum(when(week_offset == week, order_count).otherwise(0))
        for week in range(BASELINE_WEEKS + 1)
    ]
    prior_counts = sort_array(array(*counts[1:]))
    median = (
        prior_counts[(BASELINE_WEEKS - 1) // 2] + prior_counts[BASELINE_WEEKS // 2]
    ) / 2
    return (
        silver.groupBy("region", "order_date")
        .count()
        .withColumn("weeks_later", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .groupBy("region", date_add("order_date", 7 * week_offset).alias("order_date"))
        .agg(counts[0].alias("total_orders"), median.alias("usual_orders"))
        .filter(
            (col("order_date") <= lit(until))
            & (baseline >= min_baseline)
            & (2 * col("total_orders") < baseline)
        )
    )

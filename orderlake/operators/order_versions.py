"""Derive each order's current state and history from its versions. Orders are resent on every change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from orderlake.functions.dates import parse_update_time
from orderlake.functions.orders import (
    CANCELLED,
    ORDER_STATUSES,
    PENDING,
    status_from_rank,
    status_rank,
)
from orderlake.schemas import CURRENT_ORDERS


def with_update_time(df: DataFrame) -> DataFrame:
    """Parse ``last_updated_at`` into ``updated_at``. Malformed values become null and sort as oldest."""
    return df.withColumn("updated_at", parse_update_time(col("last_updated_at")))


def latest(*tie_breakers: str) -> Column:
    """Aggregate to the latest version, ordered by ``updated_at``, then status rank, then ``tie_breakers``.

    The result is a struct of ``updated_at``, ``status_rank`` and the tie-breakers. Partial aggregation
    reduces rows within each task, regardless of how many versions an order has.
    """
    return F.max(
        struct(
            "updated_at",
            status_rank(col("order_status")).alias("status_rank"),
            *tie_breakers,
        )
    )


def _latest_per_order(versions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each ``order_id`` with the fields of its ``latest`` version.

    Spark uses sort-based aggregation for structs. IDs often share a prefix, so a leading hash key speeds up the sort.
    """
    grouped = versions.groupBy(xxhash64("order_id"), "order_id")
    return grouped.agg(latest(*tie_breakers).alias("version")).select(
        "order_id", "version.*"
    )


def to_order_versions(silver: DataFrame) -> DataFrame:
    """Project silver rows to the current-orders schema."""
    return with_update_time(silver).select(CURRENT_ORDERS.names)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest ``to_order_versions`` row per order. The remaining columns break ties, left to right."""
    tie_breakers = [
        name for name in CURRENT_ORDERS.names if name not in ("order_id", "updated_at")
    ]
    return _latest_per_order(versions, *tie_breakers).select(CURRENT_ORDERS.names)


def net_daily_sales(silver: DataFrame) -> DataFrame:
    """Return daily gross totals (all rows) and net totals (latest version per order, excluding cancellations)."""
    gross = silver.groupBy("order_date").agg(
        count("*").alias("gross_orders"), F.sum("total_amount").alias("gross_sales")
    )
    is_cancelled = status_from_rank(col("status_rank")).eqNullSafe(CANCELLED)
    metrics = {
        "cancelled_orders": count_if(is_cancelled),
        "net_orders": count_if(~is_cancelled),
        "net_sales": F.sum(when(~is_cancelled, col("total_amount"))),
    }
    net = (
        _latest_per_order(with_update_time(silver), "order_date", "total_amount")
        .groupBy("order_date")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    return gross.join(net, "order_date", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in metrics}
    )


def summarize_open_backlog(
    current_orders: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Summarize pending orders from ``latest_versions`` by region and whole weeks since the order date.

    An old pending order usually means its closing update was rejected or never sent.
    """
    return (
        current_orders.filter(col("order_status") == PENDING)
        .groupBy(
            "region",
            floor(datediff(lit(as_of_date), "order_date") / 7).alias("weeks_open"),
        )
        .agg(count("*").alias("open_orders"), F.sum("total_amount").alias("open_sales"))
    )


def build_status_history(silver: DataFrame) -> DataFrame:
    """Build each order's status history as SCD Type 2 validity intervals, including the previous status.

    A placeholder ID can be a hot key, so an order's rows are not all sorted in one task. Intervals are first
    computed per order and day. Only a day's first and last intervals can cross a day boundary, so only these
    share the order's partition in the second window; the rest stay partitioned by day.
    """
    status, valid_from, previous_status, valid_to = map(
        col, ("status", "valid_from", "previous", "valid_to")
    )
    status_events = (
        with_update_time(silver.filter(col("order_status").isin(*ORDER_STATUSES)))
        .groupBy("order_id", col("updated_at").alias("valid_from"))
        .agg(
            F.max(
                when(col("updated_at").isNotNull(), status_rank(col("order_status")))
            ).alias("status")
        )
        .filter(status.isNotNull())
        .withColumn("day", valid_from.cast("date"))
    )

    day_window = Window.partitionBy("order_id", "day").orderBy(valid_from)
    daily_intervals = (
        status_events.withColumn("previous", lag(status).over(day_window))
        .filter(~status.eqNullSafe(previous_status))
        .withColumn("valid_to", lead(valid_from).over(day_window))
        .withColumn(
            "settled_on",
            when(previous_status.isNotNull() & valid_to.isNotNull(), col("day")),
        )
    )

    descending_window = Window.partitionBy("order_id", "settled_on").orderBy(
        valid_from.desc()
    )
    is_status_change = ~status.eqNullSafe(previous_status)
    # If an interval continues an earlier day's status, its first status change is at its end.
    first_change = when(is_status_change, valid_from).otherwise(valid_to)
    next_change = F.min(first_change).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_intervals.withColumn(
            "previous", coalesce(previous_status, lead(status).over(descending_window))
        )
        .withColumn("valid_to", coalesce(valid_to, next_change))
        .filter(is_status_change)
        .select(
            "order_id",
            "valid_from",
            "valid_to",
            status_from_rank(status).alias("order_status"),
            status_from_rank(previous_status).alias("previous_status"),
        )
    )

"""Forecast daily orders and sales per region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    sequence,
    try_divide,
    weekday,
    when,
)

from orderlake.functions.orders import is_finite
from orderlake.operators.skew import lookup
from orderlake.sources.scratch import materialize

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 21.0

# Keeps the weight of very old days from underflowing to zero.
_MIN_WEIGHT = 1e-12


def daily_forecast(
    silver: DataFrame,
    first_day: date,
    days: int = HORIZON_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day`` from all earlier rows, and include the actuals for comparison.

    Orders are the region's level times a weekday seasonal factor shared by all regions. Sales are orders times the
    region's average order value. All three components are exponentially weighted means over the daily history,
    with a half-life of ``half_life_days``. Rows without a finite amount are ignored throughout.

    Silver is read once and aggregated to one row per region and day.
    """
    day, orders, sales, factor = map(
        col, ("order_date", "actual_orders", "actual_sales", "factor")
    )
    last_day = first_day + timedelta(days - 1)
    daily_totals = materialize(
        silver.filter(is_finite(col("total_amount")) & (day <= last_day))
        .groupBy("region", day)
        .agg(
            count("*").alias("actual_orders"),
            F.sum("total_amount").alias("actual_sales"),
        )
    )
    history = daily_totals.filter(day < first_day)
    calendar = materialize(_build_weighted_calendar(history, half_life_days))
    seasonal_ratio = col("orders") / avg("orders").over(Window.partitionBy("week"))
    weekday_factors = _compute_winsorized_means(
        calendar, "weekday", factor=seasonal_ratio
    )

    def with_actuals_and_factors(region_days: DataFrame) -> DataFrame:
        joined = lookup(
            region_days, daily_totals, "region", "order_date", how="left"
        ).join(weekday_factors, "weekday", "left")
        return joined.fillna(0, ["actual_orders", "actual_sales", "factor"])

    regions = history.select("region").distinct()
    dense_history = with_actuals_and_factors(
        regions.withColumn("weekday", explode(lit(list(range(7))))).join(
            calendar, "weekday"
        )
    )
    levels = _compute_winsorized_means(
        dense_history,
        "region",
        level=try_divide(orders, factor),
        per_order=try_divide(sales, orders),
    )
    horizon = regions.withColumn(
        "order_date", explode(sequence(lit(first_day), lit(last_day)))
    )
    return (
        lookup(
            with_actuals_and_factors(horizon.withColumn("weekday", weekday(day))),
            levels,
            "region",
        )
        .withColumn("forecast_orders", coalesce("level", lit(0.0)) * factor)
        .withColumn(
            "forecast_sales", col("forecast_orders") * greatest("per_order", lit(0.0))
        )
        .select("region", day, orders, sales, "forecast_orders", "forecast_sales")
    )


def _build_weighted_calendar(history: DataFrame, half_life_days: float) -> DataFrame:
    """Build a date spine of the weeks with orders, with ``week``, ``weekday``, ``weight`` and total daily ``orders``.

    Age is measured from the last day with orders. Days outside the history, and whole weeks without an order, are
    treated as missing data rather than as zero orders.
    """
    first_day, last_day = (
        lit(day).cast("date")
        for day in history.agg(F.min("order_date"), F.max("order_date")).first()
    )
    age_days = datediff(last_day, "order_date")
    daily_orders = history.groupBy("order_date").agg(
        F.sum("actual_orders").alias("orders")
    )
    week_end = date_sub(last_day, 7 * col("week"))
    return (
        daily_orders.select(floor(age_days / 7).cast("int").alias("week"))
        .distinct()
        .withColumn(
            "order_date",
            explode(sequence(greatest(date_sub(week_end, 6), first_day), week_end)),
        )
        .join(daily_orders, "order_date", "left")
        .fillna(0, "orders")
        .withColumn("weekday", weekday("order_date"))
        .withColumn(
            "weight", greatest(F.pow(0.5, age_days / half_life_days), lit(_MIN_WEIGHT))
        )
    )


def _compute_winsorized_means(df: DataFrame, key: str, **values: Column) -> DataFrame:
    """Compute weighted means per ``key``, first clipping values to their quartiles to limit spikes such as promotions."""
    window = Window.partitionBy(key)
    weight = col("weight")
    is_above_min_weight = weight > _MIN_WEIGHT

    def winsorize(value: Column) -> Column:
        low, high = (
            percentile(when(is_above_min_weight, value), quantile).over(window)
            for quantile in (0.25, 0.75)
        )
        return when(value < low, low).when(value > high, high).otherwise(value)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))

    winsorized = df.withColumns(values).withColumns(
        {name: winsorize(col(name)) for name in values}
    )
    return winsorized.groupBy(key).agg(
        *[weighted_mean(col(name)).alias(name) for name in values]
    )

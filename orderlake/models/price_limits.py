"""Estimate a plausible price range per category to catch misplaced decimal points that pass validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log, log10, sqrt, when

from orderlake.functions.orders import is_finite
from orderlake.operators.skew import lookup
from orderlake.operators.unions import union_all
from orderlake.sources.scratch import materialize

CLIP_DEVIATIONS = 3.0
# Keeps floating-point error from clipping a category in which all prices are equal.
_TOLERANCE = 1e-9

_CATEGORY_COLUMN = "product_category"


def compute_price_limits(
    silver: DataFrame, num_stddevs: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Sigma-clip each category's log prices at ``num_stddevs`` standard deviations until convergence.

    Silver is read once and aggregated to counts per category and price. A category's inlier prices always form an
    interval, so the only state carried between iterations is one row per unconverged category.
    """
    price = col("unit_price")
    row_count = col("rows")
    center = col("center")
    price_counts = materialize(
        silver.filter((price > 0) & is_finite(price))
        .groupBy(_CATEGORY_COLUMN, price)
        .agg(count("*").alias("rows"))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * row_count) / F.sum(row_count)

    def is_within_bounds(amount: Column) -> Column:
        return F.abs(log(amount) - center) <= col("reach")

    # Moments are taken about the previous mean to avoid catastrophic cancellation when the variance is tiny.
    offset = log(price) - center
    stddev = sqrt(
        greatest(
            weighted_mean(offset * offset)
            - weighted_mean(offset) * weighted_mean(offset),
            lit(0.0),
        )
    )
    price_range = [F.min(price).alias("low_price"), F.max(price).alias("high_price")]
    aggregations = [
        F.sum(row_count).alias("kept_rows"),
        (F.min(center) + weighted_mean(offset)).alias("center"),
        (num_stddevs * stddev + _TOLERANCE).alias("reach"),
        *price_range,
    ]
    low = col("low_price")
    high = col("high_price")
    is_inlier = price.between(low, high) & is_within_bounds(price)
    has_converged = is_within_bounds(low) & is_within_bounds(high)

    unconverged = price_counts.groupBy(_CATEGORY_COLUMN).agg(
        F.sum(row_count).alias("all_rows"),
        weighted_mean(log(price)).alias("center"),
        lit(float("inf")).alias("reach"),
        *price_range,
    )
    converged = []
    while True:
        inliers = lookup(price_counts, unconverged, _CATEGORY_COLUMN).filter(is_inlier)
        category_stats = materialize(
            inliers.groupBy(_CATEGORY_COLUMN, "all_rows").agg(*aggregations)
        )
        converged.append(category_stats.filter(has_converged))
        unconverged = category_stats.filter(~has_converged)
        if unconverged.isEmpty():
            break

    return union_all(converged).select(
        _CATEGORY_COLUMN,
        "kept_rows",
        (col("all_rows") - col("kept_rows")).alias("outlier_rows"),
        low,
        high,
        exp(center).alias("typical_price"),
    )


def find_price_outliers(silver: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the rows whose price lies outside their category's ``limits``.

    If shifting the decimal point toward the typical price brings a price within the limits, ``likely_price`` is the
    corrected price and ``overstated_sales`` is the sales error (negative if underpriced). Otherwise both are null.
    """
    price = col("unit_price")
    low = col("low_price")
    high = col("high_price")
    corrected_price = price * F.pow(10, F.round(log10("typical_price") - log10(price)))
    return (
        lookup(silver.filter((price > 0) & is_finite(price)), limits, _CATEGORY_COLUMN)
        .filter(~price.between(low, high))
        .withColumn(
            "likely_price", when(corrected_price.between(low, high), corrected_price)
        )
        .select(
            "order_id",
            "source_file",
            _CATEGORY_COLUMN,
            "quantity",
            price,
            "likely_price",
        )
        .withColumn("overstated_sales", col("quantity") * (price - col("likely_price")))
    )

"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from orderlake.functions.orders import is_finite
from orderlake.sources.scratch import materialize

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "order_count", "total_spend")

# Customers are binned into grid cells of this width, in standard deviations, before clustering.
_CELL_WIDTH = 0.05
# A feature whose standard deviation is below this is constant up to rounding error.
_MIN_STDDEV = 1e-12
_SEED = 7


def customer_segments(silver: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return one row per customer with the RFM metrics and a k-means ``segment``, numbered by ascending spend.

    Rows whose amount is negative or not finite are ignored. The features are the standardized logarithms
    of the metrics. k-means runs on weighted grid cells, so its input is bounded by the grid size regardless
    of the number of customers. Each customer is then assigned to the nearest cluster center.
    """
    amount = col("total_amount")
    customers = materialize(
        silver.filter(is_finite(amount) & (amount >= 0))
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            F.sum(amount).alias("total_spend"),
        )
    )
    (latest_day,) = customers.agg(F.max("last_day")).first()
    customers = customers.withColumn(
        "recency_days", (latest_day or 0) - col("last_day")
    ).select("customer_id", *RFM_COLUMNS)
    features = _standardize_features(customers)
    if not features:
        return customers.withColumn("segment", lit(0))

    distances = [
        sum(
            (feature - value) * (feature - value)
            for feature, value in zip(features, center)
        )
        for center in _fit_cluster_centers(customers, features, num_segments)
    ]
    nearest = array_position("distances", array_min("distances")) - 1
    return customers.withColumn("distances", array(*distances)).select(
        *customers.columns, nearest.cast("int").alias("segment")
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Return ln(1 + x) of each RFM metric, scaled to mean 0 and variance 1. Constant metrics are dropped."""
    log_features = [
        log1p(least(col(name), lit(sys.float_info.max))) for name in RFM_COLUMNS
    ]
    moments = customers.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, moments)
        if stddev and stddev > _MIN_STDDEV
    ]


def _fit_cluster_centers(
    customers: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    cell = array(*[floor(feature / _CELL_WIDTH) for feature in features])
    cells = (
        customers.groupBy(cell.alias("cell"))
        .agg(
            array_to_vector(array(*map(avg, features))).alias("features"),
            count("*").alias("customers"),
        )
        .sortWithinPartitions("cell")
    )
    model = KMeans(
        k=num_segments, weightCol="customers", seed=_SEED, maxIter=100, tol=5e-3
    ).fit(cells)
    return sorted(
        (center.tolist() for center in model.clusterCenters()),
        key=lambda center: center[::-1],
    )

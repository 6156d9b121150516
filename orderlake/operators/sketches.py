"""Non-additive metrics that the summaries cannot provide, estimated with fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    weekday,
    when,
    xxhash64,
)

from orderlake.functions.orders import is_finite

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
HLL_PRECISION = 13
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.005


def estimate_distinct_customers(
    silver: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return approximate distinct customers and exact order counts per region by ``day``, ``week`` and ``all`` time.

    Weeks start on Monday. Sketches are built once per region and day, then merged for the longer periods.
    """
    day = col("order_date")
    starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    # Hash the ID because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision)
    return (
        silver.groupBy("region", "order_date")
        .agg(count("*").alias("orders"), sketch.alias("customers"))
        .select(inline(array(*periods)), "region", "orders", "customers")
        .groupBy("period", "period_start", "region")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_amount_percentiles(
    silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the median and upper percentiles of the finite amounts in each category."""
    estimates = percentile_approx("total_amount", list(PERCENTILES.values()), accuracy)
    return (
        silver.filter(is_finite(col("total_amount")))
        .groupBy("product_category")
        .agg(
            count("*").alias("row_count"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )


def find_heavy_hitter_customers(
    silver: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find customers with at least ``min_share`` of all rows, such as walk-in and placeholder accounts.

    A frequent-items sketch returns at most 2 / ``min_share`` candidates with no false negatives. A second pass counts
    each candidate and puts all other customers in one group. Counts are exact, without shuffling every customer ID.
    """
    (candidates,) = silver.freqItems(["customer_id"], min_share / 2).first()
    customer_id = col("customer_id")
    return (
        silver.groupBy(
            when(customer_id.isin(candidates), customer_id).alias("customer_id")
        )
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            customer_id.isNotNull()
            & (col("approx_rows") / col("total_rows") >= min_share)
        )
    )

"""Sales reports built from the summary tables and the silver table."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_get,
    col,
    desc,
    explode,
    lag,
    lit,
    row_number,
    shiftleft,
    unix_date,
    when,
)

from orderlake.functions.orders import round_to_cents
from orderlake.operators.summaries import (
    DIMENSIONS,
    MEASURES,
    to_sales_facts,
    sum_measures_by,
)

TOP_CUSTOMERS = 10


def _order_by_sales_desc(tiebreaker_col: str) -> list[Column]:
    """Return sort keys for descending sales, NaN first. Sales are rounded to cents to ignore summation-order noise."""
    return [round_to_cents(col("total_sales")).desc(), asc_nulls_last(tiebreaker_col)]


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort a summary for display: daily by date, region and category by descending sales."""
    group_col = summary.columns[0]
    if group_col == DIMENSIONS["daily"]:
        return summary.orderBy(group_col)
    return summary.orderBy(desc("total_sales"), asc_nulls_last(group_col))


def get_top_group(summary: DataFrame) -> DataFrame:
    """Return the summary row with the highest sales. Ties are broken by ascending group value, nulls last."""
    return summary.orderBy(_order_by_sales_desc(summary.columns[0])).limit(1)


def numbered_report(summary: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to a summary: daily by date, region and category by descending sales."""
    group_col = summary.columns[0]
    sort_cols = (
        [asc_nulls_last(group_col)]
        if group_col == DIMENSIONS["daily"]
        else _order_by_sales_desc(group_col)
    )
    return summary.withColumn("position", row_number().over(Window.orderBy(sort_cols)))


def numbered_top(summary: DataFrame) -> DataFrame:
    """Return the ``get_top_group`` row with ``position`` set to 1."""
    return get_top_group(summary).withColumn("position", lit(1))


def region_category_sales(facts: DataFrame) -> DataFrame:
    """Aggregate sales facts by region and category, sorted by region (nulls last) and then descending sales."""
    sort_cols = [
        asc_nulls_last("region"),
        desc("total_sales"),
        asc_nulls_last("product_category"),
    ]
    return sum_measures_by(facts, "region", "product_category").orderBy(sort_cols)


def top_customers_by_region(silver: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the ``top_n`` customers by sales in each region, ranked from 1.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its local top rows.
    """
    rank_window = Window.partitionBy("region").orderBy(
        _order_by_sales_desc("customer_id")
    )
    return (
        sum_measures_by(to_sales_facts(silver), "region", "customer_id")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select("region", "sales_rank", "customer_id", "total_orders", "total_sales")
    )


def compute_regional_sales_trend(silver: DataFrame) -> DataFrame:
    """Compute daily sales per region with a rolling seven-day total, a running total and sales a week earlier.

    The windows run over one row per region and day, and use range frames to span calendar days rather than rows.
    """
    date_window = Window.partitionBy("region").orderBy(unix_date("order_date"))
    frames = {
        "sales_7d": (-6, 0),
        "sales_to_date": (Window.unboundedPreceding, 0),
        "week_ago_sales": (-7, -7),
    }
    sums = [
        F.sum("total_sales").over(date_window.rangeBetween(*bounds)).alias(name)
        for name, bounds in frames.items()
    ]
    return sum_measures_by(to_sales_facts(silver), "region", "order_date").select(
        "region", "order_date", "total_sales", *sums
    )


def _with_counted_levels(
    totals: DataFrame, dimension_bits: Mapping[str, int]
) -> DataFrame:
    """Add a ``counted_levels`` bitmask to totals per customer and cube cell.

    Bit n is set if the row counts toward the distinct customers at grouping level n. Only a customer's first row
    in each group, in sort order, is flagged. Sorting by two dimensions also covers the first dimension alone and
    the grand total, so three sorts cover all subtotals.
    """
    dimensions = list(dimension_bits)
    grand_total_level = 2 ** len(dimension_bits) - 1
    totals = totals.withColumn("counted_levels", lit(1))
    for sort_cols in pairwise([*dimensions, dimensions[0]]):
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        level, is_first = grand_total_level, row_number().over(customer_window) == 1
        first_row_flags = {level: is_first} if sort_cols[0] == dimensions[0] else {}
        for name in sort_cols:
            level -= 2 ** dimension_bits[name]
            is_first |= ~col(name).eqNullSafe(lag(name).over(customer_window))
            first_row_flags[level] = is_first
        level_masks = [
            shiftleft(flag.cast("int"), level)
            for level, flag in first_row_flags.items()
        ]
        totals = totals.withColumn(
            "counted_levels", sum(level_masks, col("counted_levels"))
        )
    return totals


def sales_cube(silver: DataFrame) -> DataFrame:
    """Compute totals and exact distinct customer counts for every grouping set of date, region and category.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for region and 1 for category.

    A plain cube with a distinct count would buffer and shuffle eight copies of every customer's totals. Flagging
    one row per customer and group first makes the customer count additive like the other measures, so the eight
    copies aggregate directly into the output cells. Regardless of how many orders a customer has, flagging sorts
    at most one row per customer and cell.
    """
    dimensions = list(DIMENSIONS.values())
    bits = {name: bit for bit, name in enumerate(reversed(dimensions))}
    level = col("grouping_level")
    customer_count = F.sum(bit_get("counted_levels", level))
    return (
        _with_counted_levels(
            sum_measures_by(to_sales_facts(silver), "customer_id", *dimensions), bits
        )
        .withColumn("grouping_level", explode(lit(list(range(2 ** len(dimensions))))))
        .withColumns(
            {
                name: when(bit_get(level, lit(bit)) == 0, col(name))
                for name, bit in bits.items()
            }
        )
        .groupBy("grouping_level", *dimensions)
        .agg(
            *[F.sum(measure).alias(measure) for measure in MEASURES],
            customer_count.alias("customer_count"),
        )
    )

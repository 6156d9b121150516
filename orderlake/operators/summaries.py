"""The daily, region and category sales summaries.

These functions operate on *sales facts*: rows with the additive measures ``total_orders``,
``total_quantity`` and ``total_sales``. Aggregated facts can be re-aggregated, so one function handles a full
rebuild from silver, a rollup from a finer grain and an incremental merge into existing totals.

The *stacked* format holds all three summaries in one DataFrame, keyed by ``summary`` and ``group_value``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from orderlake.functions.orders import is_finite
from orderlake.operators.unions import union_all
from orderlake.schemas import SUMMARIES

MEASURES = ("total_orders", "total_quantity", "total_sales")
DIMENSIONS = {name: schema.names[0] for name, schema in SUMMARIES.items()}
STACKED_KEY = ("summary", "group_value")

# Relative tolerance for comparing sales totals, since floating-point sums depend on row order.
SALES_TOLERANCE = 1e-6


def to_sales_facts(silver: DataFrame) -> DataFrame:
    """Convert each silver row to a one-order sales fact, including duplicates and all statuses, even cancelled."""
    return silver.withColumns(
        {
            "total_orders": lit(1),
            "total_quantity": col("quantity"),
            "total_sales": col("total_amount"),
        }
    )


def sum_measures_by(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures grouped by ``keys``. Null keys form their own group."""
    return facts.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in MEASURES]
    )


def aggregate_finest_grain(silver: DataFrame) -> DataFrame:
    """Aggregate by date, region and category, so that all three summaries share one scan of silver."""
    return sum_measures_by(to_sales_facts(silver), *DIMENSIONS.values())


def summary(facts: DataFrame, name: str) -> DataFrame:
    """Compute the ``daily``, ``region`` or ``category`` summary, with the columns of its stored table."""
    return sum_measures_by(facts, DIMENSIONS[name]).select(SUMMARIES[name].names)


def roll_up(facts: DataFrame) -> DataFrame:
    """Roll up ``facts`` into all three summaries, in stacked format."""
    summary_structs = [
        struct(
            lit(name).alias("summary"),
            col(dimension).cast("string").alias("group_value"),
            *[
                (
                    col(m)
                    if m in SUMMARIES[name].names
                    else lit(None).cast("long").alias(m)
                )
                for m in MEASURES
            ],
        )
        for name, dimension in DIMENSIONS.items()
    ]
    return sum_measures_by(facts.select(inline(array(*summary_structs))), *STACKED_KEY)


def summarize(silver: DataFrame) -> DataFrame:
    """Compute all three summaries in stacked format with a single scan of silver."""
    return roll_up(aggregate_finest_grain(silver))


def stack_summaries(
    tables: Mapping[str, DataFrame], *passthrough_cols: str
) -> DataFrame:
    """Convert summaries from their stored table schemas to stacked format, keeping any ``passthrough_cols``."""
    labelled = [
        table.withColumns(
            {"summary": lit(name), "group_value": col(DIMENSIONS[name]).cast("string")}
        )
        for name, table in tables.items()
    ]
    stacked = union_all(labelled)
    missing_measures = {
        measure: lit(None).cast("long")
        for measure in MEASURES
        if measure not in stacked.columns
    }
    return stacked.withColumns(missing_measures).select(
        *STACKED_KEY, *MEASURES, *passthrough_cols
    )


def unstack_summary(stacked: DataFrame, name: str) -> DataFrame:
    """Extract one summary from ``stacked``, with the columns of its stored table."""
    group_field, *measures = SUMMARIES[name]
    return stacked.filter(col("summary") == name).select(
        col("group_value").cast(group_field.dataType).alias(group_field.name),
        *[measure.name for measure in measures],
    )


def merge_summaries(stacked: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge two stacked summaries, summing matching groups and keeping unmatched ones."""
    return sum_measures_by(stacked.unionByName(increment), *STACKED_KEY)


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare two stacked summaries, giving each group a ``verdict`` of ``missing``, ``differs`` or ``match``.

    A group absent from ``stored`` is marked ``missing``. A group found only in ``stored`` is marked ``differs``.
    """

    def prefix_measures(stacked: DataFrame, prefix: str) -> DataFrame:
        return stacked.withColumnsRenamed(
            {"total_orders": f"{prefix}_orders", "total_sales": f"{prefix}_sales"}
        )

    measure_cols = ("stored_orders", "silver_orders", "stored_sales", "silver_sales")
    stored_orders, silver_orders, stored_sales, silver_sales = map(col, measure_cols)
    sales_differ = (
        is_finite(stored_sales)
        & is_finite(silver_sales)
        & (F.abs(stored_sales - silver_sales) > SALES_TOLERANCE * F.abs(silver_sales))
    )
    verdict = (
        when(stored_orders.isNull(), "missing")
        .when(~stored_orders.eqNullSafe(silver_orders) | sales_differ, "differs")
        .otherwise("match")
    )
    return (
        union_all(
            [prefix_measures(stored, "stored"), prefix_measures(recomputed, "silver")]
        )
        .groupBy(*STACKED_KEY)
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
        .withColumn("verdict", verdict)
    )

"""Column expressions for order amounts and statuses."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

# Order statuses in lifecycle order, from initial to terminal.
PENDING, SHIPPED, CANCELLED = ORDER_STATUSES = ("Pending", "Shipped", "Cancelled")


def order_amount() -> Column:
    """Return quantity times unit price, unrounded, or null if either is null."""
    return col("quantity") * col("unit_price")


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places. Used in rankings because floating-point sums vary slightly with row order."""
    return F.round(amount, 2)


def status_rank(status: Column) -> Column:
    """Return the lifecycle rank of a status, from 1 (Pending) to 3 (Cancelled), or 0 if null or unknown."""
    ranks = [
        when(status == name, rank) for rank, name in enumerate(ORDER_STATUSES, start=1)
    ]
    return coalesce(*ranks, lit(0))


def status_from_rank(rank: Column) -> Column:
    """Map a ``status_rank`` back to its status. Return null if the rank is 0 or null."""
    return get(lit(list(ORDER_STATUSES)), rank - 1)

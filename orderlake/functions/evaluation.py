"""Helpers to avoid repeated evaluation of expensive Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters on it are not pushed down.

    Predicate pushdown would inline the expression into the filter and evaluate it again for each row that passes.
    The optimizer does not inline generator output, so the value is exploded from a single-element array.
    """
    return explode(array(expr))

"""Detect spelling variants of regions and categories. Neither is validated, so each variant forms its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate, min_by, regexp_replace, struct, trim

from orderlake.operators.skew import lookup

# This collation ignores case and Unicode normalization form, but is accent-sensitive.
_COLLATION = "UNICODE_CI"


def find_spelling_variants(stacked: DataFrame) -> DataFrame:
    """Find groups in the stacked summaries that are variants of a canonical spelling, given in ``usual_spelling``.

    Variants may differ in case, Unicode normalization form, and leading, trailing or repeated spaces. The
    canonical spelling has the most orders, with ties broken by ascending code point order.
    """
    spelling = col("group_value")
    normalized_key = collate(regexp_replace(trim(spelling), " +", " "), _COLLATION)
    groups = stacked.filter(spelling.isNotNull()).withColumn("meaning", normalized_key)
    canonical_spellings = groups.groupBy("summary", "meaning").agg(
        min_by(spelling, struct(-col("total_orders"), spelling)).alias("usual_spelling")
    )
    return (
        lookup(groups, canonical_spellings, "summary", "meaning")
        .filter(spelling != col("usual_spelling"))
        .select("summary", spelling, "usual_spelling", "total_orders", "total_sales")
    )

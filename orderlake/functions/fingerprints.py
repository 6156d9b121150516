"""Compact row hashes for detecting duplicates without shuffling wide rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, xxhash64

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(*columns: str) -> list[Column]:
    """Compute a 128-bit hash of the given columns, returned as the two ``FINGERPRINT_COLUMNS``.

    Rows that are equal under GROUP BY semantics get the same fingerprint: null equals null, NaN equals NaN and
    -0.0 equals 0.0. The probability of any collision among a trillion distinct rows is about 1 in 10**15.
    """
    # xxhash64 skips nulls, so add a null flag per column to distinguish (null, "a") from ("a", null).
    hash_inputs = [expr for column in columns for expr in (isnull(column), col(column))]
    return [
        xxhash64(lit(name), *hash_inputs).alias(name) for name in FINGERPRINT_COLUMNS
    ]

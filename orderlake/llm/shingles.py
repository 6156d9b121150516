"""Word shingle sets, and a prefix filter that finds similarity candidates with no false negatives.

Each shingle is stored as a 64-bit hash, and each set is identified by a 128-bit digest.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
    xxhash64,
)

from orderlake.llm.arrays import to_list_array, ngram_hashes, sorted_set
from orderlake.llm.shared_shingles import find_shared_shingles
from orderlake.llm.tables import Store
from orderlake.llm.tasks import map_texts
from orderlake.llm.words import split_words
from orderlake.operators.skew import lookup

# Fraction of the required overlap that is guaranteed to appear in both sketches. A higher value makes sketches
# longer, and lets a document contain more boilerplate before it is compared with others that share it.
_SKETCH_OVERLAP_FRACTION = Fraction(1, 6)


def _sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return [
        sorted_set(ngram_hashes(hashes, min(shingle_words, len(hashes)))[-1])
        for hashes in words.by_text(words.hashes())
    ]


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct shingles of a text after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    return map_texts(
        text,
        lambda texts: to_list_array(_sets(texts, shingle_words), np.int64),
        "array<long>",
    )


def shingle_sketch(
    text: Column | str, shingle_words: int, threshold: Fraction
) -> Column:
    """Return the shingle set's ``size``, ``digest`` (null if empty) and ``sketch`` (its smallest shingle hashes).

    If two sets meet ``threshold`` and the larger has *n* shingles, they share at least ``threshold * n``. Each
    sketch omits at most its set's largest ``(1 - _SKETCH_OVERLAP_FRACTION) * threshold * n`` shingles, so the
    smallest ``_SKETCH_OVERLAP_FRACTION * threshold * n`` shared shingles appear in both sketches.
    """
    omit_num, omit_denom = (
        threshold * (1 - _SKETCH_OVERLAP_FRACTION)
    ).as_integer_ratio()

    def build_sketches(texts: pa.Array) -> pa.Array:
        sets = _sets(texts, shingle_words)
        fields = [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            ),
            to_list_array(
                [
                    shingles[: len(shingles) - len(shingles) * omit_num // omit_denom]
                    for shingles in sets
                ],
                np.int64,
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "sketch"])

    return map_texts(
        text, build_sketches, "size long, digest binary, sketch array<long>"
    )


def with_neighbourhoods(
    members_df: DataFrame, sketches_df: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Filter ``members_df`` (``digest``, ``size``) to sets that may have a similar set, and add ``neighbourhoods``.

    Neighbourhoods are blocking keys: any two sets that meet ``threshold`` have one in common. Their sketches share
    *k* shingles, so each can drop its *k* - 1 most frequent (counted across all sketches) and they still share one.
    A shingle's neighbourhood is the smallest id of any set containing it, so near-duplicates are grouped in a
    few neighbourhoods rather than once per shingle.
    """
    set_id = xxhash64("digest").alias("set")
    entries_df = store(find_shared_shingles(sketches_df.select(set_id, "sketch")))
    counts_df = entries_df.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set").alias("neighbourhood")
    )
    by_frequency_desc = sort_array(
        collect_list(struct("holders", "neighbourhood")), asc=False
    )
    shared_df = (
        lookup(entries_df, counts_df, "shingle")
        .groupBy("set")
        .agg(by_frequency_desc["neighbourhood"].alias("shared"))
    )
    overlap_num, overlap_denom = (
        threshold * _SKETCH_OVERLAP_FRACTION
    ).as_integer_ratio()
    min_overlap = expr(
        f"CAST((size * {overlap_num} + {overlap_denom - 1}) DIV {overlap_denom} AS INT)"
    )
    return (
        members_df.select("*", set_id)
        .join(shared_df, "set")
        .filter(size("shared") >= min_overlap)
        .withColumn(
            "neighbourhoods",
            sort_array(array_distinct(F.slice("shared", min_overlap, size("shared")))),
        )
        .drop("set", "shared")
    )

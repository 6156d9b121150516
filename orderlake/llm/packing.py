"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.packing_plan import PlacementIndex, plan_packing
from orderlake.llm.tasks import distribute_package
from orderlake.llm.tokens import tokenize_into_pieces
from orderlake.sources.scratch import materialize

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    groups: int = 512,
) -> DataFrame:
    """Return the pieces from ``tokenize_into_pieces``, each with a ``sequence_id`` and an ``offset`` in that sequence.

    Texts are tokenized once and have no length limit. A null or empty text yields one piece with only ``end_id``.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return pack_pieces(
        materialize(tokenize_into_pieces(documents, tokenizer_path, end_id, capacity)),
        capacity,
        groups,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 512, small_fraction: float = 0.25
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to pieces with a ``length`` and a unique (``doc_id``, ``piece``) key.

    Sequences are numbered from 0 and filled without gaps. Only the length histogram is collected to the driver, for
    ``plan_packing``. Pieces of equal length are placed in a deterministic order that depends only on their keys.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    index_bc = pieces.sparkSession.sparkContext.broadcast(
        PlacementIndex(plan_packing(histogram, groups, small_fraction))
    )
    rank_offsets = np.cumsum(histogram) - histogram

    def lookup_placements(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = index_bc.value.seats(
            rank_offsets[lengths.to_numpy()] + ranks.to_numpy()
        )
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    distribute_package()
    passthrough_cols = [name for name in _PIECE_COLUMNS if name in pieces.columns]
    ranked = _with_rank(
        pieces.select(passthrough_cols), lanes=1 + math.isqrt(histogram.max())
    )
    placed = ranked.withColumn(
        "seat",
        arrow_udf(lookup_placements, "sequence_id long, offset long")("length", "rank"),
    )
    return placed.select(*passthrough_cols, "seat.*")


def _with_rank(pieces: DataFrame, lanes: int) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting into ``lanes`` buckets to avoid skew on frequent lengths."""
    salted = pieces.withColumn("lane", pmod(xxhash64("doc_id", "piece"), lit(lanes)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
        )
        - 1
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by ``sequence_id`` into ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )

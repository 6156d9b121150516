"""Exact substring deduplication across a corpus, using a range-partitioned suffix array.

Sampled splitters partition the ``suffixes`` into buckets by prefix. Each bucket is sorted within a task by
``suffix_sort``. When a splitter separates suffixes with the same prefix, as happens for a passage shared by very many
documents, the buckets compare their earliest windows across that boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from orderlake.llm.arrays import to_binary_array, find_run_starts
from orderlake.llm.suffix_sort import find_repeated_windows
from orderlake.llm.suffixes import (
    MAX_WINDOW_BYTES,
    Suffixes,
    WindowShape,
    iter_anchored_suffixes,
)
from orderlake.llm.tables import Store, select_document_texts, join_to_texts, workspace
from orderlake.llm.tasks import map_batches, distribute_package, flat_map_groups
from orderlake.sources.scratch import materialize

BUCKET_BYTES = 4 * 2**20

# Caps the splitters, which are broadcast to every task, at about 100 MB. Past this limit the buckets grow instead.
_MAX_BUCKETS = 2**22
_SAMPLED_EXCERPTS_PER_BUCKET = 32
_WINDOWS_PER_EXCERPT = 512
_BOUNDARY_SUFFIXES_PER_CHUNK = 1024


def remove_repeats(
    documents_df: DataFrame, min_bytes: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with ``n_bytes``, its ``repeated_spans`` as ``spans``, and the remaining bytes as ``kept``.

    A document with no duplicates has no spans and is kept in full. See ``repeated_spans`` for all other cases.
    """
    texts_df = select_document_texts(documents_df)
    return join_to_texts(
        texts_df,
        _find_repeated_spans(texts_df, min_bytes, bucket_bytes),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        without_spans("text", "spans").alias("kept"),
    )


def repeated_spans(
    documents_df: DataFrame, min_bytes: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with duplicate text and its sorted, maximal ``spans`` as [``start``, ``stop``) byte ranges.

    A byte of the UTF-8 text is in a span if it lies in a ``min_bytes`` window that also occurs earlier: in a document
    with a smaller id, or earlier in the same document, even if they overlap. The first occurrence is therefore kept.
    A task sorts the suffixes of about ``bucket_bytes`` of text at a time, and needs roughly 30 times that in memory.

    Null text is treated as empty, matches never cross documents, and texts are never truncated. Rows with a null id
    are dropped, and rows with the same id are deduplicated by keeping the greatest text.
    Other columns are ignored, and empty input produces empty output.
    """
    return _find_repeated_spans(
        select_document_texts(documents_df), min_bytes, bucket_bytes
    )


def without_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``. With ``whole_characters``, keep partially covered characters."""

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), span_lists.to_pylist())
        return pa.array(
            (
                _remove_spans(data.as_py() or b"", row_spans or [], whole_characters)
                for data, row_spans in rows
            ),
            pa.binary(),
        )

    distribute_package()
    return arrow_udf(remove_batch_spans, "binary")(text, spans)


def _remove_spans(data: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    def splits_character(position: int) -> bool:
        return (
            whole_characters
            and position < len(data)
            and data[position] & 0b1100_0000 == 0b1000_0000
        )

    segments, cursor = [], 0
    for span in spans:
        start, stop = span["start"], span["stop"]
        while start < stop and splits_character(start):
            start += 1
        while start < stop and splits_character(stop):
            stop -= 1
        segments.append(data[cursor:start])
        cursor = stop
    return b"".join([*segments, data[cursor:]])


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW_BYTES}")
    spark = texts_df.sparkSession
    shape = WindowShape(min_bytes)
    with workspace(spark) as store:
        splitters = spark.sparkContext.broadcast(
            _sample_splitters(texts_df, shape, bucket_bytes, store)
        )
        packed_df = map_batches(
            texts_df,
            partial(_partition_suffixes, splitters, shape),
            "bucket long, numbers binary, texts binary",
        )
        find_duplicates = partial(_find_bucket_duplicates, splitters, shape)
        spans_df = store(
            flat_map_groups(
                packed_df,
                "bucket",
                find_duplicates,
                "doc_id long, start long, stop long, undecided binary",
            )
        )

        # Each bucket emits only its first occurrence of a window, so a group has at most one row per bucket.
        rank = row_number().over(
            Window.partitionBy("undecided").orderBy("doc_id", "start")
        )
        cross_bucket_df = (
            spans_df.filter(length("undecided") > 0)
            .withColumn("rank", rank)
            .filter(col("rank") > 1)
        )
        within_bucket_df = spans_df.filter(length("undecided") == 0)
        return materialize(
            _merge_spans(
                within_bucket_df.unionByName(cross_bucket_df.drop("rank")).drop(
                    "undecided"
                )
            )
        )


def _sample_splitters(
    texts_df: DataFrame, shape: WindowShape, bucket_bytes: int, store: Store
) -> np.ndarray:
    """Return evenly spaced range keys, sampled from random excerpts of all texts, as the rows of a byte matrix.

    The sample is also used to estimate the suffix count. Spark sorts it, and only the splitters are collected. The first
    splitter with a given prefix is truncated to that prefix, so a prefix is split only if it fills more than one bucket.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    bucket_bytes = max(
        min(bucket_bytes, total_bytes // parallelism), total_bytes // _MAX_BUCKETS, 1
    )
    sample_interval = max(
        bucket_bytes // (_SAMPLED_EXCERPTS_PER_BUCKET * _WINDOWS_PER_EXCERPT), 1
    )
    starts = sequence(lit(1), octet_length("text") + 1, lit(_WINDOWS_PER_EXCERPT))
    sampled_starts = F.filter(
        starts, lambda start: pmod(xxhash64("doc_id", start), lit(sample_interval)) == 0
    )
    excerpt = substring(
        col("text").cast("binary"),
        col("start"),
        lit(_WINDOWS_PER_EXCERPT + shape.length - 1),
    )
    excerpts_df = texts_df.withColumn("start", explode(sampled_starts)).select(
        xxhash64("doc_id", "start"), excerpt
    )

    def extract_range_keys(batch: pa.RecordBatch) -> Iterator[dict]:
        for suffixes in iter_anchored_suffixes(*batch.columns, shape):
            yield {
                "key": _matrix_to_binary_array(
                    suffixes.range_keys(shape)[:, None].view(np.uint8)
                )
            }

    sample_df = store(
        map_batches(excerpts_df.toDF("id", "text"), extract_range_keys, "key binary")
    )
    index_in_partition = monotonically_increasing_id() % 2**33
    sample_size = sample_df.count()
    num_buckets = min(
        max(
            math.ceil(
                sample_size * sample_interval * shape.windows_per_anchor / bucket_bytes
            ),
            parallelism,
        ),
        _MAX_BUCKETS,
    )
    candidates = (
        sample_df.orderBy("key")
        .filter(index_in_partition % max(sample_size // num_buckets, 1) == 0)
        .collect()
    )
    selected_keys = sorted(key for (key,) in candidates)[
        :: max(len(candidates) // num_buckets, 1)
    ]
    keys = np.frombuffer(bytearray().join(selected_keys), np.uint8).reshape(
        -1, shape.key_type.itemsize
    )
    keys[
        find_run_starts(keys[:, : shape.lead].copy().view(f"S{shape.lead}").ravel()),
        shape.lead :,
    ] = 0
    return keys


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _partition_suffixes(
    splitters: Broadcast, shape: WindowShape, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Range-partition the suffixes of a batch and serialize them by bucket."""
    for suffixes in iter_anchored_suffixes(batch["doc_id"], batch["text"], shape):
        bucket_ids = np.searchsorted(
            splitters.value.view(shape.key_type).ravel(),
            suffixes.range_keys(shape),
            "right",
        )
        order = np.argsort(bucket_ids, stable=True)
        bucket_starts = find_run_starts(bucket_ids[order])
        packed_metadata, packed_texts = zip(
            *(suffixes.pack(rows, shape) for rows in np.split(order, bucket_starts[1:]))
        )
        yield {
            "bucket": bucket_ids[order[bucket_starts]],
            "numbers": pa.array(packed_metadata),
            "texts": pa.array(packed_texts),
        }


def _find_bucket_duplicates(
    splitters: Broadcast, shape: WindowShape, packs: pa.Table
) -> Iterator[dict]:
    """Yield one span per suffix with duplicate windows, plus each ``undecided`` window that may also be in another bucket.

    All windows of a suffix overlap at its anchor, so its duplicate windows form a single span.
    """
    suffixes = Suffixes.unpack(
        packs["numbers"].to_pylist(), packs["texts"].to_pylist(), shape
    )
    is_duplicate = find_repeated_windows(suffixes, shape)
    bucket_id = packs["bucket"][0].as_py()
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    yield {
        "doc_id": suffixes.doc_id[rows],
        "start": suffixes.position[rows]
        - shape.reach
        + is_duplicate[rows, ::-1].argmax(axis=1),
        "stop": suffixes.position[rows]
        - is_duplicate[rows].argmax(axis=1)
        + shape.length,
        "undecided": pa.repeat(b"", len(rows)),
    }

    at_boundary = np.zeros(len(is_duplicate), bool)
    for splitter in splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]:
        if splitter[shape.lead :].any():
            at_boundary |= (suffixes.leads(shape) == splitter[: shape.lead]).all(axis=1)
    boundary_rows = np.flatnonzero(at_boundary)
    distances = np.arange(shape.reach + 1)
    windows = sliding_window_view(suffixes.context, shape.length, axis=1)
    for chunk_start in range(0, len(boundary_rows), _BOUNDARY_SUFFIXES_PER_CHUNK):
        rows = boundary_rows[chunk_start : chunk_start + _BOUNDARY_SUFFIXES_PER_CHUNK]
        has_window = (suffixes.nearest[rows, None] <= distances) & (
            distances <= suffixes.farthest[rows, None]
        )
        index_in_chunk, distance = np.nonzero(has_window & ~is_duplicate[rows])
        starts = suffixes.position[rows[index_in_chunk]] - distance
        yield {
            "doc_id": suffixes.doc_id[rows[index_in_chunk]],
            "start": starts,
            "stop": starts + shape.length,
            "undecided": _matrix_to_binary_array(
                windows[rows[index_in_chunk], shape.reach - distance]
            ),
        }


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", col("start") > max_previous_stop)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )

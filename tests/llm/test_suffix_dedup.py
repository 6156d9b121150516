import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import remove_repeats, repeated_spans, without_spans
from orderlake.llm.queries import deduplicated_bytes, read_table
from orderlake.llm.suffix_sort import multikey_quicksort, find_repeated_windows
from orderlake.llm.suffixes import WindowShape, iter_anchored_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    generate_text,
)


def brute_force_repeats(texts, length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                yield doc_id, start
            seen.add(data[start : start + length])


def expected_dedup_results(texts, length=100):
    """Map each document ID to its expected byte count, duplicate spans and remaining bytes."""
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    removal_masks = {
        doc_id: bytearray(len(doc_bytes)) for doc_id, doc_bytes in bytes_by_id.items()
    }
    for doc_id, start in brute_force_repeats(texts, length):
        removal_masks[doc_id][start : start + length] = b"x" * length
    return {
        doc_id: (
            len(doc_bytes),
            [match.span() for match in re.finditer(b"x+", removal_masks[doc_id])],
            bytes(
                byte
                for byte, is_removed in zip(doc_bytes, removal_masks[doc_id])
                if not is_removed
            ),
        )
        for doc_id, doc_bytes in bytes_by_id.items()
    }


def run_suffix_dedup(spark, rows, **options):
    return collect_by_id(
        remove_repeats(documents(spark, rows), **options), "n_bytes", "spans", "kept"
    )


@pytest.mark.parametrize("bucket_bytes", [2**22, 1500])
def test_matches_brute_force_even_when_frequent_passage_spans_buckets(
    spark, bucket_bytes
):
    passage = generate_text(1, 40, "abcdéü中")
    long_text = generate_text(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        edited(long_text, 1, 150),
        *(
            f"<{long_text[start : start + size]}>"
            for start, size in ((0, 99), (300, 100), (700, 101))
        ),
        long_text[1000:1060],
        long_text[1060:1120],
        *(
            f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, seed % 7)}"
            for seed in range(10, 400)
        ),
    ]
    by_descending_id = {200 - index: text for index, text in enumerate(texts)}
    assert run_suffix_dedup(
        spark, by_descending_id, bucket_bytes=bucket_bytes
    ) == expected_dedup_results(by_descending_id)


def test_short_windows_over_small_alphabet_match_brute_force(spark):
    texts = {seed: generate_text(seed, 30, "ab") for seed in range(150)}
    assert run_suffix_dedup(
        spark, texts, min_bytes=13, bucket_bytes=200
    ) == expected_dedup_results(texts, 13)


def test_long_periodic_text_is_processed_in_bounded_batches(spark):
    text = "ab" * 500_000
    batches = iter_anchored_suffixes(pa.array([1]), pa.array([text]), WindowShape(100))
    assert max(len(suffixes.context) for suffixes in batches) <= 2**17
    assert run_suffix_dedup(spark, {1: text}) == {
        1: (1_000_000, [(2, 1_000_000)], b"ab")
    }


def test_deduplicates_doc_ids_and_handles_empty_input(spark):
    text = generate_text(3, 50)
    assert run_suffix_dedup(
        spark, [(1, text), (1, text), (1, None), (None, text)]
    ) == expected_dedup_results({1: text})
    assert run_suffix_dedup(spark, []) == {}


def test_whole_characters_preserves_multibyte_characters_at_span_boundaries(spark):
    shared_text = generate_text(4, 40)
    docs_df = documents(spark, {1: f"é{shared_text}é", 2: f"ĩ{shared_text}è"}).select(
        "doc_id", "text"
    )
    spans_df = docs_df.join(repeated_spans(docs_df), "doc_id")
    result_df = spans_df.select(
        without_spans("text", "spans"),
        without_spans("text", "spans", whole_characters=True),
    )
    assert result_df.collect() == [(b"\xc4\xa8", "ĩè".encode())]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("a\x00", max_size=70), max_size=12), st.integers(1, 24))
def test_anchors_cover_every_window(texts, length):
    shape, repeats = WindowShape(length), []
    for suffixes in iter_anchored_suffixes(
        pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string()), shape
    ):
        rows, distances = np.nonzero(find_repeated_windows(suffixes, shape))
        repeats += zip(suffixes.doc_id[rows], suffixes.position[rows] - distances)
    assert sorted(repeats) == list(brute_force_repeats(dict(enumerate(texts)), length))


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_sorts_bytes(count):
    strings = np.random.default_rng(count).choice(
        np.array([0, 7, 255], np.uint8), (count, 21), p=[0.9, 0.05, 0.05]
    )
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted(
        map(bytes, strings)
    )


def test_query_matches_brute_force(spark, small_snapshot):
    expected = expected_dedup_results(
        dict(
            read_table(spark, small_snapshot, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    assert collect_by_id(
        deduplicated_bytes(spark, small_snapshot),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected.items()
    }

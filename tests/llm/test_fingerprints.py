import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg

from orderlake.llm import likeness, near_fingerprints, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    brute_force_components,
    generate_text,
    with_clashing_columns,
)


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    bit_sums = [0] * 64
    for word, count in Counter((text or "").encode().lower().split()).items():
        weight, word_hash = count.bit_length() * min(
            len(word), 8
        ), xxhash.xxh3_64_intdigest(word)
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return signed(sum(2**bit for bit, total in enumerate(bit_sums) if total > 0))


def compute_components(spark, rows, **options):
    fingerprints_df = with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, fingerprint long")
    )
    return collect_by_id(
        near_fingerprints(fingerprints_df, **options), "n_links", "component_id"
    )


def test_simhash_matches_reference_implementation(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(seed % 9, 60, "abC") for seed in range(18)),
            ]
        )
    )
    result_df = documents(spark, texts).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    assert collect_by_id(result_df, "fingerprint") == {
        doc_id: (reference_simhash(text),) for doc_id, text in texts.items()
    }


def test_similarity_decreases_with_more_edits(spark):
    texts = {seed: generate_text(seed, 200) for seed in range(20)}
    pairs = [
        (num_edits, text, edited(text, seed, num_edits))
        for seed, text in texts.items()
        for num_edits in (0, 4, 100, 200)
    ]
    pairs_df = spark.createDataFrame(pairs, "edits int, text string, other string")
    similarity_df = pairs_df.select(
        "edits", likeness(simhash("text"), simhash("other")).alias("alike")
    )
    means = dict(similarity_df.groupBy("edits").agg(avg("alike")).collect())
    assert (
        means[0] == 1
        and means[4] > 0.9
        and 0.6 < means[100] < 0.72
        and 0.45 < means[200] < 0.55
    )


@pytest.mark.parametrize(
    ("radius", "key_blocks", "slice_rows"), [(3, 3, 256), (6, 1, 7), (0, 1, 256)]
)
def test_hamming_radius_search_matches_brute_force(
    spark, radius, key_blocks, slice_rows
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = [
        sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(400)
    ]
    fingerprints = {
        doc_id: signed(rng.choice(centres) ^ mask)
        for doc_id, mask in enumerate(flip_masks)
    }
    expected = brute_force_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )
    assert (
        compute_components(
            spark,
            fingerprints.items(),
            radius=radius,
            key_blocks=key_blocks,
            slice_rows=slice_rows,
        )
        == expected
    )


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [(1, None), (2, None), (3, 5), (3, 5), (4, -1), (4, 4), (None, 5)]
    assert compute_components(spark, rows) == {
        1: (0, 1),
        2: (0, 2),
        3: (1, 3),
        4: (1, 3),
    }
    assert compute_components(spark, []) == {}
    assert documents(spark, []).select(simhash("text")).collect() == []

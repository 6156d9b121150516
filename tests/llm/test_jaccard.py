import random
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import jaccard_join, queries
from orderlake.llm.region_join import RegionJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    brute_force_components,
    generate_text,
)


def shingles(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def expected_components(texts, threshold_pct=75, shingle_size=5):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = brute_force_components(
        shingle_sets,
        lambda a, b: bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b),
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), *components[doc_id]) for doc_id in texts
    }


def compute_components(spark, texts, **options):
    return collect_by_id(
        jaccard_join(documents(spark, texts), **options),
        "n_shingles",
        "n_links",
        "component_id",
    )


def test_duplicates_chains_borderline_pairs_and_edge_cases_match_brute_force(spark):
    base_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\x0bWORDS",
        "two\xa0words",
        "É é",
        "é é",
        *(" ".join(base_words[start : start + 100]) for start in range(0, 300, 12)),
        *(generate_text(3, num_words) for num_words in (104, 79, 78)),
        *(
            f"{boilerplate} {generate_text(10 + extra_words, extra_words)}"
            for extra_words in range(0, 60, 2)
        ),
        *(edited(generate_text(4, 50_000), seed, 200) for seed in range(2)),
        *(generate_text(seed, 80) for seed in range(100, 130)),
    ]
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    assert compute_components(spark, zip(ids, texts)) == expected_components(
        dict(zip(ids, texts))
    )


def test_large_near_duplicate_cluster_is_split_across_tasks_without_missing_or_duplicate_links(
    spark,
):
    base_text = generate_text(5, 120)
    variants = base_text, edited(base_text, 1, 8), f"{base_text} {generate_text(6, 70)}"
    texts = {seed: edited(variants[seed % 3], seed, seed % 5) for seed in range(200)}
    assert compute_components(spark, texts, region_sets=24) == expected_components(
        texts
    )


def test_custom_threshold_and_shingle_size_match_brute_force(spark):
    texts = {
        seed: generate_text(seed, 3 + seed % 30, letters="ab") for seed in range(150)
    }
    assert compute_components(
        spark, texts, threshold=0.3, shingle_words=1
    ) == expected_components(texts, 30, 1)


def test_deduplicates_documents_by_id(spark):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "other text"),
        (2, "same text"),
        (None, "same text"),
        (2, None),
    ]
    assert compute_components(spark, rows) == {1: (1, 1, 1), 2: (1, 1, 1)}


def test_empty_input_returns_no_rows(spark):
    assert compute_components(spark, []) == {}


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        compute_components(spark, [], threshold=0)


def make_region_table(sets, sides):
    columns = {
        "id": range(len(sets)),
        "copies": [1] * len(sets),
        "side": sides,
        "shingles": list(map(sorted, sets)),
    }
    return pa.table(
        columns | {"met_in": pa.array([[]] * len(sets), pa.list_(pa.int64()))}
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 30), st.integers(0, 2)),
        min_size=1,
        max_size=80,
    )
)
def test_windows_preserve_all_links_across_partition_boundaries(set_specs):
    sets = [set(range(start, start + size)) for start, size, _ in set_specs]
    sides = [side for *_, side in set_specs]

    def is_linked(a, b):
        return (sides[a] != sides[b] or not sides[a]) and 4 * len(
            sets[a] & sets[b]
        ) >= 3 * len(sets[a] | sets[b])

    actual = RegionJoin(make_region_table(sets, sides), Fraction(3, 4)).tallies()
    expected = brute_force_components({row: row for row in range(len(sets))}, is_linked)
    assert dict(zip(actual["id"], zip(actual["links"], actual["root"]))) == {
        k: v for k, v in expected.items() if v[0]
    }


def test_pivots_prune_most_comparisons_between_distant_clusters(monkeypatch):
    sets = [
        {1000 * (row % 4) + value for value in range(50)} | {-row}
        for row in range(1, 201)
    ]
    cross_cluster_counts = []
    original_compare = RegionJoin._compare

    def compare_spy(region_join, left, right):
        cross_cluster_counts.append(np.count_nonzero(left[:, None] % 4 != right % 4))
        original_compare(region_join, left, right)

    monkeypatch.setattr(RegionJoin, "_compare", compare_spy)
    assert set(
        RegionJoin(make_region_table(sets, [0] * 200), Fraction(3, 4)).tallies()[
            "links"
        ]
    ) == {49}
    assert sum(cross_cluster_counts) < 0.2 * (200 * 150 / 2)


def test_query_matches_reference_sql(spark, small_snapshot):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_snapshot}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.SHINGLE_COMPONENTS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.near_duplicate_documents(spark, small_snapshot).collect())
    ) == sorted(expected)
    assert any(doc_id != component_id for doc_id, _, component_id, _ in expected)

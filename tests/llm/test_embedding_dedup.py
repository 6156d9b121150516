import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlake.llm import link_recall, near_duplicate_embeddings
from orderlake.llm.multi_index import MultiIndex
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    with_clashing_columns,
)


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_links_pairs_just_above_threshold_but_none_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.standard_normal((1500, 64)))
    cosines = np.where(np.arange(1500) < 1000, 0.9001, 0.8999)
    embeddings_df = embeddings(
        spark,
        enumerate(
            np.vstack([originals, 7 * rotate_vectors(originals, cosines, rng)]).tolist()
        ),
    )
    result_df = near_duplicate_embeddings(embeddings_df, sample_rows=1000)
    actual = collect_by_id(result_df, "n_links", "component_id", "kept")

    recall = sum(actual[1500 + pair] == (1, pair, False) for pair in range(1000)) / 1000
    assert recall >= 0.97
    assert all(
        actual[1500 + pair] == (0, 1500 + pair, True) for pair in range(1000, 1500)
    )
    assert link_recall(embeddings_df, result_df, block_rows=2000) == pytest.approx(
        recall
    )
    assert link_recall(embeddings_df, result_df.filter(col("vec_id") % 100 == 0)) >= 0.9


def test_dense_clusters_and_oversized_cells_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.standard_normal((2, 9)))
    clustered = rotate_vectors(
        centroids[rng.integers(2, size=300)], rng.uniform(0.9, 1, 300), rng
    )
    vectors = np.vstack(
        [
            clustered,
            clustered[:40],
            np.tile(clustered[0], (60, 1)),
            normalize_vectors(rng.standard_normal((100, 9))),
        ]
    )
    result_df = near_duplicate_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), target_recall=1, slice_rows=8
    )
    expected = brute_force_components(
        dict(enumerate(vectors)), lambda a, b: a @ b >= 0.9
    )
    assert collect_by_id(result_df, "n_links", "component_id") == expected


def test_null_zero_and_non_finite_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-300]),
        (23, [-1.0, 0.0]),
    ]
    duplicate_or_null_id_rows = [
        (20, [1.0, 0.0]),
        (23, [-2.0, 5.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = near_duplicate_embeddings(
        embeddings(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, *duplicate_or_null_id_rows],
        )
    )
    singletons = {vec_id: (0, vec_id) for vec_id in (*range(12), 23)}
    assert collect_by_id(
        result_df, "n_links", "component_id"
    ) == singletons | dict.fromkeys([20, 21, 22], (2, 20))


def test_empty_input_returns_no_rows(spark):
    result_df = near_duplicate_embeddings(embeddings(spark, []))
    assert result_df.collect() == []
    assert link_recall(embeddings(spark, []), result_df) == 1


def test_traversal_visits_every_cell_in_distance_order():
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert np.array_equal(np.column_stack(list(index.traverse(vectors))), expected)

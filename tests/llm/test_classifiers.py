"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from orderlake.llm import QualityClassifier, ToxicityClassifier
from orderlake.llm.quality import QualityNetwork, fit_temperature
from orderlake.llm.queries import quality_scores, read_table, toxicity_scores
from orderlake.llm.training import sample_labelled_texts, sigmoid
from orderlake.llm.word_vectors import WordVectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, mark int")
    )


def fit(spark, classifier_cls, texts, targets):
    return classifier_cls.fit(
        documents(spark, enumerate(texts)), labels(spark, enumerate(targets)), "mark"
    )


def score_texts(spark, classifier, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text").alias("score")
    )
    return [score for _, (score,) in sorted(collect_by_id(scored_df, "score").items())]


def test_quality_classifier_generalizes_to_unseen_texts_and_handles_edge_cases(spark):
    def make_text(seed):
        clean_text = generate_text(seed, 40 + seed % 50, "abcd")
        return [
            clean_text,
            clean_text.replace(" ", " | "),
            clean_text,
            f"{clean_text.split()[0]} " * 50,
        ][seed % 4]

    classifier = fit(
        spark,
        QualityClassifier,
        [*map(make_text, range(120)), *EDGE_CASE_TEXTS],
        [1, 0] * 60,
    )
    mostly_boilerplate = make_text(0) + " | menu" * 100_000
    scores = score_texts(
        spark,
        classifier,
        [*map(make_text, range(200, 220)), mostly_boilerplate, *EDGE_CASE_TEXTS],
    )
    assert [score >= 0.5 for score in scores[:21]] == [True, False] * 10 + [False]
    assert scores[21] == scores[22] and all(0 <= score <= 1 for score in scores)


def test_toxicity_classifier_detects_unseen_word_forms_anywhere_in_long_text(spark):
    suffixes = ["ed", "ing", "ish", "er", "s"]
    texts = [
        generate_text(seed, 60)
        + (f" zorbut{suffixes[seed % 5]} you" if seed % 4 == 0 else "")
        for seed in range(160)
    ]
    classifier = fit(
        spark,
        ToxicityClassifier,
        [*texts, *EDGE_CASE_TEXTS],
        [1, 0, 0, 0] * 40 + [0] * len(EDGE_CASE_TEXTS),
    )
    long_text = generate_text(500, 50_000)
    scores = score_texts(
        spark,
        classifier,
        [
            "ZORBUTLY",
            f"{long_text} zorbutly",
            long_text,
            generate_text(501, 60),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert [score >= 0.7 for score in scores] == [True, True] + [False] * (
        2 + len(EDGE_CASE_TEXTS)
    )
    assert scores[4] == scores[5] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_classifier_handles_empty_and_single_class_training_sets(spark, kind):
    untrained = fit(spark, kind, [], [])
    assert score_texts(spark, untrained, ["any text", None]) == [0.5, 0.5]
    assert score_texts(spark, untrained, []) == []
    assert (
        min(
            score_texts(
                spark,
                fit(spark, kind, ["one text", "another"], [1, 1]),
                ["any text", None],
            )
        )
        > 0.9
    )


def test_sampling_limits_size_and_normalizes_labels(spark):
    documents_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 0), (3, 0), (4, 7), (None, 1), (9, 1)]
    )
    assert sorted(
        sample_labelled_texts(documents_df, labels_df, "mark", 10).collect()
    ) == [(1, "a", 1), (3, "c", 0), (4, None, 1)]
    assert sample_labelled_texts(documents_df, labels_df, "mark", 2).count() == 2


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a stone falls",
        *(generate_text(seed, 50) for seed in range(20)),
    ]
    vectors = WordVectors.fit(documents(spark, enumerate(texts)))
    cat, dog, stone = vectors.pool(pa.array(["cat", "dog", "stone"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ stone) < 0.5


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


def test_network_learns_noisy_xor_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.choice([-1.0, 1.0], (4000, 2))
    targets = ((features.prod(axis=1) > 0) ^ (rng.random(4000) < 0.2)).astype(int)
    probabilities = sigmoid(
        QualityNetwork.fit(features, targets, 16, 0).logits(features)
    )
    assert probabilities == pytest.approx(
        np.where(features.prod(axis=1) > 0, 0.8, 0.2), abs=0.05
    )


# Of the 144 held-out documents labelled toxic, 9 contain no abusive word, which caps recall at 0.94 for any model.
@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_held_out_recall_per_class(spark, large_snapshot, query, label, recall):
    labels_df = read_table(spark, large_snapshot, "labels")
    held_out_df = (
        query(spark, large_snapshot).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = dict(
        held_out_df.groupBy(label)
        .agg(avg((col(label) == col("predicted")).cast("int")))
        .collect()
    )
    assert recalls[0] > 0.97 and recalls[1] > recall

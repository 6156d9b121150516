import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from orderlake.llm import decode_pieces, sample_segmentations
from orderlake.llm.piece_lattice import load_vocabulary
from orderlake.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(PIECE_MODEL)


def all_segmentations(model, text, alpha):
    """Return the probability of every segmentation, computed by exhaustive enumeration."""
    processor = SentencePieceProcessor(model)
    log_probs = load_vocabulary(Path(model).read_bytes()).log_probs

    def enumerate_segmentations(suffix):
        splits = [
            (processor.piece_to_id(suffix[:stop]), suffix[stop:])
            for stop in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail_ids)
                for piece_id, tail in splits
                if piece_id
                for tail_ids in enumerate_segmentations(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".replace(" ", "▁"))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_samples_are_distinct_and_round_trip(spark, model):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "  two  spaces ",
                "<s> <0x41> </s>",
                generate_text(0, 30_000),
                generate_text(1, 40),
            ]
        )
    )
    samples_df = sample_segmentations(documents(spark, texts), model)
    rows = samples_df.withColumn("decoded", decode_pieces("ids", model)).collect()
    processor = SentencePieceProcessor(model)
    for row in rows:
        assert row.round_trip and row.decoded == processor.decode(row.ids) == (
            texts[row.doc_id] or ""
        )
        assert -math.inf < row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
    counts = Counter(row.doc_id for row in rows)
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows)
    assert [counts[doc_id] for doc_id in (0, 1, 4, 7, 11, 12)] == [
        1,
        1,
        3,
        3,
        3,
        3,
    ] and set(counts) == set(texts)


def test_requesting_more_samples_than_exist_returns_all_segmentations(spark, model):
    expected = all_segmentations(model, "the cat", 0.3)
    rows = sample_segmentations(
        documents(spark, {1: "the cat"}), model, len(expected) + 5, alpha=0.3
    ).collect()
    assert len(rows) == len(expected) > 30
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_are_drawn_without_replacement_and_inclusion_scores_are_unbiased(
    spark, model
):
    probs = all_segmentations(model, "to an", 0.15)
    num_draws = 12_000
    samples = sample_segmentations(
        documents(spark, dict.fromkeys(range(num_draws), "to an")), model, alpha=0.15
    ).toPandas()
    samples["ids"], samples["weight"] = samples.ids.map(tuple), np.exp(
        samples.log_prob - samples.log_inclusion
    )
    first_counts, second_counts = (
        Counter(samples.ids[samples["sample"] == index]) for index in (0, 1)
    )
    estimates = samples.groupby("ids").weight.sum().to_dict()
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        for observed, expected in (
            (first_counts[ids], prob),
            (second_counts[ids], second_prob),
            (estimates[ids], prob),
        ):
            assert observed / num_draws == pytest.approx(
                expected, abs=4 * math.sqrt(expected / num_draws)
            )


def test_samples_depend_on_key_and_seed_but_not_on_other_rows(spark, model):
    def collect_samples(rows, **options):
        return sorted(
            map(
                tuple,
                sample_segmentations(
                    documents(spark, rows), model, **options
                ).collect(),
            ),
            key=repr,
        )

    text = generate_text(2, 100)
    single_doc_samples = collect_samples([(1, text)])
    multi_doc_samples = collect_samples(
        [(0, generate_text(3, 50)), (1, text), (1, text), (2, text), (None, text)]
    )
    assert [row for row in multi_doc_samples if row[0] == 1][::2] == single_doc_samples
    assert len({tuple(row[2]) for row in multi_doc_samples}) == 12
    assert collect_samples([(1, text)], seed=1) != single_doc_samples
    assert collect_samples([]) == []


def test_decoding_skips_special_ids_and_replaces_invalid_utf8(spark, model):
    processor = SentencePieceProcessor(model)
    id_lists = [
        None,
        [],
        [1, None, *processor.encode("Hi there"), 2],
        [processor.piece_to_id("<0xC3>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [
        text for (text,) in df.select(decode_pieces(col("ids"), model)).collect()
    ] == ["", "", "Hi there", "�"]

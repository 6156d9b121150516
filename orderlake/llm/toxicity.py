"""Score toxicity with a linear model over character n-grams that are scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012), with the logistic loss. N-gram counts are capped
at three and are not normalized by text length, so a few abusive words weigh as much in a long text
as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from orderlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    to_list_array,
    ngram_hashes,
    concat_ranges,
)
from orderlake.llm.tasks import aggregate_counters, map_texts
from orderlake.llm.training import descend, sample_labelled_texts, sigmoid
from orderlake.llm.words import lower_code_points, split_words

_SHORTEST, _LONGEST = 3, 8
_HASH_BITS = 22
# Increments for the first, second and third occurrence, so that a feature is the square root of its count.
_TERM_FREQUENCY_GAINS = np.diff(np.sqrt(np.arange(4)))
# Critical value of the likelihood-ratio statistic at p = 0.001.
_MIN_CHI_SQUARED = 10.83
_STEPS, _RATE, _PENALTY = 200, 0.05, 2.0


def _extract_ngrams(
    texts: pa.Array, feature_indices: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's hashed character n-grams, extracted from its lowercased, space-padded words.

    If ``feature_indices`` is given, each hash is mapped to its feature index, and negative indices are dropped.
    """
    words = split_words(texts)
    (code_points,) = lower_code_points(
        pa.array([b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))])
    )
    spaces = np.flatnonzero(code_points == ord(" "))
    char_to_word = np.repeat(
        np.arange(len(spaces) - 1, dtype=np.int32), np.diff(spaces)
    )
    remaining_chars = spaces[1:][char_to_word] + 1 - np.arange(len(char_to_word))
    ngrams_by_size = []
    for size, hashes in enumerate(
        ngram_hashes(code_points, _LONGEST)[_SHORTEST - 1 :], _SHORTEST
    ):
        starts = np.flatnonzero(remaining_chars >= size)
        values = (hashes[starts] >> 64 - _HASH_BITS).astype(np.int32)
        if feature_indices is not None:
            values = feature_indices.take(values)
            starts = starts[values >= 0]
            values = values[values >= 0]
        ngrams_by_size.append((char_to_word[starts], values))
    word_ids, values = map(np.concatenate, zip(*ngrams_by_size))
    sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
    ngrams_by_word = to_binary_array(
        values[word_ids.argsort(stable=True)], sizes_to_offsets(sizes) * values.itemsize
    )
    ngram_bytes, offsets = flatten_to_bytes(ngrams_by_word.take(words.codes))
    return np.split(
        ngram_bytes.view(values.dtype), offsets[words.bounds[1:-1]] // values.itemsize
    )


def _accumulate_ngram_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for label, ngrams in zip(
        batch["label"].to_pylist(), _extract_ngrams(batch["text"])
    ):
        # NumPy increments a repeated index only once, so this counts document frequency, not term frequency.
        counts[label][ngrams] += 1


@dataclass(frozen=True)
class NgramFeatures:
    """The hashed ``ngrams`` selected as features, and their log-count ``ratios``."""

    ngrams: np.ndarray
    ratios: np.ndarray

    @classmethod
    def select(cls, counts: np.ndarray, max_features: int) -> NgramFeatures:
        """Select the n-grams whose per-label ``counts`` differ most significantly under the likelihood-ratio test.

        Thousands of n-grams correlate with a label by chance, and in a long text that noise would mask the signal.
        """
        label_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)

        def g_statistic(block: np.ndarray) -> np.ndarray:
            return 2 * (
                block
                * np.log(
                    np.maximum(block, 1)
                    / np.maximum(block.sum(axis=0), 1)
                    / label_priors
                )
            ).sum(axis=0)

        blocks = np.array_split(counts, 64, axis=1)
        significant = np.flatnonzero(
            np.concatenate([g_statistic(block) >= _MIN_CHI_SQUARED for block in blocks])
        )
        top_ngrams = significant[
            np.argsort(-g_statistic(counts[:, significant]), stable=True)[:max_features]
        ]
        clean, toxic = counts[:, top_ngrams] / label_priors + 1
        return cls(top_ngrams, np.log(toxic / clean))

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_indices = np.full(
            2**_HASH_BITS, -1, np.min_scalar_type(-1 - len(self.ngrams))
        )
        feature_indices[self.ngrams] = np.arange(len(self.ngrams))
        return feature_indices

    def occurrences(self, texts: pa.Array) -> pa.ListArray:
        """Return up to three occurrences of each feature per text, as indices into the flattened ``values``."""
        term_counts = (
            np.unique(ngrams, return_counts=True)
            for ngrams in _extract_ngrams(texts, self._numbers)
        )
        cap = len(_TERM_FREQUENCY_GAINS)
        return to_list_array(
            [
                concat_ranges(cap * ids.astype(int), np.minimum(counts, cap))
                for ids, counts in term_counts
            ],
            np.int32,
        )

    @property
    def values(self) -> np.ndarray:
        """The increment that each occurrence adds to its scaled feature, with one row per feature."""
        return np.outer(self.ratios, _TERM_FREQUENCY_GAINS)


@dataclass(frozen=True)
class ToxicityClassifier:
    features: NgramFeatures
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_ratio_examples: int = 1_000_000,
        max_examples: int = 20_000,
        max_features: int = 2048,
    ) -> ToxicityClassifier:
        """Fit the ratios on at most ``max_ratio_examples`` labelled documents, and the weights on ``max_examples``.

        Only counters and the examples' feature indices are collected. The minority class is upweighted by the square
        root of the imbalance. Labels are normalized as in ``sample_labelled_texts``. With no labels every score is
        0.5, and with a single class every score is biased toward that class.
        """
        counts = aggregate_counters(
            sample_labelled_texts(documents, labels, label_col, max_ratio_examples),
            _accumulate_ngram_counts,
            (2, 2**_HASH_BITS),
        )
        features = NgramFeatures.select(counts, max_features)
        occurrences = map_texts("text", features.occurrences, "array<int>").alias(
            "found"
        )
        examples = sample_labelled_texts(documents, labels, label_col, max_examples)
        examples = (
            examples.select("doc_id", "label", occurrences).toArrow().sort_by("doc_id")
        )

        model = cls(features, np.zeros(len(features.ngrams)), np.zeros(1))
        targets, (row_indices, value_indices), values = (
            examples["label"].to_numpy(),
            _flatten_lists(examples["found"]),
            features.values,
        )
        sample_weights = np.sqrt(len(targets) / np.bincount(targets)[targets])

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            error = sample_weights * (
                model._predict(row_indices, value_indices, len(targets)) - targets
            )
            occurrence_gradients = (
                np.bincount(value_indices, error[row_indices], values.size).reshape(
                    values.shape
                )
                * values
            )
            return (
                occurrence_gradients.sum(axis=1) + _PENALTY * model.weights,
                error.sum(),
            )

        descend((model.weights, model.bias), compute_gradients, _STEPS, _RATE)
        return model

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text has label 1. Null text is scored as empty."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._predict(
            *_flatten_lists(self.features.occurrences(texts)), len(texts)
        )

    def _predict(
        self, row_indices: np.ndarray, value_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        terms = self.weights[:, None] * self.features.values
        return sigmoid(
            np.bincount(row_indices, terms.take(value_indices), num_rows) + self.bias
        )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the value of every list element."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(
        lists
    ).to_numpy().astype(np.int64)

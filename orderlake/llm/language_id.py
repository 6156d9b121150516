"""Language identification with hyperdimensional profiles, based on Joshi, Halseth and Kanerva (2016).

Each letter maps to a random bipolar vector stored as bits. A trigram is encoded by binding: its letter vectors are
rotated by position and multiplied. Trigram vectors are bundled (summed) per text, and text vectors per language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.llm.arrays import find_run_starts, mix64, sorted_set
from orderlake.llm.tasks import aggregate_counters, map_texts
from orderlake.llm.words import lower_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_LETTER_BITS = 21
_NGRAM_SIZE = 3
_WORD_BOUNDARY = 0
# Maximum number of bits that can be summed in a uint8 without overflow.
_ROWS_PER_SUM = 255


@dataclass(frozen=True)
class LanguageProfiles:
    """A language identification model with one row of ``prototypes`` per entry in ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
        """Fit on rows with non-null ``text`` and ``lang``. Duplicate rows all count; other columns are ignored."""
        if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
            raise ValueError(
                f"the dimensions must be a multiple of 64, and at least {64 * _NGRAM_SIZE}"
            )
        labelled_df = documents.select(
            col("lang").cast("string"), col("text").cast("string")
        ).dropna()
        languages = sorted(
            lang
            for (lang,) in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values, so it cannot be a language"
            )
        sums = aggregate_counters(
            labelled_df,
            partial(_accumulate_language_vectors, languages),
            (len(languages), dimensions),
        )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        prototypes = sums[nonzero_rows] / np.linalg.norm(
            sums[nonzero_rows], axis=1, keepdims=True
        )
        return cls(tuple(languages[row] for row in nonzero_rows), prototypes)

    def predict(self, text: Column | str) -> Column:
        """Predict ``lang`` from the prototype nearest the full text. ``score`` is the cosine, clipped to [0, 1].

        Ties are broken by language name. Returns ``und`` with score 0 if the text is null or has no letters, or
        if the model has no languages.
        """
        broadcast_profiles = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, partial(_predict, broadcast_profiles), "lang string, score double"
        )


def _predict(profiles: Broadcast, texts: pa.Array) -> pa.Array:
    languages = profiles.value.languages
    prototypes = profiles.value.prototypes

    def classify(trigrams: np.ndarray, weights: np.ndarray) -> tuple[str, float]:
        if not (languages and len(trigrams)):
            return UNDETERMINED, 0.0
        profile = bundle(trigrams, weights, prototypes.shape[1])
        cosines = prototypes @ profile / np.linalg.norm(profile)
        return languages[cosines.argmax()], min(max(cosines.max(), 0.0), 1.0)

    rows = [classify(*trigram_counts) for trigram_counts in count_trigrams(texts)]
    return pa.array(rows, pa.struct({"lang": pa.string(), "score": pa.float64()}))


def _accumulate_language_vectors(
    languages: list[str], sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Add the batch's language vectors to ``sums`` in place.

    Bundling is linear, so weights are aggregated first and each trigram is bound only once per language.
    """
    labels = batch["lang"].to_numpy(zero_copy_only=False)
    for language in set(labels):
        trigrams, weights = map(
            np.concatenate,
            zip(*count_trigrams(batch["text"].filter(labels == language))),
        )
        trigrams, inverse = np.unique(trigrams, return_inverse=True)
        sums[languages.index(language)] += bundle(
            trigrams, np.bincount(inverse, weights).astype(np.int64), sums.shape[1]
        )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to ``_WORD_BOUNDARY``."""
    return np.fromiter(
        (
            code if chr(code).isalpha() else _WORD_BOUNDARY
            for code in range(sys.maxunicode + 1)
        ),
        np.int64,
    )


def count_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct integer-packed trigrams and counts. Non-letter runs collapse to one word boundary."""
    for code_points in lower_code_points(texts):
        letters = _build_letter_table().take(code_points)
        letters = np.append(
            letters[:-1][(letters[:-1] | letters[1:]) != _WORD_BOUNDARY], _WORD_BOUNDARY
        )
        trigrams = np.sort(
            letters[:-2] << 2 * _LETTER_BITS
            | letters[1:-1] << _LETTER_BITS
            | letters[2:]
        )
        run_starts = find_run_starts(trigrams)
        yield trigrams[run_starts], np.diff(run_starts, append=len(trigrams))


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit-packed vector. A set bit represents -1, so multiplication is XOR.

    Letter vectors are derived by hashing code points, so no alphabet needs to be stored.
    """
    letters = [
        trigrams >> position * _LETTER_BITS & 2**_LETTER_BITS - 1
        for position in range(_NGRAM_SIZE)
    ]
    alphabet = sorted_set(np.concatenate(letters))
    letter_vectors = mix64(alphabet[:, None] << 32 | np.arange(dimensions // 64))
    trigram_vectors = np.zeros((len(trigrams), dimensions // 64), "<u8")
    for position, letter in enumerate(letters):
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1).take(
            alphabet.searchsorted(letter), axis=0
        )
    return trigram_vectors.view(np.uint8)


def bundle(trigrams: np.ndarray, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the weighted sum of the trigram vectors, accumulated one bit plane of the weights at a time."""
    trigram_vectors = bind_trigrams(trigrams, dimensions)
    negative_sums = np.zeros(dimensions, np.int64)
    for bit_idx in range(int(weights.max(initial=0)).bit_length()):
        rows = np.flatnonzero(weights >> bit_idx & 1)
        for start in range(0, len(rows), _ROWS_PER_SUM):
            bits = np.unpackbits(
                trigram_vectors.take(rows[start : start + _ROWS_PER_SUM], axis=0),
                axis=1,
            )
            negative_sums += (
                bits.sum(axis=0, dtype=np.uint8).astype(np.int64) << bit_idx
            )
    return weights.sum() - 2 * negative_sums

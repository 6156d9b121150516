"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled into one vector per text.

Each word has a sparse random index vector. Its context vector is the sum of the index vectors of adjacent words
over the whole corpus. Runs of punctuation count as words, and case is preserved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.llm.arrays import mix64, sorted_set
from orderlake.llm.tasks import aggregate_counters
from orderlake.llm.words import split_words

# The nonzero entries of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class WordVectors:
    """An embedding ``table`` of unit vectors. Words are hashed to its rows, so it does not grow with the vocabulary."""

    table: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, num_rows: int = 2**16, dimensions: int = 64
    ) -> WordVectors:
        """Fit on the ``text`` column. Sums are log-scaled and centered so frequent words don't dominate all vectors."""
        sums = aggregate_counters(
            documents.select(col("text").cast("string")),
            _accumulate_context_vectors,
            (num_rows, dimensions),
        )
        table = np.sign(sums, dtype=np.float32) * np.log1p(
            np.abs(sums), dtype=np.float32
        )
        seen = sums.any(axis=1)
        table[seen] -= table.sum(axis=0) / max(seen.sum(), 1)
        return cls(
            table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)
        )

    @property
    def pooled_size(self) -> int:
        return 2 * self.table.shape[1] + 5

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text into one feature vector. Texts that are null or have no words get all zeros.

        The features are the mean and standard deviation of the word vectors, the norm of that mean, the mean cosine
        similarity of words one and two positions apart, and the fractions of distinct unigrams and bigrams.
        """
        words = split_words(texts, detach_punctuation=True)
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for features, row_indices in zip(
            pooled,
            words.by_text(_hashes_to_row_indices(words.hashes(), len(self.table))),
        ):
            if len(row_indices):
                features[:] = self._pool_text(row_indices)
        return pooled

    def _pool_text(self, row_indices: np.ndarray) -> np.ndarray:
        mean = np.zeros(self.table.shape[1])
        mean_square = np.zeros(self.table.shape[1])
        lag_similarities = np.zeros(2)
        for start in range(0, len(row_indices), _WORDS_PER_CHUNK):
            with_lookahead = self.table.take(
                row_indices[start : start + _WORDS_PER_CHUNK + 2], axis=0
            )
            vectors = with_lookahead[:_WORDS_PER_CHUNK]
            weights = np.full(len(vectors), 1 / len(row_indices), np.float32)
            mean += weights @ vectors
            mean_square += weights @ vectors**2
            for lag in (1, 2):
                shifted = with_lookahead[lag : lag + _WORDS_PER_CHUNK]
                lag_similarities[lag - 1] += np.vdot(
                    vectors[: len(shifted)], shifted
                ) / len(row_indices)
        distinct_counts = len(sorted_set(row_indices)), 1 + len(
            sorted_set(row_indices[:-1] * len(self.table) + row_indices[1:])
        )
        stddev = np.sqrt(np.maximum(mean_square - mean**2, 0))
        return np.concatenate(
            [
                mean,
                stddev,
                [np.linalg.norm(mean)],
                lag_similarities,
                np.divide(distinct_counts, len(row_indices)),
            ]
        )


def _hashes_to_row_indices(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(num_buckets)).astype(np.int64)


def _accumulate_context_vectors(sums: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add adjacent words' index vectors to ``sums``. Separate left and right index vectors encode word order."""
    words, (num_rows, dimensions) = (
        split_words(batch["text"], detach_punctuation=True),
        sums.shape,
    )
    hashes = words.hashes()
    is_same_text = np.diff(words.owners()) == 0
    left_ids, right_ids = (
        codes[is_same_text].astype(np.int64)
        for codes in (words.codes[:-1], words.codes[1:])
    )
    row_starts = _hashes_to_row_indices(hashes, num_rows) * dimensions
    for target_ids, context_ids in ((left_ids, right_ids), (right_ids, left_ids)):
        starts = row_starts[target_ids]
        for sign in _INDEX_SIGNS:
            hashes = mix64(hashes)
            np.add.at(
                sums.ravel(),
                starts + _hashes_to_row_indices(hashes, dimensions)[context_ids],
                sign,
            )

"""Tokenize and dictionary-encode a batch of texts, so that downstream steps process each distinct word once."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from orderlake.llm.arrays import to_binary_array, flatten_to_bytes

_SPACE, _WORD, _PUNCTUATION = range(3)
_WORD_KINDS = bytes(
    _SPACE if chr(byte) in string.whitespace else _WORD for byte in range(256)
)
_TOKEN_KINDS = bytes(
    _PUNCTUATION if chr(byte) in string.punctuation else _WORD_KINDS[byte]
    for byte in range(256)
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words as UTF-8 bytes. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each code belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per text by looking up its words in ``values``, which has one entry per vocabulary word."""
        token_values = values[self.codes]
        return (
            token_values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )


def byte_pair_indices(data: np.ndarray) -> np.ndarray:
    """Return the index of each adjacent byte pair in a flattened 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def split_at_boundaries(
    data: np.ndarray,
    text_offsets: np.ndarray,
    split_mask: np.ndarray,
    keep_mask: np.ndarray | None = None,
) -> EncodedWords:
    """Split flattened texts after each byte set in ``split_mask``. Filter words by ``keep_mask`` at their first byte."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets)
    starts = word_offsets[:-1]
    if keep_mask is not None:
        word_mask = keep_mask[starts]
        words = words.filter(word_mask)
        starts = starts[word_mask]
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def split_words(texts: pa.Array, detach_punctuation: bool = False) -> EncodedWords:
    """Split on ASCII whitespace, optionally treating each run of ASCII punctuation as a separate word."""
    data, text_offsets = flatten_to_bytes(texts)
    kinds = np.frombuffer(
        data.tobytes().translate(_TOKEN_KINDS if detach_punctuation else _WORD_KINDS),
        np.uint8,
    )
    return split_at_boundaries(
        data, text_offsets, kinds[1:] != kinds[:-1], kinds != _SPACE
    )


def lower_code_points(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the code points of each lowercased text, padded with a space at both ends. Nulls are treated as empty."""
    for text in (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    ):
        yield np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
        )

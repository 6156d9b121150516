"""Tokenize texts with a ``tokenizers`` file and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlake.llm.arrays import flatten_to_bytes, concat_ranges
from orderlake.llm.tables import select_document_texts
from orderlake.llm.tasks import map_batches, iter_text_slices
from orderlake.llm.words import byte_pair_indices, split_at_boundaries

_WORD_CACHE_SIZE = 2**20
_BYTES_AT_ONCE, _TEXTS_AT_ONCE = 3 * 2**20, 256
# A mix of word types and separators, used to detect whether a tokenizer's output depends on what separates words.
_PROBE_TEXT = "  It's 42 o'clock,\tnaïve Café!\n\nx - y\r\n\x0b中文 \u0301a\x0c(end). a.b, so... No?! x;'s y:) "


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_SPACE = _build_byte_mask(string.whitespace)
# Whether there is a word boundary between two bytes: at whitespace, or where sentence punctuation follows a letter.
_IS_WORD_BOUNDARY = (_IS_SPACE[:, None] != _IS_SPACE) | np.outer(
    _build_byte_mask(string.ascii_letters), _build_byte_mask(".,;:!?")
)


class Encoder:
    """Encodes and caches each distinct word if the tokenizer handles words independently, and encodes whole texts otherwise."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema(
            dict.fromkeys(["word", "ids"], pa.large_binary())
        ).empty_table()
        probes = pa.array(
            [
                _PROBE_TEXT,
                *map(str, self._tokenizer.get_added_tokens_decoder().values()),
            ]
        )
        self.words_are_apart = all(
            map(
                np.array_equal,
                self._by_word(probes),
                flatten_to_bytes(self._encode(probes)),
            )
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets that delimit each text."""
        data, offsets = (
            self._by_word(texts)
            if self.words_are_apart
            else flatten_to_bytes(self._encode(texts))
        )
        return data.view(np.int32), offsets // 4

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        words = split_at_boundaries(
            data,
            offsets,
            _IS_WORD_BOUNDARY.take(byte_pair_indices(data)),
            ~_IS_SPACE.take(data),
        )
        token_ids, word_offsets = flatten_to_bytes(
            self._remembered(words.vocabulary).take(words.codes)
        )
        return token_ids, word_offsets[words.bounds]

    def _remembered(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids via the cache. A full cache evicts its newer half, as frequent words are seen early."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known = self._known[: _WORD_CACHE_SIZE // 2]
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_entries = pa.table(
            {
                "word": vocabulary.take(miss_indices),
                "ids": self._encode(vocabulary.take(miss_indices)),
            }
        )
        entries = pa.concat_tables(
            [self._known.filter(vocab_indices.is_valid()), new_entries]
        )
        self._known = pa.concat_tables([self._known, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(np.concatenate([hit_indices, miss_indices]).argsort())
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes. Encodes in small batches because the tokenizer's results are large."""
        raw_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        chunks = batched(
            (text.decode(errors="replace") for text in raw_texts), _TEXTS_AT_ONCE
        )
        encoded_chunks = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return pa.array(
            [
                array("i", encoding.ids).tobytes()
                for chunk in encoded_chunks
                for encoding in chunk
            ],
            pa.large_binary(),
        )


@dataclass(frozen=True)
class _TokenizerDefinition:
    """The ``text`` of a tokenizer file. Each worker caches its encoder across tasks for the lifetime of the broadcast."""

    text: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.text)


def tokenize_into_pieces(
    documents_df: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens``; only the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its token offset as ``start``, its ``length``, its ``ids`` and
    ``ids_crc32``, their checksum as little-endian 32-bit integers. A null or empty text produces only ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents_df.sparkSession.sparkContext.broadcast(
            _TokenizerDefinition(file.read())
        )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return map_batches(
        select_document_texts(documents_df),
        partial(_tokenize_batch, definition, end_id, max_tokens),
        schema,
    )


def _tokenize_batch(
    definition: Broadcast, end_id: int, max_tokens: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    for chunk in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
        token_ids, offsets = definition.value.encoder(batch["text"][chunk])
        token_ids, offsets = np.insert(token_ids, offsets[1:], end_id).astype(
            "<i4"
        ), offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // max_tokens)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * max_tokens, len(token_ids)
        )
        yield {
            "doc_id": batch["doc_id"][chunk].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(piece_tokens)
                for piece_tokens in np.split(token_ids, piece_offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets.astype(np.int32), token_ids),
        }

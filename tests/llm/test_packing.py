import math
import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import pack_documents, pack_pieces, packed_sequences, tokens
from orderlake.llm.packing_plan import (
    PlacementIndex,
    apply_linear_grouping,
    plan_packing,
)
from orderlake.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def validate_and_count_sequences(lengths, sequence_ids, offsets, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, groups=256):
    plan = plan_packing(
        np.bincount(np.array(lengths, int), minlength=capacity + 1), groups, 1 / 8
    )
    return validate_and_count_sequences(
        sorted(lengths), *PlacementIndex(plan).seats(np.arange(len(lengths))), capacity
    )


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_and_are_packed_contiguously(spark, name):
    tokenizer_edge_cases = [
        "ΟΔΟΣ ΟΔΟΣ. e ́ it 's it's",
        "a<|endoftext|> b\xa0c d\x1ce\x85f",
        generate_text(0, 5000),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *tokenizer_edge_cases,
                *(generate_text(seed % 30, seed % 30) for seed in range(90)),
            ]
        )
    )
    packed_df = pack_documents(
        documents(spark, texts), resolve_tokenizer_path(name), end_id=1, capacity=64
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    expected = []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert [(row.doc_id, row.piece, row.start, row.ids) for row in rows] == expected
    assert all(
        (row.length, row.ids_crc32)
        == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in rows
    )

    sequences = {
        row.sequence_id: row.ids for row in packed_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(
        *zip(*((row.length, row.sequence_id, row.offset) for row in rows)), 64
    ) == len(sequences)
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in rows
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *"aJst'.,!?<|=#1 \t\n\x0b\x1c\x85\xa0Σİé中",
        "\u030c",
        "\u0338",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    encoder = tokens.Encoder(tokenizer.to_str())
    ids, offsets = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.words_are_apart
        and [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        == expected
    )


def test_deduplicates_doc_ids_and_handles_empty_input(spark):
    def pack_rows(rows):
        return pack_documents(
            documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).select("doc_id", "length")

    assert pack_rows([(1, "a"), (1, "b c"), (1, "b c"), (None, "d")]).collect() == [
        (1, 3)
    ]
    assert pack_rows([]).collect() == []


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=120), st.integers(1, 30))
def test_plan_assigns_every_piece(lengths, groups):
    assert (
        math.ceil(sum(lengths) / 50)
        <= count_planned_sequences(lengths, 50, groups)
        <= len(lengths)
    )


def test_linear_grouping_uses_equal_size_groups_and_rounds_lengths_up():
    sizes, counts = apply_linear_grouping(
        np.bincount([1, 2, 3, 4, 5, 6, 9, 9, 9, 9]), longest_small=2, groups=4
    )
    assert (sizes.tolist(), counts.tolist()) == ([4, 6, 9], [2, 2, 4])


def test_plan_is_optimal_where_best_fit_decreasing_is_not():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    # Five groups fit these lengths exactly. Other group counts round a few piece lengths up.
    assert (
        count_planned_sequences(lengths, 100, groups=5),
        best_fit_decreasing(lengths, 100),
    ) == (900, 1100)
    assert count_planned_sequences(lengths, 100) <= 909


def test_plan_for_trillion_pieces_is_compact_and_near_lower_bound():
    lengths = np.clip(
        np.random.default_rng(0).lognormal(6.4, 1, 200_000), 1, 4096
    ).astype(int)
    histogram = np.bincount(lengths) * 5_000_000
    plan = plan_packing(histogram, 256, 1 / 8)
    assert len(plan) < 20_000
    assert (
        sum(pattern.sequences for pattern in plan)
        <= 1.005 * (histogram @ np.arange(4097)) / 4096
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, data_dir):
    pieces = packed_pieces(spark, data_dir / "sf0.01").toPandas()
    num_sequences = validate_and_count_sequences(
        pieces.length, pieces.sequence_id, pieces.offset, 4096
    )
    assert num_sequences <= 1.01 * math.ceil(pieces.length.sum() / 4096)

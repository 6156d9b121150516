"""The lattice of all segmentations of texts into the pieces of a SentencePiece model."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from orderlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    find_run_starts,
)
from orderlake.llm.words import byte_pair_indices, split_at_boundaries

NONE = -1

_SPACE_MARK = "▁"
_SPACE = ord(" ")


class Vocabulary:
    """A model's pieces as UTF-8 bytes, with their log probabilities and a lookup trie."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        bytes_by_id = {
            i: bytes.fromhex(processor.id_to_piece(i)[3:5])
            for i in ids
            if processor.is_byte(i)
        }
        if len(bytes_by_id) != 256:
            raise ValueError(
                "the model needs byte fallback, so that every text can be spelt"
            )
        special_ids = {
            i
            for i in ids
            if processor.is_control(i)
            or processor.is_unknown(i)
            or processor.is_unused(i)
        }
        normal_ids = [i for i in ids if i not in special_ids and i not in bytes_by_id]
        pieces = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in normal_ids
        }

        self.spellings = pa.array(
            [pieces.get(i) or bytes_by_id.get(i, b"") for i in ids], pa.large_binary()
        )
        self.byte_pieces = np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32)
        self.log_probs = np.zeros(len(ids))
        self.log_probs[normal_ids] = _scores_to_log_probs(
            np.array([processor.get_score(i) for i in normal_ids])
        )
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build the trie. State 0 is the root and also means no match. ``joins`` flags byte bigrams within pieces."""
        prefixes = sorted(
            {
                piece[:stop]
                for piece in pieces.values()
                for stop in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.steps = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.joins = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self.steps[states[prefix[:-1]], prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self.joins[prefix[-2], prefix[-1]] = True
        self.piece_at = np.full(len(states), NONE, np.int32)
        self.piece_at[[states[piece] for piece in pieces.values()]] = list(pieces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space that encoding adds."""
        data, piece_bounds = flatten_to_bytes(self.spellings.take(ids.flatten()))
        bounds = piece_bounds[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = np.diff(bounds) > 0
        has_prefix[has_prefix] = data[bounds[:-1][has_prefix]] == _SPACE
        return to_binary_array(
            np.delete(data, bounds[:-1][has_prefix]),
            bounds - sizes_to_offsets(has_prefix),
        )


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _scores_to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE scores are only ranks, so derive log probabilities from Zipf's law."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


class Lattice:
    """The segmentation lattices for a batch of texts.

    Texts are split into words at boundaries that no piece can span, and each distinct word gets one lattice. A node
    is a byte position in a word. Its edges, from ``first_edge[node]``, are the pieces that start there, longest
    first. An edge's ``chance`` is its transition probability: the fraction of all paths from its node that take it,
    with each path weighted by its pieces' probabilities to the power ``alpha``.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float) -> None:
        data, bounds = flatten_to_bytes(texts)
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], _SPACE)
        self.text_bounds = bounds + sizes_to_offsets(non_empty)
        words = split_at_boundaries(
            data, self.text_bounds, ~vocabulary.joins.take(byte_pair_indices(data))
        )
        word_bytes, word_bounds = flatten_to_bytes(words.vocabulary)

        # Number nodes by the bytes remaining in their word, so that each depends only on lower-numbered nodes.
        remaining = np.repeat(word_bounds[1:], np.diff(word_bounds)) - np.arange(
            len(word_bytes)
        )
        offsets = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))), stable=True
        )
        remaining = remaining[offsets]
        node_at = np.full(len(offsets) + 1, NONE)
        node_at[offsets] = np.arange(len(offsets))
        self._find_edges(vocabulary, word_bytes, offsets, remaining)
        self.word_nodes = node_at[word_bounds[:-1]][words.codes]
        self.word_starts = sizes_to_offsets(np.diff(word_bounds)[words.codes])[:-1]
        node_at[word_bounds] = NONE
        self.target = node_at[offsets[self.source] + self.length]
        self.log_chance = self._weigh_edges(
            alpha * vocabulary.log_probs[self.piece], find_run_starts(remaining)
        )
        self.chance = np.exp(self.log_chance)
        # The last edge of each node absorbs any probability mass lost to rounding.
        self.chance[self.first_edge[1:] - 1] = np.inf

    def _find_edges(
        self,
        vocabulary: Vocabulary,
        word_bytes: np.ndarray,
        offsets: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        """Build the edges by walking the trie from all nodes at once. Unmatched nodes use byte fallback."""
        nodes = np.arange(len(offsets))
        state = np.zeros(len(offsets), np.int64)
        degree = np.zeros(len(offsets), np.int64)
        matches = []
        length = 0
        while len(nodes):
            state = vocabulary.steps.ravel()[
                state << 8 | word_bytes[offsets[nodes] + length]
            ].astype(np.int64)
            length += 1
            piece = vocabulary.piece_at[state]
            matched = np.flatnonzero(piece != NONE)
            matches.append((nodes[matched], piece[matched], length))
            degree[nodes[matched]] += 1
            active = np.flatnonzero((state > 0) & (remaining[nodes] > length))
            nodes, state = nodes[active], state[active]
        unmatched = np.flatnonzero(degree == 0)
        matches.append(
            (unmatched, vocabulary.byte_pieces[word_bytes[offsets[unmatched]]], 1)
        )
        degree[unmatched] = 1

        self.first_edge, self.source = sizes_to_offsets(degree), np.repeat(
            np.arange(len(offsets), dtype=np.int32), degree
        )
        self.piece, self.length = np.empty((2, self.first_edge[-1]), np.int32)
        cursors = self.first_edge[1:].copy()
        for nodes, pieces, length in matches:
            cursors[nodes] = edges = cursors[nodes] - 1
            self.piece[edges], self.length[edges] = pieces, length

    def _weigh_edges(self, scores: np.ndarray, level_starts: np.ndarray) -> np.ndarray:
        """Return edge log probabilities. A backward pass sums the path weights from each node to its word's end."""
        log_beta = np.zeros(len(self.first_edge))
        for start, stop in zip(
            level_starts.tolist(), [*level_starts[1:].tolist(), len(log_beta) - 1]
        ):
            first_edges = self.first_edge[start:stop]
            edges = slice(self.first_edge[start], self.first_edge[stop])
            scores[edges] += log_beta[self.target[edges]]
            log_beta[start:stop] = np.logaddexp.reduceat(
                scores[edges], first_edges - edges.start
            )
        return scores - log_beta[self.source]

    def descend(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample one path through every text. Return the edge that starts at each byte, or ``NONE``."""
        path = np.full(len(uniforms), NONE, np.int32)
        nodes = self.word_nodes
        offsets = self.word_starts
        while len(nodes):
            edges = self.first_edge[nodes]
            residual = uniforms[offsets] - self.chance[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self.chance[edges[pending]]
                pending = pending[residual[pending] >= 0]
            path[offsets], nodes = edges, self.target[edges]
            active = np.flatnonzero(nodes != NONE)
            nodes = nodes[active]
            offsets = offsets[active] + self.length[edges[active]]
        return path

    def detour(
        self, path: np.ndarray, offset: int, edge: int, uniforms: np.ndarray
    ) -> None:
        """Force ``path`` to take ``edge`` at byte ``offset``, and resample the rest of that word in place."""
        while True:
            path[offset], path[offset + 1 : offset + self.length[edge]] = edge, NONE
            offset = offset + self.length[edge]
            node = self.target[edge]
            if node == NONE:
                return
            edge = self.first_edge[node]
            residual = uniforms[offset]
            while residual >= self.chance[edge]:
                edge, residual = edge + 1, residual - self.chance[edge]

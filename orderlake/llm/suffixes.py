"""Select the suffixes that must be sorted to find duplicate windows.

Each window of a text is anchored at its minimizer: the first position whose prefix has the smallest hash.
Identical windows select the same offset, and adjacent windows usually share an anchor. Sorting only the suffixes at
the anchors, about one in forty, is therefore enough to group all identical windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderlake.llm.arrays import GOLDEN_RATIO, flatten_to_bytes, find_run_starts, mix64
from orderlake.llm.tasks import compress, decompress

_ANCHOR_PREFIX_BYTES = 16
_POSITION_BITS = 17
_WINDOWS_PER_CHUNK = 2**15
_WINDOWS_PER_BATCH = 2**22
_SUFFIXES_PER_BATCH = 2**17

MAX_WINDOW_BYTES = 4096


@dataclass(frozen=True)
class WindowShape:
    """Dimensions of a ``length``-byte window. An anchor's ``lead``-byte prefix lies inside every window that selects it."""

    length: int

    @property
    def lead(self) -> int:
        return min(_ANCHOR_PREFIX_BYTES, 2 ** (self.length.bit_length() - 1))

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.length - self.lead

    @property
    def windows_per_anchor(self) -> float:
        """Average number of windows per anchor in non-repetitive text."""
        return self.reach / 2 + 1

    @property
    def key_type(self) -> np.dtype:
        return np.dtype(f"S{self.lead + 8}")

    def covered(self, min_distance: np.ndarray, max_distance: np.ndarray) -> np.ndarray:
        """Return a mask of the context bytes in windows starting ``min_distance`` to ``max_distance`` before the anchor."""
        offset_in_window = (
            np.arange(self.reach + self.length) - np.arange(self.reach, -1, -1)[:, None]
        )
        return (offset_in_window >= 0)[max_distance] & (offset_in_window < self.length)[
            min_distance
        ]


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchors, each representing the windows that start ``nearest`` to ``farthest`` bytes before it.

    Each row of ``context`` holds the text from ``reach`` bytes before the anchor to ``length`` bytes after it.
    """

    doc_id: np.ndarray
    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    context: np.ndarray

    def leads(self, shape: WindowShape) -> np.ndarray:
        return self.context[:, shape.reach : shape.length]

    def range_keys(self, shape: WindowShape) -> np.ndarray:
        """Return each prefix salted with a hash of its location, so a frequent prefix can be split across buckets."""
        salt = mix64(mix64(self.doc_id) + self.position.astype(np.uint64))
        return (
            np.hstack([self.leads(shape), salt[:, None].view(np.uint8)])
            .view(shape.key_type)
            .ravel()
        )

    def pack(self, rows: np.ndarray, shape: WindowShape) -> tuple[bytes, bytes]:
        """Serialize ``rows`` as two compressed buffers: their numeric metadata and the bytes their windows cover."""
        metadata = np.stack(
            [
                column[rows]
                for column in (self.doc_id, self.position, self.nearest, self.farthest)
            ]
        )
        return compress(metadata), compress(
            self.context[rows][shape.covered(*metadata[2:])]
        )

    @classmethod
    def unpack(
        cls,
        packed_metadata: Sequence[bytes],
        packed_texts: Sequence[bytes],
        shape: WindowShape,
    ) -> Suffixes:
        columns = np.hstack(
            [decompress(buffer, np.int64).reshape(4, -1) for buffer in packed_metadata]
        )
        is_covered = shape.covered(*columns[2:])
        context = np.zeros(is_covered.shape, np.uint8)
        context[is_covered] = np.concatenate(
            [decompress(buffer, np.uint8) for buffer in packed_texts]
        )
        return cls(*columns, context)


def iter_anchored_suffixes(
    doc_ids: pa.Array, texts: pa.Array, shape: WindowShape
) -> Iterator[Suffixes]:
    """Yield the anchored suffixes for all windows of ``texts``. Batch size is bounded even for a single huge text."""
    data, offsets = flatten_to_bytes(texts)
    window_counts = np.maximum(np.diff(offsets) - shape.length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(window_counts)), run_lengths)
    contexts = sliding_window_view(
        np.pad(data, (shape.reach, shape.length)), shape.reach + shape.length
    )

    def find_anchor_runs(chunk_start: int) -> np.ndarray:
        starts = np.flatnonzero(
            is_window_start[chunk_start : chunk_start + _WINDOWS_PER_CHUNK]
        )
        window_anchors = _select_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + shape.length - 1],
            shape,
        )[starts]
        run_starts = find_run_starts(window_anchors)
        anchors = window_anchors[run_starts]
        return np.stack(
            [
                chunk_start + anchors,
                anchors - starts[np.roll(run_starts, -1) - 1],
                anchors - starts[run_starts],
            ]
        )

    chunk_starts = range(0, len(data) - shape.length + 1, _WINDOWS_PER_CHUNK)
    for batch in batched(chunk_starts, _WINDOWS_PER_BATCH // _WINDOWS_PER_CHUNK):
        runs = np.hstack([find_anchor_runs(chunk_start) for chunk_start in batch])
        # Periodic text has an anchor in every period, so it can produce up to forty times as many anchors.
        for start in range(0, runs.shape[1], _SUFFIXES_PER_BATCH):
            anchors, min_distance, max_distance = runs[
                :, start : start + _SUFFIXES_PER_BATCH
            ]
            doc_indices = np.searchsorted(offsets, anchors, "right") - 1
            yield Suffixes(
                doc_ids.to_numpy()[doc_indices],
                anchors - offsets[doc_indices],
                min_distance,
                max_distance,
                contexts[anchors],
            )


def _select_anchors(data: np.ndarray, shape: WindowShape) -> np.ndarray:
    """Return the anchor (minimizer) position for each window of ``data``."""
    num_positions = len(data) - shape.lead + 1
    step = min(shape.lead, 8)
    hashes = np.full(num_positions, GOLDEN_RATIO)
    for offset in range(0, shape.lead, step):
        hashes ^= np.ndarray(num_positions, f"<u{step}", data, offset, strides=1)
        hashes ^= hashes >> 32
        hashes *= GOLDEN_RATIO
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    rolling_min = hashes & ~position_mask | np.arange(num_positions, dtype=np.uint64)
    span = 1
    while span <= shape.reach:
        shift = min(span, shape.reach + 1 - span)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        span = span + shift
    return (rolling_min & position_mask).view(np.int64)

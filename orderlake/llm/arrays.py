"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer. All output bits are well mixed."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def ngram_hashes(values: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Hash all n-grams for n from 1 to ``max_n``. The high bits of each hash are the best mixed."""
    hashes = [values.astype(np.uint64) * GOLDEN_RATIO]
    for shift in range(1, max_n):
        hashes.append((hashes[-1][:-1] ^ values[shift:]) * GOLDEN_RATIO)
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_set(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )


def from_list_array(list_array: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list array to a list of NumPy arrays. Inverse of ``to_list_array``."""
    return list(list_array.to_numpy())

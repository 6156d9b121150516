"""Sort the suffixes of one bucket and find the windows that duplicate an earlier window."""

from __future__ import annotations

import numpy as np
import pandas as pd

from orderlake.llm.arrays import sizes_to_offsets, concat_ranges
from orderlake.llm.suffixes import Suffixes, WindowShape


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using Bentley and Sedgewick's algorithm (SoDA 1997).

    Each range of rows is partitioned three ways around a random pivot's key at the current depth, and the equal
    partition advances to the next key. Keys are eight bytes, and all unsorted ranges are partitioned at once.
    """
    keys = (
        np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)])
        .view(">u8")
        .T.astype(np.uint64, order="C")
    )
    max_depth, num_rows = keys.shape
    order, rows, rng = (
        np.empty(num_rows, np.int64),
        np.arange(num_rows),
        np.random.default_rng(0),
    )
    sizes = np.array([num_rows])
    output_offsets = np.array([0])
    depths = np.array([0])
    while len(rows):
        starts = sizes_to_offsets(sizes)[:-1]
        key = keys.ravel()[np.repeat(depths * num_rows, sizes) + rows]
        pivot = np.repeat(key[starts + rng.integers(sizes)], sizes)
        masks = key < pivot, key == pivot, key > pivot
        num_less, num_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks[:2]
        )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + num_less,
                output_offsets + num_less + num_equal,
            ]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        is_sorted = (sizes <= 1) | (depths == max_depth)
        is_row_sorted = np.repeat(is_sorted, sizes)
        order[concat_ranges(output_offsets[is_sorted], sizes[is_sorted])] = rows[
            is_row_sorted
        ]
        rows, sizes, output_offsets, depths = (
            rows[~is_row_sorted],
            sizes[~is_sorted],
            output_offsets[~is_sorted],
            depths[~is_sorted],
        )
    return order


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix (LCP) of each row and the previous row."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def _longest_match_lengths(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the maximum LCP of each row in ``order`` with any other, and 0 for rows not in ``order``."""
    lcp = compute_lcp_array(strings[order])
    match_lengths = np.zeros(len(strings), np.int64)
    match_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return match_lengths


def find_repeated_windows(suffixes: Suffixes, shape: WindowShape) -> np.ndarray:
    """Return a mask of the windows that also occur earlier, indexed by suffix and start distance before the anchor.

    Suffixes are sorted twice: by the following bytes and by the preceding bytes. Two windows are
    equal if, in both orders, no LCP between their suffixes is too short to cover that side of the window.
    """
    forward_context = suffixes.context[:, shape.reach :]
    backward_context = suffixes.context[:, shape.length - 1 :: -1]
    forward_order = multikey_quicksort(forward_context)
    forward_match_lengths = _longest_match_lengths(forward_context, forward_order)
    rows = np.flatnonzero(forward_match_lengths + suffixes.farthest >= shape.length)
    backward_order = rows[multikey_quicksort(backward_context[rows])]
    backward_match_lengths = (
        _longest_match_lengths(backward_context, backward_order) - shape.lead
    )
    rows = rows[
        forward_match_lengths[rows] + backward_match_lengths[rows] >= shape.length
    ]
    rows = rows[np.lexsort((suffixes.position[rows], suffixes.doc_id[rows]))]

    def compute_ranks_and_lcp(
        strings: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = order[np.isin(order, rows)]
        rank = np.zeros(len(strings), np.int64)
        rank[order] = np.arange(len(order))
        return rank[rows], compute_lcp_array(strings[order])

    forward_rank, forward_lcp = compute_ranks_and_lcp(forward_context, forward_order)
    backward_rank, backward_lcp = compute_ranks_and_lcp(
        backward_context, backward_order
    )
    min_distance = suffixes.nearest[rows]
    max_distance = suffixes.farthest[rows]
    is_duplicate = np.zeros((len(forward_context), shape.reach + 1), bool)
    for distance in range(shape.reach + 1):
        candidates = np.flatnonzero(
            (min_distance <= distance) & (distance <= max_distance)
        )
        forward_group = np.cumsum(forward_lcp < shape.length - distance)[
            forward_rank[candidates]
        ]
        backward_group = np.cumsum(backward_lcp < shape.lead + distance)[
            backward_rank[candidates]
        ]
        is_duplicate[rows[candidates], distance] = (
            pd.Series(forward_group * (len(rows) + 1) + backward_group)
            .duplicated()
            .to_numpy()
        )
    return is_duplicate

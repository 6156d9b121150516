"""Plan a bin packing from a length histogram, using the scheme of Fernandez de la Vega and Lueker (1981).

Sequences with the same layout are planned together as a ``SequenceGroup``, so the plan's size depends on the
capacity and not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

from orderlake.llm.configurations import solve_configurations

_BY_REMAINING_CAPACITY = attrgetter("room")


@dataclass(frozen=True)
class SequenceGroup:
    """Sequences that share a remaining capacity (``room``) and a layout of (length, count) pairs (``content``)."""

    sequences: int
    room: int
    content: tuple[tuple[int, int], ...] = ()

    def with_pieces(
        self, num_sequences: int, length: int, num_pieces: int
    ) -> SequenceGroup:
        return SequenceGroup(
            num_sequences,
            self.room - length * num_pieces,
            (*self.content, (length, num_pieces)),
        )


def plan_packing(
    histogram: np.ndarray, groups: int, small_fraction: float
) -> list[SequenceGroup]:
    """Pack ``histogram[length]`` pieces of each length into sequences of ``len(histogram) - 1`` tokens.

    Lengths above ``small_fraction`` of that capacity are rounded up within ``groups`` equal-sized groups. The best
    configurations of the rounded sizes are then filled with actual lengths, and the rest is packed by best fit.
    """
    capacity = len(histogram) - 1
    remaining_counts = histogram.copy()
    sizes, demand = apply_linear_grouping(
        histogram, int(small_fraction * capacity), groups
    )
    plan = []
    for configuration, num_sequences in solve_configurations(sizes, demand, capacity):
        filled = [SequenceGroup(num_sequences, capacity)]
        for size in np.repeat(sizes, configuration)[::-1].tolist():
            filled = [
                subgroup
                for group in filled
                for subgroup in _fill_slots(group, size, remaining_counts)
            ]
        plan += filled
    plan.sort(key=_BY_REMAINING_CAPACITY)
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        _pack_best_fit(plan, length, int(remaining_counts[length]), capacity)
    return plan


def apply_linear_grouping(
    histogram: np.ndarray, longest_small: int, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and counts of the large pieces after rounding each up to its group's maximum length."""
    cumulative_counts = np.cumsum(
        np.where(np.arange(len(histogram)) > longest_small, histogram, 0)
    )
    group_ends = np.unique(cumulative_counts[-1] * np.arange(groups + 1) // groups)
    sizes, size_indices = np.unique(
        np.searchsorted(cumulative_counts, group_ends[1:]), return_inverse=True
    )
    return sizes, np.bincount(size_indices, np.diff(group_ends)).astype(np.int64)


def _fill_slots(
    group: SequenceGroup, slot_size: int, remaining_counts: np.ndarray
) -> Iterator[SequenceGroup]:
    """Assign each sequence the longest remaining piece that fits in ``slot_size``."""
    num_unfilled, length = group.sequences, slot_size
    while num_unfilled:
        if num_assigned := min(num_unfilled, int(remaining_counts[length])):
            yield group.with_pieces(num_assigned, length, 1)
        remaining_counts[length] -= num_assigned
        num_unfilled = num_unfilled - num_assigned
        length = length - 1


def _pack_best_fit(
    plan: list[SequenceGroup], length: int, num_pieces: int, capacity: int
) -> None:
    """Put each piece in the fullest sequence it fits in, or a new one. ``plan`` stays sorted by remaining capacity."""
    while num_pieces:
        index = bisect_left(plan, length, key=_BY_REMAINING_CAPACITY)
        group = (
            plan.pop(index)
            if index < len(plan)
            else SequenceGroup(num_pieces, capacity)
        )
        pieces_per_sequence = min(group.room // length, num_pieces)
        num_sequences = min(group.sequences, num_pieces // pieces_per_sequence)
        insort(
            plan,
            group.with_pieces(num_sequences, length, pieces_per_sequence),
            key=_BY_REMAINING_CAPACITY,
        )
        if group.content and num_sequences < group.sequences:
            insort(
                plan,
                replace(group, sequences=group.sequences - num_sequences),
                key=_BY_REMAINING_CAPACITY,
            )
        num_pieces -= num_sequences * pieces_per_sequence


class PlacementIndex:
    """Maps a piece's zero-based rank, among all pieces ordered by length, to its placement."""

    def __init__(self, plan: list[SequenceGroup]) -> None:
        rows, first_sequence = [], 0
        for group in plan:
            offset = 0
            for length, num_pieces in group.content:
                rows.append(
                    (
                        length,
                        first_sequence,
                        offset,
                        num_pieces,
                        num_pieces * group.sequences,
                    )
                )
                offset += length * num_pieces
            first_sequence += group.sequences
        by_length = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._length, self._sequence, self._offset, self._each, slot_counts = (
            by_length.T
        )
        self._first_rank = np.cumsum(slot_counts) - slot_counts

    def seats(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and token offset for each rank."""
        row = np.searchsorted(self._first_rank, ranks, "right") - 1
        sequence, slot = np.divmod(ranks - self._first_rank[row], self._each[row])
        return (
            self._sequence[row] + sequence,
            self._offset[row] + slot * self._length[row],
        )

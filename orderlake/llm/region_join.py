"""Task-local Voronoi join: recursively partition a region by two pivots until all-pairs comparison is worthwhile."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import from_list_array, sorted_set
from orderlake.llm.links import LinkCounter, iter_side_pairs

# Widen windows by this much so that rounding never excludes a candidate. Links are verified in integer arithmetic.
ROUNDING_TOLERANCE = 1e-9

_NEVER_SPLIT_THRESHOLD = 4
_ALWAYS_SPLIT_THRESHOLD = 256
_COLUMNS_PER_CHUNK = 8192

_SidePair = tuple[np.ndarray, np.ndarray]


def compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the size of the intersection of each ``left`` set with each ``right`` set."""
    flat_values = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(*map(sorted_set, flat_values), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_CHUNK):
        columns = common[start : start + _COLUMNS_PER_CHUNK]
        counts += (
            _build_incidence_matrix(left, flat_values[0], columns)
            @ _build_incidence_matrix(right, flat_values[1], columns).T
        ).astype(np.int64)
    return counts


def _build_incidence_matrix(
    sets: list[np.ndarray], flat_values: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    row_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    column_indices = np.searchsorted(columns[:-1], flat_values)
    matched = columns[column_indices] == flat_values
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[row_indices[matched], column_indices[matched]] = 1
    return matrix


class RegionJoin:
    """Finds the links among the ``members`` of one region; see ``voronoi_join`` for their schema."""

    def __init__(self, members: pa.Table, threshold: Fraction) -> None:
        self._members = members
        self._sets = from_list_array(members["shingles"])
        self._met_in = from_list_array(members["met_in"])
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._threshold = threshold
        self._tally = LinkCounter(members)

    def tallies(self) -> dict[str, np.ndarray]:
        for left, right in iter_side_pairs(self._members):
            self._join(left, right)
        return self._tally.columns()

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link similar rows between ``left`` and ``right``, as a self-join if both are the same object."""
        if len(left) < len(right):
            left, right = right, left
        if not len(right):
            return
        if len(left) > _NEVER_SPLIT_THRESHOLD:
            parts = self._split(left, right)
            if len(left) > _ALWAYS_SPLIT_THRESHOLD or sum(
                _count_pairs(*part) for part in parts
            ) < _count_pairs(left, right):
                for part in parts:
                    self._join(*part)
                return
        self._compare(left, right)

    def _split(self, left: np.ndarray, right: np.ndarray) -> list[_SidePair]:
        """Bisect ``left`` by each set's difference in distance to two far-apart pivots, and add the boundary window.

        The boundary is at the median, so equidistant sets are split evenly too. By the triangle inequality, the
        distance deltas of two linked sets differ by at most twice the maximum distance of a link.
        """
        rows = left if left is right else np.concatenate([left, right])
        first_pivot_dists = self._distances(rows, left[0])
        deltas = first_pivot_dists - self._distances(
            rows, left[first_pivot_dists[: len(left)].argmax()]
        )
        low, high = np.array_split(np.argsort(deltas[: len(left)]), 2)
        margin = deltas - deltas[high[0]]
        window = 2 * float(1 - self._threshold) + ROUNDING_TOLERANCE
        lower, upper = left[low], left[high]
        if left is right:
            return [
                (lower, lower),
                (upper, upper),
                (lower[margin[low] >= -window], upper[margin[high] <= window]),
            ]
        return [
            (lower, right[margin[len(left) :] <= window]),
            (upper, right[margin[len(left) :] >= -window]),
        ]

    def _distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        intersection, union = self._measure(rows, np.array([pivot]))
        return 1 - (intersection / union)[:, 0]

    def _measure(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        intersection = compute_intersection_sizes(
            [self._sets[row] for row in left], [self._sets[row] for row in right]
        )
        return intersection, self._sizes[left, None] + self._sizes[right] - intersection

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        intersection, union = self._measure(left, right)
        linked = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        linked &= (
            compute_intersection_sizes(
                [self._met_in[row] for row in left],
                [self._met_in[row] for row in right],
            )
            == 0
        )
        rows, columns = np.nonzero(np.triu(linked, 1) if left is right else linked)
        self._tally.link(left[rows], right[columns])


def _count_pairs(left: np.ndarray, right: np.ndarray) -> int:
    return len(left) * (len(left) - 1) // 2 if left is right else len(left) * len(right)

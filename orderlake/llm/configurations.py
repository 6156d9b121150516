"""Bin packing for a small number of distinct item sizes, using the configuration LP of Gilmore and Gomory (1961).

A configuration specifies how many items of each size go in one bin. Runtime depends on the number of distinct
sizes and the bin capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ITERATIONS = 60


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, bin count) pairs that cover ``demand``, except for any residual left by rounding."""
    if not len(sizes):
        return []
    basis, lp_counts = _solve_relaxation(sizes, demand, capacity)
    residual = demand.copy()
    bin_counts = np.zeros(len(lp_counts), np.int64)
    # Round all counts down, then round up where residual demand allows, largest fractional part first.
    for targets in (np.floor(lp_counts + _TOLERANCE), np.ceil(lp_counts - _TOLERANCE)):
        for row in np.argsort(np.floor(lp_counts) - lp_counts, stable=True):
            used = basis[row] > 0
            extra_bins = max(
                min(
                    int(targets[row]) - bin_counts[row],
                    (residual[used] // basis[row, used]).min(),
                ),
                0,
            )
            bin_counts[row] += extra_bins
            residual -= extra_bins * basis[row]
    return [(basis[row], int(bin_counts[row])) for row in np.flatnonzero(bin_counts)]


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation using revised simplex with column generation.

    Stops when the bin count is close to a proven lower bound, or at the iteration limit.
    """
    basis, inverse = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ITERATIONS):
        duals = np.maximum(inverse.sum(axis=0), 0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(lower_bound, duals @ demand / (candidates @ duals).max())
        if (inverse @ demand).sum() - lower_bound <= max(
            _OPTIMALITY_GAP * lower_bound, 0.5
        ):
            break
        for _ in sizes:
            values = candidates @ inverse.sum(axis=0)
            if values.max() <= 1 + _TOLERANCE:
                break
            _simplex_pivot(basis, inverse, candidates[values.argmax()], demand)
    return basis, inverse @ demand


def _simplex_pivot(
    basis: np.ndarray, inverse: np.ndarray, entering: np.ndarray, demand: np.ndarray
) -> int:
    """Pivot ``entering`` into the basis in place and return the row index of the leaving configuration."""
    direction = inverse @ entering
    eligible_rows = np.flatnonzero(direction > 1e-6)
    leaving = eligible_rows[
        ((inverse @ demand)[eligible_rows] / direction[eligible_rows]).argmin()
    ]
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    inverse[leaving], basis[leaving] = pivot_row, entering
    return leaving


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis and its inverse greedily.

    Each step fills a bin with the largest remaining sizes and repeats it until one size's demand is exhausted.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))
    remaining_indices = np.argsort(-sizes).tolist()
    while remaining_indices:
        configuration = np.zeros(len(sizes))
        free_capacity = capacity
        for size_idx in remaining_indices:
            configuration[size_idx], free_capacity = divmod(
                free_capacity, int(sizes[size_idx])
            )
        remaining_indices.remove(_simplex_pivot(basis, inverse, configuration, demand))
    return basis, inverse


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using one shared knapsack DP table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_idx, size in enumerate(sizes.tolist()):
        for start in range(size, capacity + 1, size):
            capacities = np.arange(start, min(start + size, capacity + 1))
            improved = capacities[
                best_value[capacities - size] + duals[size_idx]
                > best_value[capacities] + _TOLERANCE
            ]
            best_value[improved], last_item[improved] = (
                best_value[improved - size] + duals[size_idx],
                size_idx,
            )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        added_items = last_item[capacities[active_rows]]
        configurations[active_rows, added_items] += 1
        capacities[active_rows] -= sizes[added_items]
    return configurations

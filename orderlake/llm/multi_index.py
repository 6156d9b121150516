"""An inverted multi-index over unit vectors, based on Babenko and Lempitsky (CVPR 2012).

Each half of a vector is quantized with its own codebook. A cell is a pair of codewords, so two codebooks of *k*
codewords define a grid of *k* squared cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_PASSES = 10
_CALIBRATION_PAIRS = 8192
_ROWS_PER_CHUNK = 2048


def _distances(halves: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting the term that is constant across codewords."""
    return (codebook**2).sum(axis=1) - 2 * halves @ codebook.T


def _fit_codebook(
    halves: np.ndarray, num_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = halves[rng.choice(len(halves), num_codewords, replace=False)]
    chunks = np.array_split(halves, 1 + len(halves) // _ROWS_PER_CHUNK)
    for _ in range(_LLOYD_PASSES):
        assignments = np.concatenate(
            [_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=num_codewords)
        np.add.at(sums, assignments, halves)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Run k-means on each half of the ``sample`` vectors, with at most one codeword per vector."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            tuple(
                _fit_codebook(half, min(num_codewords, len(sample)), rng)
                for half in halves
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's nearest cell, then its second nearest, and so on through the grid.

        This is the multi-sequence algorithm, vectorized over the batch. With both codebooks sorted by distance,
        the visited cells form a prefix of each grid row, so only each row's first unvisited cell is a candidate.
        """
        first_dists, second_dists = map(
            _distances, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        first_codes = first_dists.argsort(axis=1, stable=True)
        second_codes = second_dists.argsort(axis=1, stable=True)
        first_dists = np.sort(first_dists, axis=1)
        second_dists = np.pad(
            np.sort(second_dists, axis=1), [(0, 0), (0, 1)], constant_values=np.inf
        )
        rows = np.arange(len(vectors))
        num_codewords = first_dists.shape[1]
        cursors = np.zeros(first_dists.shape, np.int32)
        next_cost = first_dists + second_dists[:, :1]
        for step in range(num_codewords * num_codewords):
            grid_row = next_cost[:, : step + 1].argmin(axis=1)
            yield first_codes[rows, grid_row] * num_codewords + second_codes[
                rows, cursors[rows, grid_row]
            ]
            cursors[rows, grid_row] += 1
            next_cost[rows, grid_row] = (
                first_dists[rows, grid_row]
                + second_dists[rows, cursors[rows, grid_row]]
            )

    def cells_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on pairs whose similarity is exactly ``cosine``.

        Pairs at the threshold are the hardest to find. They are generated by rotating sampled vectors towards
        other ones. As in the actual search, the vector with the lower cell id is the query.
        """
        origins, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        orthogonal = targets + 1e-6 * rng.standard_normal(targets.shape)
        orthogonal -= (orthogonal * origins).sum(axis=1, keepdims=True) * origins
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = cosine * origins + np.sqrt(1 - cosine**2) * orthogonal
        cell_ids = next(self.traverse(origins)), next(self.traverse(rotated))
        queries = np.where((cell_ids[0] < cell_ids[1])[:, None], origins, rotated)
        target_cells = np.maximum(*cell_ids)
        num_hits = num_probes = 0
        for cells in self.traverse(queries):
            num_hits = num_hits + np.count_nonzero(cells == target_cells)
            num_probes = num_probes + 1
            if num_hits >= recall * len(target_cells):
                break
        return num_probes

"""Exact nearest-neighbour search over a codebook using Orchard's algorithm (ICASSP 1991).

Each entry has a neighbour list of all entries sorted by distance. A search scans the list of its current best entry,
skips visited entries, and switches to the list of any closer entry it finds. By the triangle inequality, it can stop
at the first entry that is more than twice as far from the best entry as the query point is.
"""

from typing import NamedTuple

import numpy as np


class NearestNeighborResult(NamedTuple):
    """For each point: the nearest entry's index, its squared distance, and the number of distances computed."""

    entries: np.ndarray
    squares: np.ndarray
    measured: np.ndarray


class Codebook:
    """Integer vectors (``entries``) with precomputed neighbour lists. Four times any squared distance must fit in int64."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        pairwise_sq_dists = np.array(
            [_squared_norms(self.entries - entry) for entry in self.entries]
        )
        # The lists are flattened. Each position stores the next neighbour's squared distance, or a sentinel if last.
        self._neighbours = np.argsort(pairwise_sq_dists, axis=1, kind="stable").ravel()
        next_sq_dists = np.sort(pairwise_sq_dists, axis=1)[:, 1:]
        self._next_apart = np.pad(
            next_sq_dists, [(0, 0), (0, 1)], constant_values=np.iinfo(np.int64).max
        ).ravel()
        self._central = pairwise_sq_dists.mean(axis=1).argmin()

    def nearest(self, points: np.ndarray) -> NearestNeighborResult:
        """Find the nearest entry for all ``points`` in one vectorized search. Ties go to the lowest index."""
        size = len(self.entries)
        best = np.full(len(points), self._central)
        best_sq_dists = _squared_norms(points - self.entries[self._central])
        unvisited = np.tile(np.arange(size) != self._central, len(points))
        active = np.arange(len(points))
        cursor = best * size
        bound = 4 * best_sq_dists
        while len(active):
            candidates = self._neighbours.take(cursor)
            flat_indices = active * size + candidates
            new = np.flatnonzero(unvisited.take(flat_indices))
            unvisited[flat_indices] = False
            rows = active.take(new)
            candidates = candidates.take(new)
            sq_dists = _squared_norms(
                points.take(rows, axis=0) - self.entries.take(candidates, axis=0)
            )
            better = np.flatnonzero(
                sq_dists < best_sq_dists.take(rows) + (candidates < best.take(rows))
            )
            stays_active = self._next_apart.take(cursor) <= bound
            switched = new[better]
            best[rows[better]], best_sq_dists[rows[better]] = (
                candidates[better],
                sq_dists[better],
            )
            cursor += 1
            cursor[switched], bound[switched], stays_active[switched] = (
                candidates[better] * size,
                4 * sq_dists[better],
                True,
            )
            remaining = np.flatnonzero(stays_active)
            active = active.take(remaining)
            cursor = cursor.take(remaining)
            bound = bound.take(remaining)
        return NearestNeighborResult(
            best, best_sq_dists, size - unvisited.reshape(-1, size).sum(axis=1)
        )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)

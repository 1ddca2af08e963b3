"""The product grid of an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector has its own k-means codebook, and a cell is a pair of codes. Two small
codebooks thus give a very fine grid, whose cells can still be probed in order of distance.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from millrace.llm.vectors import l2_normalize

_KMEANS_ITERATIONS = 10
_NUM_TRIALS = 4_000
_MAX_NPROBE = 512
_CHUNK_ROWS = 2_048
# Keeps the difference of two identical vectors non-zero so that it can be normalized.
_JITTER = 1e-6


@dataclass(frozen=True)
class ProductGrid:
    """Two codebooks of equal size and ``visits``, the number of cells probed per query (nprobe)."""

    front: np.ndarray
    back: np.ndarray
    visits: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_codes: int,
        min_cosine: float,
        target_recall: float,
        seed: int,
        nprobe_estimator: Callable[["ProductGrid"], int] | None = None,
    ) -> "ProductGrid":
        """Train the codebooks and tune nprobe to reach ``target_recall`` on worst-case pairs.

        These pairs have a similarity of exactly ``min_cosine``. They are generated by rotating
        sample vectors by that angle, both in random directions and along differences between sample
        vectors, so the sample need not contain duplicates. ``nprobe_estimator`` receives the grid
        with the maximum nprobe and returns the nprobe needed for real matches. If the required
        nprobe exceeds the maximum, the grid is refitted with half as many codes.
        """
        rng, sample = np.random.default_rng(seed), l2_normalize(sample)
        halves = np.array_split(sample, 2, axis=1)
        grid = cls(
            *(
                _train_codebook(half, min(num_codes, len(sample)), rng)
                for half in halves
            )
        )
        max_probe_grid = replace(grid, visits=min(_MAX_NPROBE, len(grid.front) ** 2))

        queries, diff_ends, diff_starts = sample[
            rng.integers(len(sample), size=(3, _NUM_TRIALS))
        ]
        noise = rng.standard_normal(queries.shape)
        probed_cells = max_probe_grid.nearest_cells(queries)
        nprobe = 1
        for direction in (noise, diff_ends - diff_starts + _JITTER * noise):
            direction = l2_normalize(
                direction - (direction * queries).sum(axis=1, keepdims=True) * queries
            )
            neighbour_cells = grid.nearest_cells(
                min_cosine * queries + np.sqrt(1 - min_cosine**2) * direction
            )
            recall = (probed_cells == neighbour_cells).sum(
                axis=0
            ).cumsum() / _NUM_TRIALS
            nprobe = max(nprobe, int(recall.searchsorted(min(target_recall, 1))) + 1)
        if nprobe_estimator and nprobe <= max_probe_grid.visits:
            nprobe = max(nprobe, nprobe_estimator(max_probe_grid))
        if nprobe <= max_probe_grid.visits:
            return replace(grid, visits=nprobe)
        reduced_num_codes = len(grid.front) // 2
        return cls.fit(
            sample, reduced_num_codes, min_cosine, target_recall, seed, nprobe_estimator
        )

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first, starting with its own cell."""
        chunks = np.split(
            l2_normalize(vectors), range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS)
        )
        return np.concatenate([self._traverse(chunk) for chunk in chunks])

    def _traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over a batch of queries.

        The codes of both halves are sorted by distance. For each front code, the frontier holds its
        nearest unvisited back code. Each step pops the nearest cell and pushes its successor.
        """
        front_half, back_half = np.array_split(unit_vectors, 2, axis=1)
        front_codes, front_distances = _find_nearest_centroids(
            front_half, self.front, self.visits
        )
        back_codes, back_distances = _find_nearest_centroids(
            back_half, self.back, self.visits
        )
        back_distances = np.pad(
            back_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )

        rows = np.arange(len(unit_vectors))
        back_cursors = np.zeros_like(front_codes)
        frontier = front_distances + back_distances[:, :1]
        cells = np.empty((len(unit_vectors), self.visits), np.int32)
        for rank in range(self.visits):
            front_idx = frontier.argmin(axis=1)
            back_idx = back_cursors[rows, front_idx]
            cells[:, rank] = (
                front_codes[rows, front_idx] * len(self.back)
                + back_codes[rows, back_idx]
            )
            back_cursors[rows, front_idx] += 1
            frontier[rows, front_idx] = (
                front_distances[rows, front_idx] + back_distances[rows, back_idx + 1]
            )
        return cells


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int):
    distances = _relative_squared_distances(points, centroids)
    codes = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return codes, np.take_along_axis(distances, codes, axis=1)


def _train_codebook(
    points: np.ndarray, num_codes: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_codes, replace=False)]
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _relative_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_codes)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / sizes.clip(1), centroids)
    return centroids

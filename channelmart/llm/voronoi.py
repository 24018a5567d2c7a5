"""Voronoi partitioning around pivots, with distance bounds derived from per-cell statistics (Lu et al., 2012).

The inner product is not a metric, so vectors are first mapped onto a unit sphere with one extra dimension (Neyshabur
and Srebro, 2015). This reduces maximum inner product search to an equivalent nearest-neighbour search.
"""

from typing import NamedTuple, Self

import numpy as np

REFINEMENTS = 5
# The farthest query in a cell limits how tight its bounds can be. Queries beyond this distance from their pivot
# are therefore assigned to a separate outer cell, indexed after all inner cells.
INNER_RADIUS = 0.5
# Distances on the sphere have an error of up to about 1e-7. Bounds are widened by more, so rounding never drops a tie.
_TOLERANCE = 1e-5


class Sphere(NamedTuple):
    """Unit-sphere mapping for data vectors with at most ``dimensions`` components and a norm of up to ``max_norm``."""

    dimensions: int
    max_norm: float

    def place(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Scale data uniformly and lift it onto the sphere. Normalise queries, since only their direction matters."""
        norms = np.linalg.norm(vectors := vectors.astype(np.float64), axis=1)
        scales = np.maximum(np.where(is_query, norms, self.max_norm), 1)
        extra_coords = np.sqrt(np.maximum(1 - (norms / scales) ** 2, 0)) * ~is_query
        return np.column_stack([vectors / scales[:, None], extra_coords])


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct points from a shuffled sample and refine them with k-means iterations."""
    pivots = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:max_pivots]
    ]
    for _ in range(REFINEMENTS):
        _, cells, sizes = np.unique(
            pairwise_distances(sample, pivots).argmin(axis=1),
            return_inverse=True,
            return_counts=True,
        )
        pivots = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(pivots, cells, sample / sizes[cells, None])
    return pivots[_nearest_neighbour_order(pairwise_distances(pivots, pivots))]


class CellStats(NamedTuple):
    """The point count and radius (maximum distance from the pivot) of each cell."""

    sizes: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, summaries: list[tuple[int, int, float]], num_cells: int) -> Self:
        stats = cls(np.zeros(num_cells, np.int64), np.zeros(num_cells))
        for cell, size, radius in summaries:
            stats.sizes[cell], stats.radii[cell] = size, radius
        return stats


def compute_pruning_bounds(
    pivots: np.ndarray,
    query_stats: CellStats,
    candidates: list[tuple[int, float]],
    k: int,
) -> np.ndarray:
    """For each (query cell, data cell) pair, return a lower bound on a possible neighbour's distance to its own pivot.

    ``candidates`` holds the cell and pivot distance of a subset of data points. By the triangle inequality, they give
    an upper bound on the ``k``-th nearest-neighbour distance of every query in a cell. A point closer to its pivot than
    the lower bound is outside that radius for all those queries. If the hyperplane bisecting the two pivots is outside
    it, the whole data cell is pruned regardless of its radius, and its bound is infinite.
    """
    pivot_distances = np.tile(pairwise_distances(pivots, pivots), (2, 1))
    if len(candidates) < k:
        return np.full_like(pivot_distances, -np.inf)
    cells, distances = map(np.array, zip(*candidates, strict=True))
    knn_radii = query_stats.radii + [
        np.partition(row[cells] + distances, k - 1)[k - 1] for row in pivot_distances
    ]
    search_radii = (query_stats.radii + knn_radii)[:, None] + _TOLERANCE
    return np.where(
        pivot_distances / 2 > search_radii, np.inf, pivot_distances - search_radii
    )


def group_cells(
    query_stats: CellStats, data_stats: CellStats, bounds: np.ndarray, capacity: int
) -> list[list[int]]:
    """Pack non-empty cells in order into groups of at most ``capacity`` queries. An oversized cell gets its own group.

    A group receives the data needed by any of its cells, so cells that may need most of the data are grouped together.
    """
    needs_most_data = (
        2 * ((data_stats.radii >= bounds) @ data_stats.sizes) > data_stats.sizes.sum()
    )
    groups, remaining_capacity = [], 0
    for cell in sorted(
        np.flatnonzero(query_stats.sizes).tolist(), key=needs_most_data.__getitem__
    ):
        if query_stats.sizes[cell] > remaining_capacity:
            groups.append([])
            remaining_capacity = capacity
        groups[-1].append(cell)
        remaining_capacity -= query_stats.sizes[cell]
    return groups


def _nearest_neighbour_order(pivot_distances: np.ndarray) -> list[int]:
    """Order pivots by greedy nearest-neighbour traversal, so that consecutive cells tend to need the same data."""
    order = [0]
    unvisited = np.arange(len(pivot_distances)) > 0
    while unvisited.any():
        order.append(
            int(np.where(unvisited, pivot_distances[order[-1]], np.inf).argmin())
        )
        unvisited[order[-1]] = False
    return order

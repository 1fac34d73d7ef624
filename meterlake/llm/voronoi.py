"""Geometry for the Voronoi join: pivot selection, Voronoi cells, and candidate cell pruning."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterlake.llm.batches import from_list_array

# Distances are at most 2 and accurate to about 1e-8. Bounds use a much larger tolerance so ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 5


@dataclass(frozen=True)
class SphereTransform:
    """Reduces maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).

    Data vectors are scaled into the unit ball and mapped onto the unit sphere by appending one coordinate. Query
    vectors are only normalised.
    """

    width: int
    radius: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = as_matrix(vectors, self.width) / max(self.radius, 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = as_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


class CellStats(NamedTuple):
    """The row count and radius (maximum distance from a row to the pivot) of each cell."""

    sizes: np.ndarray
    radii: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix with one row per vector, zero-padded to `width`."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return up to `max_pivots` k-means centroids of a shuffled sample, in greedy nearest neighbour order."""
    pivots = np.unique(sample[:max_pivots], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        labels = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    pivot_distances = pairwise_distances(pivots, pivots)
    path = [0]
    while len(path) < len(pivots):
        pivot_distances[:, path[-1]] = np.inf
        path.append(pivot_distances[path[-1]].argmin())
    return pivots[path]


def find_candidate_cells(
    pivots: np.ndarray,
    query_stats: CellStats,
    data_stats: CellStats,
    sample: pa.Table,
    k: int,
) -> pa.Table:
    """Return the candidate (`query_cell`, `cell`) pairs, each with a `min_distance` pruning bound.

    Queries in `query_cell` can skip data rows that are closer than `min_distance` to the pivot of `cell`.

    `sample` holds the `cell` and `distance` of some distinct data rows. By the triangle inequality, these give an upper
    bound on the distance from any query in a cell to its `k` nearest neighbours. Data beyond that bound is pruned.
    """
    pivot_distances = pairwise_distances(pivots, pivots)
    upper_bounds = (
        query_stats.radii[:, None]
        + pivot_distances[:, sample["cell"].to_numpy()]
        + sample["distance"].to_numpy()
    )
    search_radii = (
        np.sort(upper_bounds, axis=1)[:, k - 1] if len(sample) >= k else np.inf
    )
    min_distances = (
        pivot_distances
        - (query_stats.radii + search_radii)[:, None]
        - _DISTANCE_TOLERANCE
    )
    query_cells, cells = np.nonzero(
        (min_distances <= data_stats.radii)
        & np.outer(query_stats.sizes > 0, data_stats.sizes > 0)
    )
    return pa.table(
        {
            "query_cell": query_cells,
            "cell": cells,
            "min_distance": min_distances[query_cells, cells],
        }
    )

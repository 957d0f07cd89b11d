"""Reassign a block of integer vectors to their nearest centroids using the Shallot algorithm.

See Borgelt, "Even Faster Exact k-Means Clustering" (2020). Bounds are floating-point distances used
only to prune centroids. The remaining candidates are compared by exact squared distance.
"""

from typing import NamedTuple

import numpy as np

# Loosen every bound by this factor, a margin far larger than its rounding error.
_SAFETY_FACTOR = 1 + 1e-9

_UNKNOWN = np.iinfo(np.int64).max


class Bounds(NamedTuple):
    """Per-vector cluster assignments and distance bounds, carried between iterations.

    Attributes:
        nearest: Index of the assigned centroid.
        second: Index of the second-nearest centroid as of the vector's last search.
        upper: Upper bound on the distance to the assigned centroid.
        lower: Lower bound on the distance to any other centroid.
    """

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, count: int) -> "Bounds":
        """Create initial bounds that prune no centroids."""
        return cls(
            *np.zeros((2, count), np.int32), np.full(count, np.inf), np.zeros(count)
        )


class Centroids(NamedTuple):
    """Centroids and their precomputed distances for one iteration.

    Attributes:
        points: Integer coordinates, one row per centroid.
        moved: Distance each centroid has moved since the previous iteration.
        neighbours: For each centroid, all centroid indices sorted by ascending distance from it.
        gaps: The distances corresponding to ``neighbours``.
    """

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, previous_points: np.ndarray) -> "Centroids":
        """Create centroids at ``points``, measuring their movement from ``previous_points``."""
        gaps = np.sqrt([squared_distances(points, point) for point in points])
        shifts = np.sqrt(squared_distances(points, previous_points))
        return cls(
            points,
            shifts,
            np.argsort(gaps, axis=1).astype(np.int32),
            np.sort(gaps, axis=1),
        )


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each vector's exact squared distance to its paired point, or to a single point."""
    differences = vectors.astype(np.int64) - points
    return np.einsum("ij,ij->i", differences, differences)


def reassign_clusters(
    vectors: np.ndarray, bounds: Bounds, centroids: Centroids
) -> Bounds:
    """Return updated bounds. ``nearest`` is exact, with ties broken by lowest centroid index."""
    if len(centroids.points) == 1:
        return bounds
    nearest = bounds.nearest.copy()
    second = bounds.second.copy()
    second_most_moved, most_moved = np.argsort(centroids.moved)[-2:]
    max_other_shift = centroids.moved[
        np.where(nearest == most_moved, second_most_moved, most_moved)
    ]
    upper = (bounds.upper + centroids.moved[nearest]) * _SAFETY_FACTOR
    lower = bounds.lower / _SAFETY_FACTOR - max_other_shift * _SAFETY_FACTOR

    # A vector keeps its assignment if the distance to its centroid is below its lower bound, or
    # below half the distance from that centroid to the nearest other one.
    threshold = np.maximum(lower, centroids.gaps[nearest, 1] / 2)
    candidates = np.flatnonzero(upper >= threshold)
    sq_dist = squared_distances(
        vectors[candidates], centroids.points[nearest[candidates]]
    )
    upper[candidates] = np.sqrt(sq_dist) * _SAFETY_FACTOR
    needs_search = upper[candidates] >= threshold[candidates]
    rows = candidates[needs_search]
    updated = _find_two_nearest_centroids(
        vectors[rows], nearest[rows], sq_dist[needs_search], second[rows], centroids
    )
    nearest[rows], second[rows], upper[rows], lower[rows] = updated
    return Bounds(nearest, second, upper, lower)


def _find_two_nearest_centroids(
    vectors: np.ndarray,
    prev_best: np.ndarray,
    prev_sq_dist: np.ndarray,
    prev_second: np.ndarray,
    centroids: Centroids,
) -> Bounds:
    """Find the two nearest centroids, scanning outwards from the closer of the previous two.

    Both lie in a ball centred on that centroid, whose radius is the vector's distance to the centre
    plus its distance to the second best so far. The radius shrinks as the second best improves.
    """
    best = prev_best.copy()
    best_sq_dist = prev_sq_dist.copy()
    second = prev_best.copy()
    second_sq_dist = np.full(len(prev_best), _UNKNOWN)

    def update_top_two(rows: np.ndarray, candidates: np.ndarray) -> None:
        sq_dist = squared_distances(vectors[rows], centroids.points[candidates])
        is_best = (sq_dist < best_sq_dist[rows]) | (sq_dist == best_sq_dist[rows]) & (
            candidates < best[rows]
        )
        other = np.where(is_best, best[rows], candidates)
        other_sq_dist = np.maximum(best_sq_dist[rows], sq_dist)
        best[rows[is_best]], best_sq_dist[rows[is_best]] = (
            candidates[is_best],
            sq_dist[is_best],
        )
        is_second = other_sq_dist < second_sq_dist[rows]
        second[rows[is_second]], second_sq_dist[rows[is_second]] = (
            other[is_second],
            other_sq_dist[is_second],
        )

    update_top_two(
        np.flatnonzero(prev_second != prev_best), prev_second[prev_second != prev_best]
    )
    centre, centre_dist, rows = (
        best.copy(),
        np.sqrt(best_sq_dist),
        np.arange(len(prev_best)),
    )
    for rank in range(len(centroids.points)):
        radius = (centre_dist[rows] + np.sqrt(second_sq_dist[rows])) * _SAFETY_FACTOR
        rows = rows[centroids.gaps[centre[rows], rank] <= radius]
        if not len(rows):
            break
        candidates = centroids.neighbours[centre[rows], rank]
        is_new = (candidates != prev_best[rows]) & (candidates != prev_second[rows])
        update_top_two(rows[is_new], candidates[is_new])
    return Bounds(best, second, np.sqrt(best_sq_dist), np.sqrt(second_sq_dist))

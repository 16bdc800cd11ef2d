"""Weighted k-means over one layer's candidate colours."""

from __future__ import annotations

import numpy as np

_STARTS, _CANDIDATES = 4, 6


def cluster_colors(
    colors: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return ``n_clusters`` distinct integer centroids in ascending order, with no empty clusters.

    ``colors`` must be distinct and sorted ascending; if there are at most ``n_clusters`` they are
    returned unchanged. Centroids are initialised with greedy k-means++ (Arthur and Vassilvitskii,
    2007), and the result is deterministic.
    """
    if len(colors) <= n_clusters:
        return colors
    points, weights = colors.astype(np.float64), weights.astype(np.float64)
    rng = np.random.default_rng(0)
    fits = [
        _refine_centroids(
            points, weights, _init_centroids(points, weights, n_clusters, rng)
        )
        for _ in range(_STARTS)
    ]
    best_fit = min(
        fits, key=lambda fit: squared_distances(fit, points).min(axis=0) @ weights
    )
    return best_fit.astype(np.int64)


def squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centroid and one column per point."""
    squared_norms = np.square(centroids).sum(axis=1, keepdims=True) + np.einsum(
        "ij,ij->i", points, points
    )
    return squared_norms - 2 * centroids @ points.T


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroid_indices = []
    min_distances = np.full(len(points), 3 * 256.0**2)
    for _ in range(n_clusters):
        loss = weights * min_distances
        candidates = rng.choice(len(points), _CANDIDATES, p=loss / loss.sum())
        candidate_distances = np.minimum(
            min_distances, squared_distances(points[candidates], points)
        )
        best_index = (candidate_distances @ weights).argmin()
        centroid_indices.append(candidates[best_index])
        min_distances = candidate_distances[best_index]
    return points[centroid_indices]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm with centroids rounded to integer colours.

    An empty cluster is reseeded at the point with the largest weighted squared distance.
    """
    inertia = np.inf
    while True:
        centroids = centroids[np.lexsort(centroids.T[::-1])]
        distances = squared_distances(centroids, points)
        labels = distances.argmin(axis=0)
        cluster_weights = np.bincount(labels, weights, len(centroids))
        if not cluster_weights.all():
            centroids[cluster_weights.argmin()] = points[
                (distances.min(axis=0) * weights).argmax()
            ]
            continue
        weighted_sums = np.stack(
            [np.bincount(labels, weights * channel) for channel in points.T], axis=1
        )
        new_centroids = np.floor(weighted_sums / cluster_weights[:, None] + 0.5)
        prev_inertia = inertia
        inertia = distances.min(axis=0) @ weights
        if inertia >= prev_inertia:
            return centroids
        centroids = new_centroids

"""Dense NumPy reference implementations of the numerical methods, and quality metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

Sets = Sequence[Sequence[str]]


def multi_hot(sets: Sets) -> np.ndarray:
    columns = {
        label: i
        for i, label in enumerate(sorted({x for labels in sets for x in labels}))
    }
    matrix = np.zeros((len(sets), len(columns)))
    for row, labels in enumerate(sets):
        matrix[row, [columns[label] for label in labels]] = 1
    return matrix


def jaccard_matrix(sets: Sets) -> np.ndarray:
    vectors = multi_hot(sets)
    intersections = vectors @ vectors.T
    sizes = vectors.sum(axis=1)
    return intersections / (sizes[:, None] + sizes[None, :] - intersections)


def power_iteration(weights: np.ndarray, iterations: int = 5) -> np.ndarray:
    weights = weights - np.diag(weights.diagonal())
    degrees = weights.sum(axis=1)
    scores = degrees / degrees.sum()
    for _ in range(iterations):
        scores = np.divide(
            weights @ scores, degrees, out=np.zeros_like(scores), where=degrees > 0
        )
        scores /= scores.sum()
    return scores


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - points[None, :], axis=2)


def is_euclidean(distances: np.ndarray) -> bool:
    means = (distances**2).mean(axis=0)
    return (
        np.linalg.eigvalsh(means[:, None] + means - means.mean() - distances**2)[0]
        > -1e-6
    )


def find_additive_constant(distances: np.ndarray) -> float:
    """Find the smallest additive constant that makes the distances Euclidean, using bisection."""
    low = 0.0
    high = 4.0
    off_diagonal = 1 - np.eye(len(distances))
    while high - low > 1e-4:
        mid = (low + high) / 2
        low, high = (
            (low, mid) if is_euclidean(distances + mid * off_diagonal) else (mid, high)
        )
    return high


def scaling_quality(
    distances: np.ndarray, points: np.ndarray, counts: np.ndarray
) -> float:
    """Return the strain reduction achieved by ``points`` relative to exact classical MDS."""
    weights = counts / counts.sum()
    means = distances**2 @ weights
    gram = -0.5 * (distances**2 - means[:, None] - means[None, :] + weights @ means)
    gram *= np.sqrt(np.outer(weights, weights))
    centred = (points - weights @ points) * np.sqrt(weights)[:, None]
    strain_reduction = (gram**2).sum() - ((gram - centred @ centred.T) ** 2).sum()
    return strain_reduction / (np.linalg.eigvalsh(gram)[-points.shape[1] :] ** 2).sum()


def category_scaling_quality(sets: Sets, points: np.ndarray) -> float:
    counts = Counter(map(tuple, sets))
    point_by_labels = dict(zip(map(tuple, sets), points, strict=True))
    assert np.allclose(
        points, [point_by_labels[tuple(labels)] for labels in sets], atol=1e-9
    )
    distinct = np.array([point_by_labels[labels] for labels in counts])
    return scaling_quality(
        1 - jaccard_matrix(list(counts)), distinct, np.array([*counts.values()])
    )


def _squared_distances_to_means(
    points: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, ...]:
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    means = [points[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    sq_distances = np.stack(
        [((points - mean) ** 2).sum(axis=1) for mean in means], axis=1
    )
    return sq_distances[np.arange(len(points)), assignments], sq_distances.min(axis=1)


def nearest_centroid_fraction(points: np.ndarray, clusters: np.ndarray) -> float:
    """Return the fraction of points assigned to their nearest centroid, including ties."""
    assigned_sq_dist, min_sq_dist = _squared_distances_to_means(points, clusters)
    return np.mean(assigned_sq_dist <= min_sq_dist + 1e-12)


def clustering_cost(points: np.ndarray, clusters: np.ndarray) -> float:
    return _squared_distances_to_means(points, clusters)[0].sum()


def unexplained_variance_ratio(scores: np.ndarray, clusters: np.ndarray) -> float:
    """Return within-cluster variance over total variance. Cluster score ranges must not overlap."""
    ranges = sorted(
        (scores[clusters == c].min(), scores[clusters == c].max()) for c in {*clusters}
    )
    assert all(low[1] <= high[0] * (1 + 1e-6) for low, high in zip(ranges, ranges[1:]))
    return (
        clustering_cost(scores[:, None], clusters)
        / ((scores - scores.mean()) ** 2).sum()
    )


def cosine_gap(sets: Sets, vectors: np.ndarray, min_count: int = 20) -> float:
    """Return the mean cosine similarity gap between labels that often and never co-occur."""
    indicators = multi_hot(sets)
    cooccurrence = indicators.T @ indicators
    np.fill_diagonal(cooccurrence, -1)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    return cosines[cooccurrence >= min_count].mean() - cosines[cooccurrence == 0].mean()

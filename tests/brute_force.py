"""Brute-force reference implementations for verifying the distributed clustering code."""

import numpy as np


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(a, b) ** 2 for a, b in zip(points.T, other_points.T))
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels == np.unique(labels)[:, None]
    cluster_sizes = membership.sum(axis=1)
    scores = np.zeros(len(points))
    for index, point in enumerate(points):
        distance_sums = membership @ pairwise_distances(points, point[None])[:, 0]
        own_cluster = membership[:, index]
        if cluster_sizes[own_cluster][0] > 1:
            a = distance_sums[own_cluster][0] / (cluster_sizes[own_cluster][0] - 1)
            b = (distance_sums / cluster_sizes)[~own_cluster].min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def run_lloyd(
    points: np.ndarray, centers: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centers).argmin(axis=1)
        clusters = [points[labels == label] for label in range(len(centers))]
        new_centers = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else center
                for cluster, center in zip(clusters, centers)
            ]
        )
        center_shift, centers = np.square(new_centers - centers).sum(), new_centers
        if center_shift <= tolerance:
            break
    return centers, iteration


def best_inertia(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the lowest inertia across independent k-means++ runs, each run to convergence."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_runs):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            squared_distances = pairwise_distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        centers, _ = run_lloyd(points, centers, tolerance=0)
        inertias.append(
            np.square(pairwise_distances(points, centers).min(axis=1)).sum()
        )
    return min(inertias)


def find_nearest_neighbors(ids: np.ndarray, points: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id, point in zip(ids, points):
        distances = pairwise_distances(points, point[None])[:, 0]
        neighbor_indices = [
            i for i in np.lexsort([ids, distances])[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], float(distances[i]))
            for rank, i in enumerate(neighbor_indices, start=1)
        ]
    return rows

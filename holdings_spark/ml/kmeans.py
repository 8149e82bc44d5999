"""K-means that shares data scans across multiple initializations and values of k.

MLlib fits one initialization and one k at a time and cannot warm-start from given centers. Ten
initializations for six values of k would scan the data over a thousand times. Here each run is
first fitted on a micro-cluster summary, then all runs are refined together on the full dataset,
with one scan per iteration.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.ml.geometry import (
    Centers,
    compute_centers,
    nearest_center,
    squared_distances,
)
from holdings_spark.ml.microclusters import build_microclusters

MAX_ITERATIONS = 300

# Convergence threshold for the total squared center shift, relative to the inertia per point.
RELATIVE_TOLERANCE = 1e-5

SUMMARY_SIZE = 5000
SEEDINGS_PER_START = 3


@dataclass(frozen=True)
class Clustering:
    """Cluster centers, the count and mean of the points assigned to each, and the total inertia."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_sums(cls, centers: np.ndarray, sums: np.ndarray) -> "Clustering":
        """Build from ``_compute_cluster_sums`` output. An empty cluster's mean is its center."""
        sizes = sums[:, [0]]
        means = np.divide(sums[:, 2:], sizes, out=centers.copy(), where=sizes > 0)
        return cls(centers, sizes.ravel(), means, float(sums[:, 1].sum()))

    def has_converged(self) -> bool:
        center_shift = np.square(self.means - self.centers).sum()
        return (
            center_shift <= RELATIVE_TOLERANCE * self.inertia / self.sizes.sum() + 1e-20
        )


def fit(
    points_df: DataFrame,
    columns: Sequence[str],
    k_values: Iterable[int],
    n_init: int,
    seed: int,
) -> dict[int, Clustering]:
    """Return the best of ``n_init`` runs per k. No k may exceed the number of distinct points."""
    pending_centers = _initialize_centers(
        points_df, columns, list(k_values), n_init, seed
    )
    finished_runs = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not pending_centers:
            break
        runs = _evaluate_runs(points_df, columns, pending_centers)
        pending_centers = [run.means for run in runs if not run.has_converged()]
        finished_runs += [
            run for run in runs if run.has_converged() or iteration == MAX_ITERATIONS
        ]

    best_by_k: dict[int, Clustering] = {}
    for run in sorted(
        finished_runs, key=lambda run: (not run.sizes.all(), run.inertia)
    ):
        best_by_k.setdefault(len(run.centers), run)
    return dict(sorted(best_by_k.items()))


def refine_centers(
    points_df: DataFrame, columns: Sequence[str], centers: Centers, tolerance: float
) -> tuple[Centers, int]:
    """Run k-means from labeled centers until their total squared shift is at most ``tolerance``.

    Returns the final centers and the number of iterations. Empty clusters keep their centers.
    """
    for iteration in range(1, MAX_ITERATIONS + 1):
        means = compute_centers(
            points_df, columns, nearest_center(columns, centers)["label"]
        )
        center_shift = sum(
            math.dist(centers[label], mean) ** 2 for label, mean in means.items()
        )
        centers = {**centers, **means}
        if center_shift <= tolerance:
            break
    return centers, iteration


def _initialize_centers(
    points_df: DataFrame,
    columns: Sequence[str],
    k_values: list[int],
    n_init: int,
    seed: int,
) -> list[np.ndarray]:
    """Fit each initialization on the micro-cluster summary and return the distinct center sets."""
    if not k_values:
        return []
    feature_cols = list(columns)

    def fit_summary(summary_pdf: pd.DataFrame) -> pd.DataFrame:
        summary_pdf = summary_pdf.sort_values(feature_cols)
        centroids = summary_pdf[feature_cols].to_numpy()
        weights = summary_pdf["weight"].to_numpy()
        results = []
        for k in k_values:
            rng = np.random.default_rng([seed, k, summary_pdf["start"].iloc[0]])
            initial_centers = (
                _kmeans_plus_plus(centroids, weights, k, rng)
                for _ in range(SEEDINGS_PER_START)
            )
            runs = (_settle(centroids, weights, centers) for centers in initial_centers)
            best_run = min(runs, key=lambda run: run.inertia)
            results.append(np.ravel(sorted(best_run.means.tolist())))
        return pd.DataFrame({"centers": results})

    centers_df = (
        build_microclusters(
            points_df, columns, by=[], size=max(SUMMARY_SIZE, 20 * max(k_values))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(n_init))))
        .repartitionById(n_init, "start")
        .groupBy("start")
        .applyInPandas(fit_summary, "centers array<double>")
    )
    distinct_centers = sorted({tuple(row.centers) for row in centers_df.collect()})
    return [
        np.reshape(centers, (-1, len(feature_cols))) for centers in distinct_centers
    ]


def _evaluate_runs(
    points_df: DataFrame, columns: Sequence[str], run_centers: list[np.ndarray]
) -> list[Clustering]:
    """Assign all points to the centers of every run in one scan, collecting only cluster sums."""

    def compute_partition_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        sums = np.zeros((sum(map(len, run_centers)), 2 + len(columns)))
        for batch in batches:
            coordinates, weights = batch.to_numpy(), np.ones(len(batch))
            sums += np.vstack(
                [
                    _compute_cluster_sums(coordinates, weights, centers)
                    for centers in run_centers
                ]
            )
        yield pd.DataFrame({"entry": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = points_df.select(*columns).mapInPandas(
        compute_partition_sums, "entry long, part double"
    )
    totals = [
        total
        for _, total in sorted(partial_sums_df.groupBy("entry").sum("part").collect())
    ]
    sums = np.split(
        np.reshape(totals, (-1, 2 + len(columns))),
        np.cumsum(list(map(len, run_centers))),
    )
    return list(map(Clustering.from_sums, run_centers, sums))


def _compute_cluster_sums(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and coordinates."""
    sq_distances = squared_distances(centers, points)
    labels = sq_distances.argmin(axis=0)
    terms = (1, sq_distances.min(axis=0), *points.T)
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centers)) for term in terms]
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centers with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates, favoring distant points, and adds the lowest-inertia one.
    """
    center_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_distances = squared_distances(points[center_indices], points)[0]
    for _ in range(k - 1):
        sampling_weights = (
            weights * min_sq_distances if min_sq_distances.any() else weights
        )
        candidates = rng.choice(
            len(points),
            2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points[candidates], points)
        )
        best_index = (candidate_sq_distances * weights).sum(axis=1).argmin()
        center_indices.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return points[center_indices]


def _settle(points: np.ndarray, weights: np.ndarray, centers: np.ndarray) -> Clustering:
    for _ in range(MAX_ITERATIONS):
        run = Clustering.from_sums(
            centers, _compute_cluster_sums(points, weights, centers)
        )
        if np.array_equal(run.means, centers):
            break
        centers = run.means
    return run

"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance.

MLlib's evaluator uses squared distances, which gives a different, more optimistic score. The
Euclidean score requires all pairwise distances, so it is approximated from micro-clusters. The mean
distance between the points of two micro-clusters is bounded below by their centroid distance and
above by the root mean square distance, which includes both spreads. The micro-cluster summary is
refined until those bounds are within tolerance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.ml.geometry import MAX_CENTERS, squared_distances
from holdings_spark.ml.microclusters import build_microclusters
from holdings_spark.relational.joins import union_all
from holdings_spark.sources.scratch import stage

TOLERANCE = 0.02

# Initial number of micro-clusters per clustering, allocated to labels in proportion to their size,
# plus a fixed number per label. A single-point micro-cluster has zero spread and adds no error.
SUMMARY_SIZE = 5000
EXTRA_PER_LABEL = 100
REFINEMENT = 4

_BLOCK_CELLS = 300_000


def compute_silhouette_scores(
    points_df: DataFrame, columns: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute silhouette scores for one or more clusterings of the same points.

    Args:
        points_df: one row per ``clustering`` and point, with its ``label``; both are integers.
        tolerance: the maximum allowed ``error`` in any label's score.

    Returns:
        One row per ``clustering`` and ``label``, with ``n_points``, the mean ``silhouette``, its
        ``error``, and ``silhouette_total``, the mean over all points. Scores are null for a
        clustering with a single label. The error is a guaranteed bound if all points in a
        micro-cluster share the same nearest neighboring cluster.
    """
    counts_df = points_df.groupBy("clustering", "label").count()
    total_count = F.sum("count").over(Window.partitionBy("clustering"))
    shares = counts_df.withColumn("share", F.col("count") / total_count).take(
        MAX_CENTERS + 1
    )
    if len(shares) > MAX_CENTERS:
        raise ValueError(f"more than {MAX_CENTERS} clusters")

    initial_sizes = {
        row[:2]: math.ceil(SUMMARY_SIZE * row.share) + EXTRA_PER_LABEL for row in shares
    }
    converged_dfs, factor = [], 1
    while True:
        sizes = {key: factor * size for key, size in initial_sizes.items()}
        summary_df = build_microclusters(
            points_df, columns, ["clustering", "label"], sizes
        )
        scores_df = stage(_score_labels(summary_df, list(columns)))
        above_tolerance_df = scores_df.where(F.col("error") > max(tolerance, 1e-9))
        [unconverged_ids] = above_tolerance_df.agg(F.collect_set("clustering")).first()
        converged_dfs.append(
            scores_df.where(~F.col("clustering").isin(unconverged_ids))
        )
        if not unconverged_ids:
            return union_all(converged_dfs)
        points_df, factor = (
            points_df.where(F.col("clustering").isin(unconverged_ids)),
            factor * REFINEMENT,
        )


def _score_labels(summary_df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute per-label scores. Each task scores a subset against a full copy of the summary."""
    n_tasks = summary_df.sparkSession.sparkContext.defaultParallelism

    def score_subset(summary_pdf: pd.DataFrame) -> pd.DataFrame:
        summary_pdf = summary_pdf.sort_values(["label", *columns, "weight", "spread"])
        subset_pdf = summary_pdf.iloc[summary_pdf["task"].iloc[0] :: n_tasks]
        low, high = _score_bounds(subset_pdf, summary_pdf, columns)
        return subset_pdf[["clustering", "label", "weight"]].assign(low=low, high=high)

    replicated_df = summary_df.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
    )
    window_sql = "OVER (PARTITION BY clustering)"
    overall_score = F.expr(
        f"sum(n_points * silhouette) {window_sql} / sum(n_points) {window_sql}"
    )
    return (
        replicated_df.repartitionById(n_tasks, "task")
        .groupBy("task", "clustering")
        .applyInPandas(
            score_subset,
            "clustering int, label int, weight double, low double, high double",
        )
        .groupBy("clustering", "label")
        .agg(
            F.expr("bigint(sum(weight)) AS n_points"),
            F.expr("sum(weight * (high + low) / 2) / sum(weight) AS silhouette"),
            F.expr("sum(weight * (high - low) / 2) / sum(weight) AS error"),
        )
        .withColumn("silhouette_total", overall_score)
    )


def _score_bounds(
    subset_pdf: pd.DataFrame, summary_pdf: pd.DataFrame, columns: list[str]
) -> np.ndarray:
    """Return lower and upper bounds on the mean score of each micro-cluster in ``subset_pdf``.

    ``summary_pdf`` must contain all micro-clusters of the clustering, sorted by label.
    """
    labels, label_offsets = np.unique(summary_pdf["label"], return_index=True)
    if len(labels) < 2:
        return np.full((2, len(subset_pdf)), np.nan)
    centroids, weights, spreads = (
        summary_pdf[c].to_numpy() for c in (columns, "weight", "spread")
    )
    subset_centroids = subset_pdf[columns].to_numpy()
    subset_spreads = subset_pdf["spread"].to_numpy()

    dist_sums = np.empty((2, len(subset_pdf), len(labels)))
    step = _BLOCK_CELLS // len(summary_pdf) + 1
    for block in (
        slice(start, start + step) for start in range(0, len(subset_pdf), step)
    ):
        sq_dists = squared_distances(subset_centroids[block], centroids)
        for bound, squared in zip(
            dist_sums, (sq_dists, sq_dists + spreads + subset_spreads[block, None])
        ):
            bound[block] = np.add.reduceat(
                np.sqrt(squared) * weights, label_offsets, axis=1
            )

    sizes = np.add.reduceat(weights, label_offsets)
    is_same_label = subset_pdf["label"].to_numpy()[:, None] == labels
    n_other_members = is_same_label @ sizes - 1
    # The lower bound pairs the largest intra-cluster with the smallest inter-cluster distance.
    intra_dist = dist_sums[::-1, is_same_label] / np.maximum(n_other_members, 1)
    inter_dist = np.where(is_same_label, np.inf, dist_sums / sizes).min(axis=2)
    scale = np.maximum(np.maximum(intra_dist, inter_dist), 1e-150)
    # Widen the bounds: the score is nonlinear in distances, which vary by a micro-cluster's spread.
    curvature = np.array([[-2], [2]]) * subset_spreads / scale**2
    return np.clip((inter_dist - intra_dist) / scale + curvature, -1, 1) * (
        n_other_members > 0
    )

"""Tests for clustering and nearest neighbor search against brute force on synthetic points."""

import numpy as np
import pytest

from holdings_spark.ml import kmeans, microclusters, neighbors, silhouette
from holdings_spark.ml.geometry import Scaler, nearest_center
from holdings_spark.ml.silhouette import compute_silhouette_scores
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted_rows

FEATURE_COLUMNS = ["a", "b", "c", "d"]


def shape(name: str, n_points: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(n_points, 4))
    if name == "blobs":
        points += 5 * np.eye(4)[np.arange(n_points) % 4]
    elif name == "heavy_tails":
        points = rng.standard_cauchy((n_points, 4)) ** 3
    elif name == "lattice":
        points = rng.integers(0, 5, (n_points, 4)).astype(float)
    elif name == "crowd":
        points[::3] = 0.1
        points[1] = 1e6
    return points


SHAPES = ["cloud", "blobs", "heavy_tails", "lattice", "crowd"]


def table(spark, points: np.ndarray, labels=None):
    labels = np.zeros(len(points), int) if labels is None else np.asarray(labels)
    rows = [(-i, 0, int(labels[i]), *point) for i, point in enumerate(points.tolist())]
    schema = (
        "id long, clustering int, label int, a double, b double, c double, d double"
    )
    return make_df(spark, schema, rows)


def make_collinear_points(*values: float) -> np.ndarray:
    return np.array([[value, 0.1, 0.1, 0.1] for value in values], dtype=float)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    points_df = table(spark, make_collinear_points(0, 1, 4, 5)).repartition(3)
    scaled_df = (
        Scaler.fit(points_df, ["a", "b"]).transform(points_df).select("z_a", "z_b")
    )
    assert_same_rows(scaled_df, [((a - 2.5) / 4.25**0.5, 0) for a in (0, 1, 4, 5)])


@pytest.mark.parametrize("huge", [1e200, 1.7e308])
def test_scaler_handles_values_whose_squares_overflow(spark, huge):
    points_df = table(spark, make_collinear_points(-huge, -huge, huge, huge))
    scaled_df = Scaler.fit(points_df, ["a"]).transform(points_df).select("z_a")
    assert_same_rows(scaled_df, [(-1,), (-1,), (1,), (1,)])


def test_nearest_center_breaks_ties_by_lowest_label(spark):
    nearest_label = nearest_center(["a"], {7: [-1.0], -2: [3.0]})["label"]
    actual = table(spark, make_collinear_points(0, 1)).select("a", nearest_label)
    assert_same_rows(actual, [(0, 7), (1, -2)])


def test_microclusters_are_bounded_and_preserve_count_mean_and_variance(
    spark, monkeypatch
):
    monkeypatch.setattr(microclusters, "BUFFER_ROWS", 100)
    monkeypatch.setattr(microclusters, "MERGE_GROUPS", 2)
    points = shape("blobs", 3000)
    summary = np.array(
        collect_sorted_rows(
            microclusters.build_microclusters(
                table(spark, points), FEATURE_COLUMNS, [], 50
            )
        )
    )
    centroids = summary[:, :4]
    weights = summary[:, 4]
    variances = summary[:, 5]
    assert len(summary) == 50 and weights.sum() == len(points)
    assert np.average(centroids, axis=0, weights=weights) == pytest.approx(
        points.mean(axis=0)
    )
    mean_squared_distances = (
        np.square(centroids - points.mean(axis=0)).sum(axis=1) + variances
    )
    assert np.average(mean_squared_distances, weights=weights) == pytest.approx(
        points.var(axis=0).sum()
    )


@pytest.mark.parametrize("name", SHAPES)
def test_kmeans_inertia_is_close_to_best_of_ten_converged_runs(spark, name):
    points = shape(name, 1500)
    for k, model in kmeans.fit(
        table(spark, points).coalesce(2), FEATURE_COLUMNS, [2, 4, 7], 10, 42
    ).items():
        distances = brute_force.pairwise_distances(points, model.centers)
        assert model.sizes.tolist() == np.bincount(distances.argmin(axis=1)).tolist()
        assert len(model.sizes) == k and model.sizes.all()
        assert model.inertia == pytest.approx(np.square(distances.min(axis=1)).sum())
        assert model.inertia <= 1.02 * brute_force.best_inertia(points, k)


def test_refinement_leaves_empty_cluster_center_unchanged(spark):
    initial_centers = {3: [0.0], 5: [1.0], 8: [99.0]}
    centers, iterations = kmeans.refine_centers(
        table(spark, make_collinear_points(0, 1, 4, 5)), ["a"], initial_centers, 1e-4
    )
    assert {label: list(center) for label, center in centers.items()} == {
        3: [0.5],
        5: [4.5],
        8: [99.0],
    }
    assert iterations == 3


@pytest.mark.parametrize(
    "values, labels, total",
    [
        ((0, 1, 4, 5), (0, 0, 1, 1), 47 / 63),
        ((0, 0, 4), (0, 0, 1), 2 / 3),
        ((1, 1, 1, 1), (0, 0, 1, 1), 0),
        ((0, 1), (0, 0), None),
    ],
)
def test_silhouette_matches_hand_computed_scores(spark, values, labels, total):
    scores_df = compute_silhouette_scores(
        table(spark, make_collinear_points(*values), labels), FEATURE_COLUMNS
    )
    assert_same_rows(scores_df.select("silhouette_total").distinct(), [(total,)])


@pytest.mark.parametrize("name", SHAPES)
def test_silhouette_approximates_exact_scores_on_large_input(spark, name):
    points = shape(name, 8000)
    labels = np.where(np.arange(len(points)) < 10, 9, points[:, :2].argmax(axis=1))
    exact_scores = brute_force.silhouette_scores(points, labels)
    scores = compute_silhouette_scores(
        table(spark, points, labels), FEATURE_COLUMNS
    ).collect()
    assert len(scores) == 3
    for row in scores:
        assert row.n_points == (labels == row.label).sum()
        assert row.silhouette == pytest.approx(
            exact_scores[labels == row.label].mean(), abs=0.01
        )
        assert (
            abs(row.silhouette - exact_scores[labels == row.label].mean()) - 1e-9
            <= row.error
            <= 0.02
        )
        assert row.silhouette_total == pytest.approx(exact_scores.mean(), abs=0.01)


@pytest.mark.parametrize("tolerance", [0.05, 0.0])
def test_coarse_summary_is_refined_until_within_tolerance(
    spark, monkeypatch, tolerance
):
    monkeypatch.setattr(silhouette, "SUMMARY_SIZE", 70)
    monkeypatch.setattr(silhouette, "EXTRA_PER_LABEL", 1)
    points = shape("blobs", 1000)
    labels = np.arange(1000) % 4
    exact_scores = brute_force.silhouette_scores(points, labels)
    for row in compute_silhouette_scores(
        table(spark, points, labels), FEATURE_COLUMNS, tolerance
    ).collect():
        absolute_error = abs(row.silhouette - exact_scores[labels == row.label].mean())
        assert absolute_error - 1e-9 <= row.error <= tolerance + 1e-9


@pytest.mark.parametrize("name", SHAPES)
def test_neighbors_across_many_cells_are_exact(spark, monkeypatch, name):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 200)
    monkeypatch.setattr(neighbors, "BLOCK_POINTS", 30)
    points = shape(name, 1500)
    actual = neighbors.nearest_neighbors(table(spark, points), "id", FEATURE_COLUMNS, 5)
    assert_same_rows(
        actual, brute_force.find_nearest_neighbors(-np.arange(len(points)), points, 5)
    )


@pytest.mark.parametrize("values", [(), (1,), (1, 1, 3), (2,) * 9])
def test_neighbor_search_handles_small_inputs_and_duplicate_points(spark, values):
    points = make_collinear_points(*values)
    actual = neighbors.nearest_neighbors(table(spark, points), "id", FEATURE_COLUMNS, 5)
    assert_same_rows(
        actual, brute_force.find_nearest_neighbors(-np.arange(len(points)), points, 5)
    )

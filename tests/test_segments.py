"""Tests for segmentation jobs with no SQL equivalent, using brute force or held-out clients."""

import random
from datetime import date

import numpy as np
import pytest

from holdings_spark.equivalent_sql import load_sql
from holdings_spark.operators.merging import upsert
from holdings_spark.plans import segments
from holdings_spark.schemas import ASSETS, CLIENT_ID, LOCAL, PROFILES, SEGMENTS
from holdings_spark.sources.store import Store
from holdings_spark.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    peso_lot,
    collect_sorted_rows,
    run_sql,
    stopping_before_commit,
    write_tables,
)

DAY = date(2024, 5, 15)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_column_arrays(
    data_dir: str, query_name: str, *columns: str
) -> list[np.ndarray]:
    table = run_sql(data_dir, f"FROM ({load_sql(query_name)}) ORDER BY {CLIENT_ID}")
    return [np.array(table[column].to_pylist()) for column in columns]


def test_segmentation_limits_k_to_distinct_points_and_creates_table(spark, tmp_path):
    lots = [peso_lot(client, DAY, 10 ** (client % 3)) for client in range(12)]
    data_dir = write_tables(
        tmp_path / "data", {LOCAL: lots, ASSETS: [("1007", "A")]}, [SEGMENTS]
    )
    segments.segment_clients(spark, data_dir, str(tmp_path / "out"), database="few")
    saved_df = spark.table(f"few.{SEGMENTS}").select(CLIENT_ID, "segmento")
    assert_same_rows(saved_df, [(client, client % 3) for client in range(12)])
    sweep_df = segments.segment_count_sweep(spark, data_dir).select(
        "k", "segmento", "n_clients"
    )
    assert_same_rows(sweep_df, [(2, 0, 8), (2, 1, 4)])


@pytest.mark.parametrize("tables, error", [("awkward_dir", 1e-9), ("large_dir", 0.002)])
def test_stored_segment_silhouette_matches_brute_force(spark, request, tables, error):
    data_dir = request.getfixturevalue(tables)
    labels, points = load_column_arrays(data_dir, "stored_points", "segmento", "z")
    exact_scores = brute_force.silhouette_scores(points, labels)
    expected = [
        (
            label,
            (labels == label).sum(),
            exact_scores[labels == label].mean(),
            exact_scores.mean(),
        )
        for label in np.unique(labels)
    ]
    actual = collect_sorted_rows(segments.segment_silhouette(spark, data_dir))
    assert np.array(actual) == pytest.approx(np.array(expected), abs=error)


def test_refinement_matches_lloyd_iterations_from_stored_centers(spark, filled_dir):
    ids, stored_labels, points = load_column_arrays(
        filled_dir, "stored_points", CLIENT_ID, "segmento", "z"
    )
    labels = np.unique(stored_labels)
    initial_centers = np.array(
        [points[stored_labels == label].mean(axis=0) for label in labels]
    )
    centers, iterations = brute_force.run_lloyd(points, initial_centers, tolerance=1e-4)
    distances = brute_force.pairwise_distances(points, centers)
    expected = zip(
        ids,
        stored_labels,
        labels[distances.argmin(axis=1)],
        distances.min(axis=1),
        [iterations] * len(ids),
    )
    assert_same_rows(segments.refine_stored_segments(spark, filled_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        segments.segment_clients,
        segments.segment_count_sweep,
        segments.segment_silhouette,
        segments.refine_stored_segments,
        segments.similar_clients,
        segments.predict_risk_profile,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_upsert_assigns_null_segment_without_stored_segments(spark, tmp_path):
    unsegmented_row = (2, None, None, 3, None, None)
    tables = {
        LOCAL: [peso_lot(1, DAY, 8)],
        ASSETS: [("1007", "A")],
        SEGMENTS: [unsegmented_row],
    }
    result_df = segments.upsert_client_segments(spark, write_tables(tmp_path, tables))
    assert_same_rows(result_df, [(1, None, 8, 1, 100, 0), unsegmented_row])


def test_upsert_is_atomic_and_idempotent(spark, small_dir, awkward_dir, tmp_path):
    initial_rows = collect_sorted_rows(
        segments.upsert_client_segments(spark, small_dir, str(tmp_path))
    )
    with stopping_before_commit():
        segments.upsert_client_segments(spark, awkward_dir, str(tmp_path))
    assert_same_rows(Store(spark, str(tmp_path)).read(SEGMENTS), initial_rows)
    assert_same_rows(
        segments.upsert_client_segments(spark, small_dir, str(tmp_path)), initial_rows
    )


def test_upsert_preserves_newly_fitted_segments_and_is_visible_in_sql(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    segments.segment_clients(spark, small_dir, output_dir, k=3, database="fresh")
    fitted_rows = collect_sorted_rows(spark.table(f"fresh.{SEGMENTS}"))
    assert_same_rows(
        segments.upsert_client_segments(spark, small_dir, output_dir), fitted_rows
    )

    new_client_tables = {LOCAL: [peso_lot(1, DAY, 8)], ASSETS: [("1007", "A")]}
    segments.upsert_client_segments(
        spark, write_tables(tmp_path / "new", new_client_tables), output_dir
    )
    new_row, *existing_rows = collect_sorted_rows(
        spark.newSession().table(f"fresh.{SEGMENTS}")
    )
    assert new_row[0] == 1 and new_row[1] in range(3) and existing_rows == fitted_rows


def test_risk_profile_accuracy_is_comparable_to_rule_baseline(
    spark, filled_dir, tmp_path
):
    model_rows = collect_sorted_rows(
        segments.predict_risk_profile(spark, filled_dir, str(tmp_path))
    )
    rule_rows = collect_sorted_rows(
        run_sql(filled_dir, load_sql("profiles_by_main_class"))
    )
    assert [row[:3] for row in model_rows] == [row[:3] for row in rule_rows]
    assert {row[3] for row in model_rows} <= {
        row[2] for row in model_rows if row[1] == "train"
    }

    model_correct, rule_correct = (
        [r[2] == r[3] for r in rows if r[1] == "test"]
        for rows in (model_rows, rule_rows)
    )
    assert (
        np.mean(model_correct)
        >= np.mean(rule_correct) - 0.02 - len(model_correct) ** -0.5
    )
    accuracy_df = Store(spark, str(tmp_path)).read("accuracy").drop("model")
    assert_same_rows(
        accuracy_df,
        [(len(model_correct), np.mean(model_correct), np.mean(rule_correct))],
    )


def test_model_learns_profile_from_balance_without_test_label_leakage(spark, tmp_path):
    # The profile depends only on the balance, and every test client is deliberately mislabelled.
    has_high_balance = dict(enumerate(random.Random(4).choices([False, True], k=400)))
    true_profiles = {
        client: "1468" if is_high else "1467"
        for client, is_high in has_high_balance.items()
    }
    lots = [
        peso_lot(
            n,
            DAY,
            (10**7 if is_high else 100) + n,
            profile=true_profiles[n] if n % 5 else "1469",
        )
        for n, is_high in has_high_balance.items()
    ]
    profiles = [(code, code) for code in ("1467", "1468", "1469")]
    data_dir = write_tables(tmp_path, {LOCAL: lots, PROFILES: profiles})
    predictions_df = segments.predict_risk_profile(spark, data_dir).select(
        CLIENT_ID, "predicted"
    )
    assert_same_rows(predictions_df, true_profiles.items())


@pytest.mark.parametrize("model, used", [("validated", "regression"), ("rule", "rule")])
def test_seventh_most_common_asset_class_can_determine_profile(
    spark, tmp_path, model, used
):
    true_profiles = {
        client: "1468" if client % 3 == 0 else "1467" for client in range(300)
    }
    lots = [
        peso_lot(client, DAY, 100 + client, asset_class=asset_class, profile=profile)
        for client, profile in true_profiles.items()
        for asset_class in [*"aabcdef", "g" if profile == "1467" else "h"]
    ]
    tables = {LOCAL: lots, PROFILES: [("1467", "Low"), ("1468", "High")]}
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "out")
    predictions_df = segments.predict_risk_profile(spark, data_dir, output_dir, model)
    expected = (
        true_profiles if used == "regression" else dict.fromkeys(true_profiles, "1467")
    )
    assert_same_rows(predictions_df.select(CLIENT_ID, "predicted"), expected.items())
    assert Store(spark, output_dir).read("accuracy").first().model == used

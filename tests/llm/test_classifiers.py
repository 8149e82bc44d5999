"""Tests for the quality and toxicity classifiers."""

import shutil

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm import queries
from holdings_spark.llm.corpus import held_out
from holdings_spark.llm.positive_unlabelled import compute_risk_gradients
from holdings_spark.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from holdings_spark.llm.rule_ensemble import fit_rules
from holdings_spark.llm.text_statistics import STATISTICS, compute_text_statistics
from holdings_spark.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df, get_physical_plan


def compute_precision_recall(
    scores: DataFrame, data_dir: str, label_col: str
) -> tuple[float, float]:
    """Return precision and recall on the held-out labels."""
    labels = scores.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    true_positives = f"sum(predicted * {label_col})"
    return held_out_df.selectExpr(
        f"{true_positives} / sum(predicted)", f"{true_positives} / sum({label_col})"
    ).first()


def assert_scores_edge_case_rows(scores: DataFrame) -> None:
    rows = scores.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert dict(rows)[1] == dict(rows)[2] and dict(rows)[6] == dict(rows)[7]


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_documents_df(spark, {1: "Go go gone.\nÉté 42 $\nGo go gone.", 2: None})
    stats = dict(docs.select("doc_id", compute_text_statistics("text")).collect())
    char_stats = [19 / 24, 3 / 19, 2 / 24, 2 / 24, 1 / 24]
    word_stats = [8, 23 / 8, 5 / 8, 0, 4 / 8, 4 / 8, 2 / 8, 1 / 8]
    assert list(stats[1]) == pytest.approx(
        [*char_stats, *word_stats, 32 / 3, 1 / 3, 2 / 3]
    )
    assert list(stats[2]) == [0] * len(STATISTICS)


def test_sparse_rule_ensemble_learns_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(6)
    features = rng.random((3000, 4))
    true_labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    model = fit_rules(features[:2000], noisy_labels[:2000], "abcd")
    assert len(model.weights) < 30 and " and " in str(model)

    test_df = make_df(
        spark, "a double, b double, c double, d double", features[2000:].tolist()
    )
    scores = np.array(
        test_df.select(model.probability(F.struct("*"))).collect()
    ).ravel()
    assert np.mean((scores > 0.5) == true_labels[2000:]) > 0.98


def test_quality_model_trains_on_bounded_sample_and_scores_edge_case_rows(spark):
    high_quality = {n: generate_text(n, n) for n in range(100, 200)}
    # Synthetic low-quality text.
    low_quality = {
        n: generate_text(n - 150, n).upper().replace(" ", "$$$ ")
        for n in range(200, 240)
    }
    labels = [
        (doc_id, int(doc_id in high_quality)) for doc_id in high_quality | low_quality
    ] + [(1, None), (None, 0), (999, 0)]
    docs = make_documents_df(spark, high_quality | low_quality)
    model = fit_quality_model(
        docs, make_df(spark, "doc_id long, quality int", labels * 2), 60
    )

    filtered_df = filter_by_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(high_quality)
    assert_scores_edge_case_rows(
        score_quality(make_documents_df(spark, [], with_odd=True), model)
    )


def test_gradients_reverse_when_risk_is_negative():
    is_positive = np.array([True, True, False, False])
    assert (
        compute_risk_gradients(np.zeros(4), is_positive, 0.3) * [-1, -1, 1, 1] > 0
    ).all()
    overfit_logits = np.array([5.0, 5.0, -5.0, -5.0])
    assert (
        compute_risk_gradients(overfit_logits, is_positive, 0.3) * [1, 1, -1, -1] > 0
    ).all()


def test_toxicity_model_trains_without_negative_labels(spark):
    # "Zorbl" is a made-up insult; each toxic document uses different suffixes.
    insults = {
        n: f" Zorbl{n}a! zorbl{n}b zorbl{n}c" * (n % 5 == 0) for n in range(100, 700)
    }
    docs = make_documents_df(
        spark, {n: generate_text(60, n) + insult for n, insult in insults.items()}
    )
    positives = make_df(
        spark, "doc_id long", [(n,) for n in [*range(100, 700, 15), 100, None, 9]]
    )
    model = fit_toxicity_model(docs, positives, prior=0.2, max_unlabelled=400)
    flagged_ids = {
        doc_id
        for doc_id, score in score_toxicity(docs, model).collect()
        if score >= 0.5
    }
    assert flagged_ids == set(range(100, 700, 5))
    assert_scores_edge_case_rows(
        score_toxicity(make_documents_df(spark, [], with_odd=True), model)
    )


def test_every_term_in_large_toxic_vocabulary_increases_score(spark):
    # The numbers are placeholders for insults; each appears in four documents.
    insults = [str(n) for n in range(100, 400)]
    toxic_texts = {n: " ".join([*insults[n % 100 :: 100], f"x{n}"]) for n in range(400)}
    docs = make_documents_df(
        spark, toxic_texts | {n: f"plain x{n}" for n in range(400, 4000)}
    )
    model = fit_toxicity_model(
        docs, make_df(spark, "doc_id long", [(n,) for n in toxic_texts]), prior=0.1
    )
    test_docs = make_documents_df(spark, enumerate(["", *insults]))
    baseline, *scores = (
        score for _, score in sorted(score_toxicity(test_docs, model).collect())
    )
    assert len(model.terms) == len(insults) and min(scores) > baseline


def test_toxic_terms_are_unaffected_by_sampling_or_duplicates(spark, at_scale):
    # The numbers are placeholders for insults.
    toxic_texts = {n: f"{generate_text(20, n)} {n % 12}" for n in range(60)}
    texts = toxic_texts | {n: generate_text(20, n) for n in range(60, 600)}
    positives = make_df(spark, "doc_id long", [(n,) for n in toxic_texts])
    full_model = fit_toxicity_model(
        make_documents_df(spark, texts), positives, prior=0.1
    )
    docs_with_duplicates = make_documents_df(
        spark, texts | dict.fromkeys(range(600, 1200), texts[0])
    )
    sampled_model = fit_toxicity_model(
        docs_with_duplicates, positives, prior=0.1, max_positives=10, max_unlabelled=20
    )
    assert (
        len(full_model.terms) >= 12
        and sampled_model.terms.tolist() == full_model.terms.tolist()
    )


@pytest.mark.parametrize("with_odd", [False, True])
def test_scores_default_to_priors_without_labels(spark, with_odd):
    docs = make_documents_df(spark, [], with_odd)
    labels = make_df(spark, "doc_id long, quality int", [])
    for scores, prior in [
        (score_quality(docs, fit_quality_model(docs, labels)), 0.5),
        (score_toxicity(docs, fit_toxicity_model(docs, labels, 0.1)), 0.1),
    ]:
        expected = [prior] * len(EDGE_CASE_ROWS) * with_odd
        assert [row.score for row in scores.collect()] == pytest.approx(expected)


def test_held_out_precision_and_recall(spark, large_dir):
    assert (
        min(
            compute_precision_recall(
                queries.quality_scores(spark, large_dir), large_dir, "quality"
            )
        )
        > 0.98
    )
    assert (
        min(
            compute_precision_recall(
                queries.toxicity_scores(spark, large_dir), large_dir, "toxic"
            )
        )
        > 0.88
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_cols = {
        c: F.col(c).bitwiseXOR(held_out().cast("int")) for c in ("quality", "toxic")
    }
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumns(
        flipped_cols
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.quality_scores, queries.toxicity_scores):
        expected, actual = (
            sorted(query(spark, str(path)).collect()) for path in (sample_dir, tmp_path)
        )
        assert expected == actual

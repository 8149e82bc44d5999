import random
from fractions import Fraction
from itertools import combinations

import pytest

from holdings_spark.llm import queries
from holdings_spark.llm.jaccard_join import (
    JoinSettings,
    _JaccardJoin,
    cluster_near_duplicates,
    find_similar_pairs,
)
from holdings_spark.llm.shingles import build_shingle_profiles
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    replace_words,
    generate_text,
    shingle_set,
)
from tests.support import assert_same_rows, get_physical_plan


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def generate_overlapping_texts(seed: int) -> dict[int, str]:
    """Generate a dense cluster with outliers, a similarity chain, template variants and shared passages."""
    rng = random.Random(seed)
    base_text = generate_text(150, seed)
    dense_cluster = [
        replace_words(base_text, rng.sample(range(0, 150, 6), rng.randint(1, 5)))
        for _ in range(120)
    ]
    chain = [make_numbered_words(7 * n, 7 * n + 80) for n in range(40)]
    template_variants = [
        replace_words(
            f"{generate_text(60, 50)} {generate_text(25, 60 + n % 6)}",
            rng.sample(range(85), n % 3),
            n % 4,
        )
        for n in range(60)
    ]
    mixed_passages = [
        " ".join(generate_text(15 + 12 * k, k) for k in rng.sample(range(6), 3))
        for _ in range(50)
    ]
    texts = [
        *dense_cluster,
        *chain,
        *template_variants,
        *mixed_passages,
        *[dense_cluster[0].upper()] * 30,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=100))


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> list[tuple]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


def expected_clusters(
    texts: dict[int, str], settings: JoinSettings = JoinSettings()
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingle_set(text, settings.width) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, settings.fraction):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def test_threshold_is_inclusive_and_edge_case_rows_are_clustered(spark):
    texts = {
        20: make_numbered_words(0, 104),
        21: make_numbered_words(0, 84),
        22: make_numbered_words(200, 304),
        23: make_numbered_words(200, 283),
        24: replace_words(EDGE_CASE_TEXTS[2**62], range(0, 120_000, 100)),
    }
    result = cluster_near_duplicates(make_documents_df(spark, texts, with_odd=True))
    assert_same_rows(result, expected_clusters(texts | EDGE_CASE_TEXTS))
    component_ids = {row.doc_id: row.component_id for row in result.collect()}
    assert [component_ids[doc_id] for doc_id in (21, 23, 2**62, 1, 2, 3, 5)] == [
        20,
        23,
        24,
        1,
        2,
        3,
        4,
    ]


def test_clusters_are_exact_with_recursive_partitioning(spark):
    texts = generate_overlapping_texts(1)
    settings = JoinSettings(pivots=3, block=8)
    result = cluster_near_duplicates(make_documents_df(spark, texts), settings)
    assert_same_rows(result, expected_clusters(texts, settings))


@pytest.mark.parametrize(
    "settings", [JoinSettings(5, 0.8, 4, 24), JoinSettings(2, 0.9, 6, 12)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, settings):
    texts = generate_overlapping_texts(2)
    shingle_sets = {
        doc_id: shingle_set(text, settings.width) for doc_id, text in texts.items()
    }
    representatives = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    pairs, members = find_similar_pairs(make_documents_df(spark, texts), settings)
    assert_same_rows(
        members,
        [
            (doc_id, len(shingles), representatives[shingles])
            for doc_id, shingles in shingle_sets.items()
        ],
    )
    assert_same_rows(
        pairs,
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in representatives.items()},
            settings.fraction,
        ),
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    # Each variant drops three words from the same text, so it shares rare shingles with many others.
    rng = random.Random(7)
    words = generate_text(200, 7).split()
    row_counts = []
    deletions = [set(), *(set(rng.sample(range(200), 3)) for _ in range(2000))]
    texts = [
        " ".join(word for n, word in enumerate(words) if n not in positions)
        for positions in deletions
    ]

    def with_shingles_spy(self, df, original=_JaccardJoin._with_shingles):
        row_counts.append(df.count())
        return original(self, df)

    monkeypatch.setattr(_JaccardJoin, "_with_shingles", with_shingles_spy)
    result = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(result.groupBy("component_id").count(), [(0, len(texts))])
    assert sum(row_counts) < 3 * len(texts)


def test_shingle_profiling_shuffles_texts_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    profiles = build_shingle_profiles(docs, 5, Fraction(4, 5))
    assert len(profiles.collect()) == docs.count()
    plan = get_physical_plan(profiles).partition("Initial Plan")[0]
    assert plan.count("documents.parquet") == 1 and plan.count("- Exchange") == 3


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_with_hot_key_splitting(
    spark, sample_dir, at_scale
):
    result = queries.near_duplicate_components(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, "near_duplicate_components")
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from holdings_spark.llm import queries
from holdings_spark.llm.decontamination import (
    OverlapSettings,
    find_benchmark_overlaps,
    summarize_contamination,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    read_texts,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEMS = {
    1: generate_text(13, 71),
    2: generate_text(150, 72),
    3: generate_text(8, 73),
    4: generate_text(4, 74),
    5: "",
}


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def split_words(text: str) -> list[bytes]:
    return (
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text).encode().lower().split()
    )


def brute_force_overlaps(texts: dict[int, str], items: dict[int, str]) -> list[tuple]:
    """Find overlaps by comparing every document n-gram with every benchmark n-gram."""
    rows = []
    for doc_id, text in texts.items():
        doc_hashes = np.array([hash(word) for word in split_words(text)])
        for item_id, item in items.items():
            item_hashes = np.array([hash(word) for word in split_words(item)])
            window_size = min(len(item_hashes), 13)
            if not 7 <= window_size <= len(doc_hashes):
                continue
            doc_windows = sliding_window_view(doc_hashes, window_size)
            mismatches = [
                (doc_windows != item_window).sum(axis=1)
                for item_window in sliding_window_view(item_hashes, window_size)
            ]
            starts = np.flatnonzero(
                np.min(mismatches, axis=0) <= (2 if window_size == 13 else 0)
            ).tolist()
            if starts:
                rows.append(
                    (doc_id, item_id, starts[0], starts[-1] + window_size, len(starts))
                )
    return rows


def test_overlap_tolerates_at_most_two_word_substitutions(spark):
    substitutions = [*combinations(range(13), 2), (0, 6, 12), (4, 5, 6)]
    texts = {
        n: f"{generate_text(n, n)} {replace_words(BENCHMARK_ITEMS[1], positions)} end"
        for n, positions in enumerate(substitutions)
    }
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1])]),
    )
    assert {row.doc_id for row in overlaps.collect()} == set(
        range(len(substitutions) - 2)
    )


def test_overlaps_match_brute_force(spark, at_scale):
    rng, texts = random.Random(5), {}
    for doc_id in range(100, 160):
        start = rng.randrange(100)
        size = rng.randint(8, 50)
        excerpt = " ".join(BENCHMARK_ITEMS[2].split()[start : start + size])
        excerpt = replace_words(excerpt, rng.sample(range(size), rng.randint(0, 7)))
        texts[doc_id] = (
            f"{generate_text(rng.randrange(140), doc_id)} {excerpt} {generate_text(doc_id % 5, 9)}"
        )
    texts |= {
        n: f"{generate_text(n - 150, n)} {BENCHMARK_ITEMS[3]}" for n in range(200, 220)
    }
    texts |= {
        300: replace_words(BENCHMARK_ITEMS[3], [7]),
        301: BENCHMARK_ITEMS[4],
        302: BENCHMARK_ITEMS[2].title().replace(" ", "!\n"),
    }
    items = BENCHMARK_ITEMS | {6: " ".join(EDGE_CASE_TEXTS[2**62].split()[-20:])}
    benchmark_rows = [
        *items.items(),
        (2, BENCHMARK_ITEMS[2]),
        (7, None),
        (None, BENCHMARK_ITEMS[2]),
    ]

    docs = make_documents_df(spark, texts, with_odd=True)
    expected = brute_force_overlaps(texts | EDGE_CASE_TEXTS, items)
    overlaps = find_benchmark_overlaps(docs, make_benchmark_df(spark, benchmark_rows))
    assert_same_rows(overlaps, expected)
    contaminated_ids = {row[0] for row in expected}
    assert {
        302,
        2**62,
        *range(200, 220),
    } <= contaminated_ids and contaminated_ids.isdisjoint({300, 301})
    flags = summarize_contamination(docs, overlaps).select("doc_id", "contaminated")
    assert_same_rows(
        flags,
        [(doc_id, doc_id in contaminated_ids) for doc_id in texts | EDGE_CASE_TEXTS],
    )


def test_rejects_masks_that_could_miss_overlaps(spark):
    with pytest.raises(ValueError, match="miss"):
        find_benchmark_overlaps(
            make_documents_df(spark, []),
            make_benchmark_df(spark, []),
            OverlapSettings(masks=("11111",)),
        )


def test_empty_corpus_or_benchmark_returns_no_overlaps(spark):
    assert find_benchmark_overlaps(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()
    assert find_benchmark_overlaps(
        make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).isEmpty()


def test_query_flags_all_documents_containing_full_benchmark_item(spark, sample_dir):
    benchmark_rows = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    items = [b" ".join(split_words(row.text)) for row in benchmark_rows]
    texts = {
        doc_id: b" ".join(split_words(text))
        for doc_id, text in read_texts(sample_dir).items()
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(texts)
        and full_match_ids <= flagged_ids
        and 0 < len(flagged_ids) < 2 * len(full_match_ids)
    )

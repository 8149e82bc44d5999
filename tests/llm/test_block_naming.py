import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from holdings_spark.llm import block_naming, queries
from holdings_spark.llm.block_naming import find_exact_duplicates
from tests.llm.texts import EDGE_CASE_TEXTS, run_corpus_sql, make_documents_df
from tests.support import assert_same_rows


def expected_duplicate_groups(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        texts.items(), key=lambda item: (-len(item[1]), item[0])
    ):
        groups[b"".join(text.encode().split())].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, ids in groups.items()
        for doc_id in ids
    ]


def test_keeps_longest_duplicate_and_groups_edge_case_rows(spark):
    long_text = EDGE_CASE_TEXTS[2**62]
    texts = {
        20: "a b",
        21: "a  b",
        22: "a\n\tb",
        23: "a\xa0b",
        24: f"{long_text} ",
        25: f"{long_text}!",
    }
    result = find_exact_duplicates(
        make_documents_df(spark, texts, with_odd=True), block_bytes=1 << 17
    )
    assert_same_rows(result, expected_duplicate_groups(texts | EDGE_CASE_TEXTS))
    keep_ids = {row.doc_id: row.keep_id for row in result.collect()}
    assert [keep_ids[doc_id] for doc_id in (20, 22, 23, 1, 2**62, 25)] == [
        21,
        21,
        23,
        3,
        24,
        25,
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_are_unaffected_by_block_size_or_hash_collisions(
    spark, at_scale, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            block_naming, "_sort_prefix", lambda: F.xxhash64("content") % 2
        )
    rng = random.Random(4)
    texts = {n: "".join(rng.choices("aab ", k=rng.randint(0, 11))) for n in range(400)}
    texts |= dict.fromkeys(range(400, 700), "abaabaabaab")
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, texts), block_bytes=3),
        expected_duplicate_groups(texts),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.exact_duplicate_groups(spark, small_dir)
    expected = run_corpus_sql(small_dir, "exact_duplicate_groups")
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)

import random
from collections import Counter

import numpy as np
import pytest

from holdings_spark.llm import line_chunks as module
from holdings_spark.llm.line_chunks import (
    ChunkingSettings,
    extract_line_chunks,
    remove_repeated_chunks,
)
from holdings_spark.llm.words import split_lines
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, get_physical_plan

SHARED_LINES = [generate_text(6, 1000 + n) for n in range(40)]


def make_unique_lines(doc_id: int, n_lines: int) -> list[str]:
    return [f"line {line_idx} of {doc_id}" for line_idx in range(n_lines)]


TEXTS = {
    **{
        doc_id: "\n".join(
            make_unique_lines(doc_id, doc_id % 7)
            + SHARED_LINES
            + make_unique_lines(-doc_id, doc_id % 3)
        )
        for doc_id in range(100, 130)
    },
    200: "\n".join(make_unique_lines(200, 20) * 2),
    201: "\n".join(
        [
            *make_unique_lines(201, 5),
            SHARED_LINES[9],
            "",
            "",
            "",
            *make_unique_lines(-201, 5),
            "",
        ]
    ),
    202: "two\nlines",
    203: "two\nlines",
    204: "\n".join(make_unique_lines(204, 30_000)),
}


def expected_deduplicated_rows(
    texts: dict[int, str], chunks: list, keep_first: bool
) -> list[tuple]:
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    contents = {
        (doc_id, start, n): tuple(lines[doc_id][start : start + n])
        for doc_id, start, n, _ in sorted(chunks)
    }
    counts = Counter(contents.values())
    seen = set()
    removed_spans = {doc_id: [] for doc_id in texts}
    for (doc_id, start, n), content in contents.items():
        if content in seen or (counts[content] > 1 and not keep_first):
            removed_spans[doc_id].append(range(start, start + n))
        seen.add(content)
    rows = []
    for doc_id, spans in removed_spans.items():
        remaining_lines = [
            line
            for n, line in enumerate(lines[doc_id])
            if not any(n in span for span in spans)
        ]
        n_lines = len(lines[doc_id])
        rows.append(
            (
                doc_id,
                "\n".join(remaining_lines),
                n_lines,
                len(spans),
                n_lines - len(remaining_lines),
            )
        )
    return rows


def test_deduplicates_shared_lines_at_different_offsets(spark):
    result = remove_repeated_chunks(make_documents_df(spark, TEXTS))
    texts = {row.doc_id: row.text for row in result.collect()}
    assert all(texts[doc_id] == TEXTS[doc_id] for doc_id in (100, 201, 202, 204))
    assert texts[203] == "" and 20 <= len(texts[200].split("\n")) <= 32
    for doc_id in range(101, 130):
        remaining_lines = set(texts[doc_id].split("\n"))
        assert remaining_lines.isdisjoint(SHARED_LINES[8:-8])
        assert remaining_lines - set(SHARED_LINES) == set(
            TEXTS[doc_id].split("\n")
        ) - set(SHARED_LINES) or remaining_lines == {""}


def make_line(n_words: int, prefix: str) -> str:
    return " ".join(f"{prefix}w{word_idx}" for word_idx in range(n_words))


def test_removes_duplicate_passages_of_few_lines_and_keeps_surrounding_lines(spark):
    layouts = [
        [51],
        [200],
        [30, 21],
        [3, 60, 2],
        [1, 49, 1],
        [20, 0, 40],
        [6] * 10,
        [50],
    ]
    texts, expected = {}, {}
    for layout_idx, word_counts in enumerate(layouts):
        passage = [
            make_line(n, f"p{layout_idx}l{line_idx}")
            for line_idx, n in enumerate(word_counts)
        ]
        for copy_idx, (n_before, n_after) in enumerate(
            [(2, 2), (0, 3), (3, 0), (1, 1), (5, 4)]
        ):
            doc_id = 10 * layout_idx + copy_idx + 1
            before = make_unique_lines(doc_id, n_before)
            after = make_unique_lines(-doc_id, n_after)
            texts[doc_id] = "\n".join(before + passage + after)
            should_remove = copy_idx > 0 and sum(word_counts) > 50
            expected[doc_id] = (
                "\n".join(before + after) if should_remove else texts[doc_id]
            )
    result = remove_repeated_chunks(make_documents_df(spark, texts))
    assert {row.doc_id: row.text for row in result.collect()} == expected


def assert_later_duplicates_fully_removed(
    spark, layouts: list[list[int]], chunking: ChunkingSettings
) -> None:
    """Assert that only the first occurrence of each block is kept.

    Each layout lists a block's word count per line. Copies are placed at the start, middle
    and end of documents.
    """
    texts, expected = {}, {}
    for layout_idx, word_counts in enumerate(layouts):
        block = [
            make_line(n, f"b{layout_idx}l{line_idx}")
            for line_idx, n in enumerate(word_counts)
        ]
        for copy_idx, (n_before, n_after) in enumerate(
            [(2, 2), (0, 3), (3, 0), (1, 1), (5, 4)]
        ):
            doc_id = 10 * layout_idx + copy_idx + 1
            before = make_unique_lines(doc_id, n_before)
            after = make_unique_lines(-doc_id, n_after)
            texts[doc_id] = "\n".join(before + block + after)
            expected[doc_id] = "\n".join(before + after) if copy_idx else texts[doc_id]
    result = remove_repeated_chunks(make_documents_df(spark, texts), chunking=chunking)
    assert {row.doc_id: row.text for row in result.collect()} == expected


@pytest.mark.parametrize("min_lines", [2, 3])
def test_deduplicates_short_headers_and_footers(spark, min_lines):
    layouts = [[3] * n for n in range(min_lines, 6)] + [
        [4, 0, 0] + [1] * (min_lines - 1)
    ]
    assert_later_duplicates_fully_removed(
        spark, layouts, ChunkingSettings(min_lines=min_lines)
    )


@pytest.mark.parametrize("min_lines", [1, 2, 12, 100])
def test_removes_duplicate_passages_with_many_short_or_blank_lines(spark, min_lines):
    blank_line_layouts = [
        [10, 0] * 5 + [10],
        [10, 0] * 39 + [10],
        [30, *[0] * 200, 21],
        [60, 0, 60],
    ]
    layouts = [[5] * 12, [1] * 51, *blank_line_layouts]
    assert_later_duplicates_fully_removed(
        spark, layouts, ChunkingSettings(min_lines=min_lines)
    )


def test_removes_overlapping_duplicates_and_keeps_first_occurrence_of_each_line(spark):
    rng = random.Random(3)
    line_pool = [
        make_line(rng.choice([1, 4, 12, 30, 55]), f"s{line_idx}")
        for line_idx in range(8)
    ]
    lines = {
        doc_id: rng.choices(line_pool, k=rng.randint(1, 25)) for doc_id in range(40)
    }
    docs = make_documents_df(
        spark, {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in lines.items()}
    )

    def find_duplicate_lines(spans: list[tuple]) -> set[tuple[int, int]]:
        first_seen, duplicates = {}, set()
        for doc_id, start, n in sorted(spans):
            if first_seen.setdefault(
                tuple(lines[doc_id][start : start + n]), (doc_id, start)
            ) != (doc_id, start):
                duplicates |= {
                    (doc_id, line_idx) for line_idx in range(start, start + n)
                }
        return duplicates

    positions = [
        (doc_id, line_idx)
        for doc_id, doc_lines in lines.items()
        for line_idx in range(len(doc_lines))
    ]
    passages = [
        (doc_id, start, n)
        for doc_id, start in positions
        for n in range(1, len(lines[doc_id]) - start + 1)
        if len(" ".join(lines[doc_id][start : start + n]).split()) > 50
    ]
    removed_positions = find_duplicate_lines(
        [tuple(chunk[:3]) for chunk in extract_line_chunks(docs).collect()]
    )
    assert (
        set()
        < find_duplicate_lines(passages)
        <= removed_positions
        <= find_duplicate_lines([(*position, 1) for position in positions])
    )
    for row in remove_repeated_chunks(docs).collect():
        remaining_lines = [
            line
            for line_idx, line in enumerate(lines[row.doc_id])
            if (row.doc_id, line_idx) not in removed_positions
        ]
        assert row.text == "\n".join(remaining_lines)


def test_content_defined_chunks_cover_text_without_gaps_or_overlaps(spark):
    chunking = ChunkingSettings(min_lines=1)
    text = "\n".join(SHARED_LINES)
    lines = split_lines([text.encode()])
    spans = module._find_content_defined_chunks(
        lines, lines.hashes(), chunking
    ).T.tolist()
    assert [line_idx for start, end in spans for line_idx in range(start, end)] == list(
        range(len(SHARED_LINES))
    )
    chunks = extract_line_chunks(
        make_documents_df(spark, {1: text}), chunking
    ).collect()
    assert set(map(tuple, spans)) <= {
        (start, start + size) for _, start, size, _ in chunks
    }
    with pytest.raises(ValueError):
        extract_line_chunks(make_documents_df(spark, []), ChunkingSettings(radius=0))


@pytest.mark.parametrize(("keep_first", "colliding"), [(True, False), (False, True)])
def test_removes_only_byte_identical_chunks(
    spark, at_scale, monkeypatch, keep_first, colliding
):
    if colliding:
        monkeypatch.setattr(
            module, "_fingerprints", lambda chunks: np.zeros_like(chunks.sizes)
        )
    docs = make_documents_df(spark, TEXTS, with_odd=True)
    expected = expected_deduplicated_rows(
        TEXTS | EDGE_CASE_TEXTS, extract_line_chunks(docs).collect(), keep_first
    )
    assert_same_rows(remove_repeated_chunks(docs, keep_first), expected)


def test_texts_are_shuffled_once(spark, small_dir, at_scale):
    result = remove_repeated_chunks(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert sum(row.removed_lines for row in result.collect()) > 0
    assert (
        get_physical_plan(result)
        .partition("Initial Plan")[0]
        .count("documents.parquet")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()

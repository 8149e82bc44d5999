"""Remove runs of lines that repeat across a corpus, such as menus, footers and licenses.

Texts are split by content-defined chunking: a chunk starts at each local minimum of a rolling hash
over the line hashes. A boundary depends only on nearby lines, so a repeated run is split the same
way wherever it appears. Chunks are matched by fingerprint and then verified byte for byte.

A short block cannot contain two such boundaries, and the ends of a long block fall outside them.
To cover these cases, the shortest runs that reach a line count or exceed a word count are also
treated as chunks. These chunks may overlap.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm.batches import distinct, sizes_to_offsets, iter_text_chunks
from holdings_spark.llm.corpus import prepare_texts
from holdings_spark.llm.words import (
    PRESERVE_CASE,
    Spans,
    mix64,
    split_lines,
    split_words,
    window_hashes,
)
from holdings_spark.relational.joins import join_lookup
from holdings_spark.sources.scratch import stage, staging

_CHUNK_LOCATION_SCHEMA = "doc_id long, first_line long, n_lines long"


class ChunkingSettings(NamedTuple):
    """Settings for splitting a text into chunks.

    Attributes:
        window: number of lines in the rolling hash window.
        radius: a local minimum must be lower than the hashes of this many lines on each side.
            Chunks average ``2 * radius + 1`` lines.
        min_lines: minimum number of non-empty lines in a content-defined chunk. Every run of this
            many non-empty lines, with any empty lines between them, is also a chunk regardless of
            context.
        passage_words: any run of lines with more than this many words is covered by chunks that
            lie within it, regardless of context.
    """

    window: int = 2
    radius: int = 1
    min_lines: int = 2
    passage_words: int = 50


def extract_line_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``first_line``, ``n_lines`` and ``fingerprint`` per removable chunk."""
    return _fingerprint_chunks(prepare_texts(docs), chunking)


def remove_repeated_chunks(
    docs: DataFrame,
    keep_first: bool = True,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Remove duplicate chunks (see ``extract_line_chunks``), keeping the first copy by default.

    Copies are ordered by ``doc_id`` and then by position; duplicates within a text also count.
    Keeping the first ensures that no line is lost from the corpus, even where chunks overlap. Lines
    are split on line feeds. Null text is treated as empty, and long texts are not truncated. Rows
    with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` count as one document.
    Other columns are ignored. Empty input returns no rows.

    Returns:
        One row per document, even if all its lines are removed: ``doc_id``, the remaining ``text``,
        the original ``n_lines``, ``removed_chunks`` and ``removed_lines``.
    """
    texts = prepare_texts(docs)
    locations = F.collect_list(F.array("first_line", "n_lines"))
    with staging(docs.sparkSession) as stage_temp:
        chunks = stage_temp(_fingerprint_chunks(texts, chunking))
        counts = chunks.groupBy("fingerprint").count()
        repeated = stage_temp(counts.filter("count > 1"))
        candidates = stage(
            join_lookup(
                chunks, repeated, ["fingerprint"], "left_semi", row_counts="count"
            )
            .groupBy("doc_id")
            .agg(locations.alias("suspects"))
        )

    # Both consumers of this join reuse the same shuffle of the texts.
    annotated = texts.join(candidates, "doc_id", "left")
    contents = annotated.mapInArrow(
        _extract_chunk_contents, f"{_CHUNK_LOCATION_SCHEMA}, content binary"
    )
    retained = (
        _select_chunks_to_keep(contents, keep_first)
        .groupBy("doc_id")
        .agg(locations.alias("spared"))
    )
    return annotated.join(retained, "doc_id", "left").mapInArrow(
        _rewrite_texts,
        "doc_id long, text string, n_lines long, removed_chunks long, removed_lines long",
    )


def _fingerprint_chunks(texts: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    if min(chunking) < 0 or 0 in (chunking.window, chunking.radius, chunking.min_lines):
        raise ValueError(f"invalid {chunking}")
    return texts.mapInArrow(
        partial(_find_chunks, chunking), f"{_CHUNK_LOCATION_SCHEMA}, fingerprint long"
    )


def _find_chunks(
    chunking: ChunkingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        lines = split_lines(texts)
        hashes = lines.hashes()
        passages = _find_passages(lines, split_words(texts, PRESERVE_CASE), chunking)
        windows = _find_line_windows(lines, chunking)
        starts, ends = np.hstack(
            [_find_content_defined_chunks(lines, hashes, chunking), windows, passages]
        )
        starts, n_lines = np.divmod(distinct(starts << 32 | ends - starts), 1 << 32)
        doc_indices = lines.owners()[starts]
        bounds = np.searchsorted(starts, lines.bounds)
        hash_spans = Spans(hashes.tobytes() + bytes(8), 8 * starts, 8 * n_lines, bounds)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "first_line": starts - lines.bounds[doc_indices],
                "n_lines": n_lines,
                "fingerprint": _fingerprints(hash_spans),
            }
        )


def _find_content_defined_chunks(
    lines: Spans, hashes: np.ndarray, chunking: ChunkingSettings
) -> np.ndarray:
    """Return the [start, end) line range of each chunk delimited by rolling hash minima."""
    doc_indices = lines.owners()
    radius = chunking.radius
    rolling_hashes = mix64(window_hashes(hashes, lines.bounds, "1" * chunking.window))
    is_start = np.ones(len(rolling_hashes), bool)
    for shift in range(1, radius + 1):
        same_doc = doc_indices[shift:] == doc_indices[:-shift]
        is_start[shift:] &= same_doc & (
            rolling_hashes[shift:] < rolling_hashes[:-shift]
        )
        is_start[:-shift] &= same_doc & (
            rolling_hashes[:-shift] < rolling_hashes[shift:]
        )
    is_start[:radius] = is_start[-radius:] = False
    is_start[lines.bounds[:-1]] = True

    boundaries = np.append(np.flatnonzero(is_start), len(is_start))
    has_min_lines = (
        np.diff(sizes_to_offsets(lines.sizes > 0)[boundaries]) >= chunking.min_lines
    )
    return np.array([boundaries[:-1], boundaries[1:]])[:, has_min_lines]


def _find_line_windows(lines: Spans, chunking: ChunkingSettings) -> np.ndarray:
    """Return the [start, end) range of each sliding window of ``min_lines`` non-empty lines."""
    non_empty = np.flatnonzero(lines.sizes)
    doc_indices = lines.owners()
    last = non_empty[chunking.min_lines - 1 :]
    first = non_empty[: len(last)]
    return np.array([first, last + 1])[:, doc_indices[first] == doc_indices[last]]


def _find_passages(
    lines: Spans, words: Spans, chunking: ChunkingSettings
) -> np.ndarray:
    """Return the [start, end) ranges of the shortest passages that start or end at each line.

    Passages already covered by ``_find_line_windows`` are skipped. Their windows repeat wherever
    they do, so the same lines are removed, and a list with one word per line is not compared once
    per word of a passage.
    """
    word_ends = words.starts + words.sizes - 1
    word_offsets = np.append(np.searchsorted(word_ends, lines.starts), len(word_ends))
    non_blank = np.flatnonzero(np.diff(word_offsets))
    forward_ends = np.searchsorted(
        word_offsets, word_offsets[non_blank] + chunking.passage_words, side="right"
    )
    backward_starts = (
        np.searchsorted(
            word_offsets, word_offsets[non_blank + 1] - chunking.passage_words
        )
        - 1
    )
    # Also extend single-line passages to the next non-blank line, to cover the blank lines between.
    single_line = np.flatnonzero(
        (forward_ends == non_blank + 1)[:-1] & (np.diff(non_blank) > 1)
    )
    extended = [non_blank[single_line], non_blank[single_line + 1] + 1]
    starts, ends = spans = np.hstack(
        [[non_blank, forward_ends], [backward_starts, non_blank + 1], extended]
    )
    doc_indices = lines.owners()[
        np.hstack([non_blank, non_blank, non_blank[single_line]])
    ]
    within_doc = (starts >= lines.bounds[doc_indices]) & (
        ends <= lines.bounds[doc_indices + 1]
    )
    starts, ends = spans = spans[:, within_doc]
    non_empty_offsets = sizes_to_offsets(lines.sizes > 0)
    # Single-line windows exclude empty lines, so they only cover passages that have none.
    required_lines = chunking.min_lines if chunking.min_lines > 1 else ends - starts
    is_covered = non_empty_offsets[ends] - non_empty_offsets[starts] >= required_lines
    return spans[:, ~is_covered]


def _fingerprints(chunks: Spans) -> np.ndarray:
    return chunks.hashes().view(np.int64)


def _extract_chunk_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        doc_indices = rows["suspects"].value_parent_indices().to_numpy()
        first_line, n_lines = (
            rows["suspects"].flatten().flatten().to_numpy().reshape(-1, 2).T
        )
        lines = split_lines(texts)
        start_indices = lines.bounds[doc_indices] + first_line
        ends = (lines.starts + lines.sizes)[start_indices + n_lines - 1]
        contents = [
            lines.data[start:end]
            for start, end in zip(lines.starts[start_indices], ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "first_line": first_line,
                "n_lines": n_lines,
                "content": pa.array(contents, pa.binary()),
            }
        )


def _select_chunks_to_keep(contents: DataFrame, keep_first: bool) -> DataFrame:
    """Return candidates with unique content and, if ``keep_first``, each duplicate's first copy."""
    first = F.min(F.struct("doc_id", "first_line", "n_lines")).alias("first")
    counts = contents.groupBy("content").agg(first, F.count("*").alias("copies"))
    return (counts if keep_first else counts.filter("copies = 1")).select("first.*")


def _rewrite_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        yield pa.RecordBatch.from_pylist(
            list(map(_remove_duplicate_lines, rows.to_pylist(), texts))
        )


def _remove_duplicate_lines(row: dict, text: bytes) -> dict:
    candidates, retained = (
        set(map(tuple, row[column] or ())) for column in ("suspects", "spared")
    )
    duplicate_ranges = [range(start, start + n) for start, n in candidates - retained]
    removed_lines = set().union(*duplicate_ranges)
    lines = text.split(b"\n")
    remaining = b"\n".join(
        line for index, line in enumerate(lines) if index not in removed_lines
    )
    return {
        "doc_id": row["doc_id"],
        "text": remaining.decode(errors="replace"),
        "n_lines": len(lines),
        "removed_chunks": len(duplicate_ranges),
        "removed_lines": len(removed_lines),
    }

"""Detect benchmark contamination in training texts, allowing for a few word substitutions.

A document overlaps a benchmark item if ``window`` consecutive words from each match with at most
``substitutions`` mismatches. Matching ignores ASCII case and ASCII punctuation.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at the 1 positions of a fixed mask and skips
those at the 0 positions. The masks are chosen so that at least one always avoids the substituted
words. Joining both sides on their seeds therefore finds every overlap, and each candidate match is
then verified against the surrounding words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_chunks,
)
from holdings_spark.llm.corpus import prepare_texts, to_utf8_bytes
from holdings_spark.llm.words import STRIP_PUNCTUATION, split_words, window_hashes
from holdings_spark.relational.joins import join_lookup
from holdings_spark.sources.scratch import stage, staging

# Window start positions per tile. Tiling keeps row size bounded regardless of text length.
_TILE_SIZE = 64
_TILE_SCHEMA = "id long, n_words long, tile long, words array<long>, places array<long>, seeds array<long>"
# Maximum number of 64-bit cells (32 MB) in the Bloom filter of benchmark seeds. A larger benchmark
# only raises the false positive rate, so more seeds reach the join.
_MAX_FILTER_CELLS = 1 << 22


class OverlapSettings(NamedTuple):
    """Overlap criteria and the spaced-seed masks used to find matches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def is_lossless(self) -> bool:
        """Return whether every placement of substitutions in a window leaves some seed intact."""
        seeds = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        substitution_patterns = combinations(range(self.window), self.substitutions)
        return all(
            any(seed.isdisjoint(positions) for seed in seeds)
            for positions in substitution_patterns
        )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Items shorter than the window must match exactly and in full. Items shorter than every mask,
    including null or empty ones, are too short to indicate contamination and never match. Texts
    are searched without truncation. Rows with a null id are dropped from both inputs. Documents
    are deduplicated by ``doc_id``, while an item may have multiple texts. Other columns are
    ignored. If either input is empty, the result is empty.

    Returns ``doc_id``, ``item_id``, the ``start_word`` and ``end_word`` (exclusive) of the document
    span covering the overlaps, and ``n_windows``, the number of matching document windows.
    """
    if not tolerance.is_lossless():
        raise ValueError("these masks would miss some overlaps")
    items = benchmark.select(
        F.col("item_id").cast("long").alias("id"), to_utf8_bytes().alias("text")
    )
    texts = prepare_texts(docs).withColumnRenamed("doc_id", "id")
    with staging(docs.sparkSession) as stage_temp:
        item_tiles = items.dropna().mapInArrow(
            partial(_generate_candidate_tiles, tolerance, None), _TILE_SCHEMA
        )
        item_tiles = stage_temp(
            item_tiles.withColumn("key", F.monotonically_increasing_id())
        )
        item_seeds = stage_temp(
            _explode_seeds(item_tiles, "key").toDF("key", "item_place", "seed")
        )
        generate_doc_tiles = partial(
            _generate_candidate_tiles, tolerance, _build_bloom_filter(item_seeds)
        )
        doc_tiles = stage_temp(texts.mapInArrow(generate_doc_tiles, _TILE_SCHEMA))

        seed_matches = join_lookup(
            _explode_seeds(doc_tiles, "id", "tile"), item_seeds, ["seed"], "inner"
        )
        alignments = seed_matches.selectExpr(
            "id", "tile", "key", "item_place - place AS shift"
        ).distinct()
        aligned_tiles = stage_temp(
            alignments.join(doc_tiles.select("id", "tile", "words"), ["id", "tile"])
        )
        item_words = item_tiles.selectExpr(
            "key", "id AS item_id", "n_words", "words AS item_words"
        )
        windows = _find_matching_windows(
            join_lookup(aligned_tiles, item_words, ["key"], "inner"), tolerance
        )
        return stage(
            windows.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
                F.min("start").alias("start_word"),
                F.max(F.col("start") + F.col("length")).alias("end_word"),
                F.count_distinct("start").alias("n_windows"),
            )
        )


def summarize_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Aggregate overlaps into ``contaminated``, ``n_items`` and ``n_windows`` per ``doc_id``."""
    all_docs = docs.select(
        F.col("doc_id").cast("long"), F.lit(0).alias("n_windows")
    ).dropna()
    return (
        all_docs.unionByName(overlaps, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.count("item_id").alias("n_items"), F.sum("n_windows").alias("n_windows"))
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "n_items", "n_windows")
    )


def _explode_seeds(tiles: DataFrame, *keys: str) -> DataFrame:
    return tiles.select(
        *keys, F.inline(F.arrays_zip("places", "seeds")).alias("place", "seed")
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter where each seed sets three bits in one cell."""
    n_cells = min(1 << (4 * item_seeds.count()).bit_length(), _MAX_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (22, 28, 34)
    )
    nonzero_cells = (
        item_seeds.groupBy(F.expr(f"shiftright(seed, 40) & {n_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bloom_filter)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that may be in the Bloom filter."""
    cells = bloom_filter[seeds >> 40 & len(bloom_filter) - 1]
    indices = np.flatnonzero(cells)
    for shift in (22, 28, 34):
        indices = indices[cells[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _generate_candidate_tiles(
    tolerance: OverlapSettings,
    seed_filter: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield tiles with seeds that pass the filter, along with those seeds and the word hashes."""
    tile_span = _TILE_SIZE + tolerance.window - 1
    for rows, texts in iter_text_chunks(batches):
        words = split_words(texts, STRIP_PUNCTUATION)
        hashes = words.hashes()
        n_words = np.diff(words.bounds)
        n_tiles = -(-n_words // _TILE_SIZE)
        text_indices = np.repeat(np.arange(len(texts)), n_tiles)
        tile_numbers = concat_ranges(0, n_tiles)
        tile_starts = words.bounds[text_indices] + tile_numbers * _TILE_SIZE
        tile_ends = np.minimum(tile_starts + tile_span, words.bounds[text_indices + 1])

        candidates = []
        for mask_index, mask in enumerate(tolerance.masks):
            seeds = (
                window_hashes(hashes, words.bounds, mask).view(np.int64) ^ mask_index
            )
            positions = (
                _probe_bloom_filter(seeds, seed_filter.value)
                if seed_filter
                else np.arange(len(seeds))
            )
            low = np.searchsorted(positions, tile_starts)
            counts = np.maximum(
                np.searchsorted(positions, tile_ends - len(mask), side="right") - low, 0
            )
            seed_positions = positions[concat_ranges(low, counts)]
            candidates.append(
                [
                    np.repeat(np.arange(len(tile_numbers)), counts),
                    seed_positions,
                    seeds[seed_positions],
                ]
            )
        candidates = np.concatenate(candidates, axis=1)
        tile_indices, positions, seeds = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]

        run_starts = np.flatnonzero(run_start_mask(tile_indices))
        selected_tiles = tile_indices[run_starts]
        seed_offsets = np.append(run_starts, len(tile_indices))
        sizes = tile_ends[selected_tiles] - tile_starts[selected_tiles]
        tile_words = hashes.view(np.int64)[
            concat_ranges(tile_starts[selected_tiles], sizes)
        ]
        yield pa.record_batch(
            {
                "id": rows["id"].take(text_indices[selected_tiles]),
                "n_words": n_words[text_indices[selected_tiles]],
                "tile": tile_numbers[selected_tiles],
                "words": pa.ListArray.from_arrays(sizes_to_offsets(sizes), tile_words),
                "places": pa.ListArray.from_arrays(
                    seed_offsets, positions - tile_starts[tile_indices]
                ),
                "seeds": pa.ListArray.from_arrays(seed_offsets, seeds),
            }
        )


def _find_matching_windows(
    aligned_tiles: DataFrame, tolerance: OverlapSettings
) -> DataFrame:
    """Return the ``start`` and ``length`` of matching windows in each pair of aligned tiles."""
    window, substitutions, _ = tolerance
    is_mismatch = "words[place] != item_words[place + shift]"
    n_mismatches = (
        f"size(filter(sequence(start, start + length - 1), place -> {is_mismatch}))"
    )
    last_start = f"least({_TILE_SIZE - 1}, size(words) - length, size(item_words) - shift - length)"
    max_mismatches = f"IF(n_words < {window}, 0, {substitutions})"
    match_starts = (
        f"filter(sequence(first, last), start -> {n_mismatches} <= {max_mismatches})"
    )
    return (
        aligned_tiles.withColumn("length", F.least("n_words", F.lit(window)))
        .withColumns(
            {"first": F.expr("greatest(0, -shift)"), "last": F.expr(last_start)}
        )
        .selectExpr("*", f"explode(IF(first <= last, {match_starts}, NULL)) AS place")
        .selectExpr("id", "item_id", f"tile * {_TILE_SIZE} + place AS start", "length")
    )

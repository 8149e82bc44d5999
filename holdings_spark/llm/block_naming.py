"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each run of identical blocks is
assigned an integer content id (the ``name`` column). Pairs of adjacent ids are then assigned ids
in the same way, level by level, until each document has a single id. Two documents share a final
id if and only if their bytes are equal. Hash collisions cannot affect the result, and no sorted
row is larger than a block.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.llm.batches import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from holdings_spark.llm.corpus import prepare_texts
from holdings_spark.llm.words import WHITESPACE
from holdings_spark.relational.joins import join_lookup, union_all
from holdings_spark.sources.scratch import Stager, stage, staging

# A content id is the partition id followed by this many bits of rank within the partition.
_RANK_BITS = 36


def find_exact_duplicates(
    docs: DataFrame, ignored: bytes = WHITESPACE, block_bytes: int = 2048
) -> DataFrame:
    """Group documents whose texts are identical after removing the ``ignored`` ASCII characters.

    Each group keeps the document with the most code points in its original text, breaking ties by
    lowest ``doc_id``. Null, empty and blank texts form one group. Longer texts only require more
    levels. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    Other columns are ignored. Empty input produces empty output.

    Returns one row per document with ``doc_id``, ``keep_id`` (the retained document's id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalized text; not used for grouping).
    """
    if block_bytes < 1 or not ignored.isascii():
        raise ValueError(
            "block_bytes must be positive, and the ignored characters ASCII"
        )
    blocks = prepare_texts(docs).mapInArrow(
        partial(_split_into_blocks, ignored, block_bytes),
        "doc_id long, position long, width long, n_chars long, text_sha256 string, content binary",
    )
    with staging(docs.sparkSession) as stage_temp:
        block_ids = _assign_content_ids(blocks, stage_temp)
        doc_metadata = block_ids.filter("position = 0").select(
            "doc_id", "n_chars", "text_sha256"
        )
        members = stage_temp(
            doc_metadata.join(
                _resolve_document_content_ids(block_ids, stage_temp), "doc_id"
            )
        )

        keep_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias(
            "keep_id"
        )
        groups = members.groupBy("level", "name").agg(
            keep_id, F.count("*").alias("group_size")
        )
        lookup = stage_temp(groups).withColumn("n_rows", F.col("group_size"))
        joined = join_lookup(
            members, lookup, ["level", "name"], "inner", row_counts="n_rows"
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return stage(
            joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
        )


def _resolve_document_content_ids(
    block_ids: DataFrame, stage_temp: Stager
) -> DataFrame:
    """Return each document's final content id (``name``) and its ``level``.

    ``width`` is the number of ids a document has at a given level.
    """
    max_width = block_ids.agg(F.max("width")).first()[0] or 1
    levels = [block_ids]
    for _ in range((max_width - 1).bit_length()):
        child_ids = [
            F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
            for parity in (0, 1)
        ]
        pair_keys = [
            "doc_id",
            "position div 2 AS position",
            "(width + 1) div 2 AS width",
        ]
        pair_groups = levels[-1].filter("width > 1").groupBy(*map(F.expr, pair_keys))
        pairs = pair_groups.agg(
            F.concat_ws(" ", *child_ids).cast("binary").alias("content")
        )
        levels.append(_assign_content_ids(pairs, stage_temp))
    return union_all(
        level_df.filter("width = 1").select(
            "doc_id", F.lit(level).alias("level"), "name"
        )
        for level, level_df in enumerate(levels)
    )


def _assign_content_ids(df: DataFrame, stage_temp: Stager) -> DataFrame:
    """Replace ``content`` with an id (``name``) that is unique to each distinct value.

    Rows are range-partitioned by hash and then by row key, spreading skewed values across tasks.
    Each task emits the values at its partition boundaries, and values that span partitions are
    remapped to their lowest id. There are about two boundary rows per task, so they are broadcast.
    """
    sorted_df = (
        df.withColumn("order", _sort_prefix())
        .repartitionByRange("order", "doc_id", "position")
        .sortWithinPartitions("order", "content")
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*df.dtypes, ("name", "long")]
    )
    ranked = stage_temp(sorted_df.mapInArrow(_rank_runs, schema))
    canonical_id = F.min("name").over(Window.partitionBy("content")).alias("first_name")
    id_mapping = ranked.filter("doc_id IS NULL").select("name", canonical_id)
    joined = ranked.filter("doc_id IS NOT NULL").join(
        F.broadcast(id_mapping), "name", "left"
    )
    return joined.withColumn("name", F.coalesce("first_name", "name")).drop(
        "first_name", "content"
    )


def _sort_prefix() -> Column:
    """Return a hash to sort by first, keeping comparisons fast and partitioning samples small."""
    return F.xxhash64("content")


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal content in a sorted partition.

    Also emits a row with a null ``doc_id`` for each run at the partition boundaries.
    """
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    last_content = None
    boundary_runs, schema = [], None
    for batch in batches:
        contents, hashes = batch["content"], batch["order"].to_numpy()
        content_changed = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(contents[0].as_py() != last_content, content_changed)
        content_ids = last_id + np.cumsum(is_run_start)
        last_id = content_ids[-1]
        last_content = contents[-1].as_py()

        boundary_hashes = (
            boundary_runs[0]["order"] if boundary_runs else hashes[0],
            hashes[-1],
        )
        boundary_runs = [
            run for run in boundary_runs if run["order"] in boundary_hashes
        ] + [
            {"order": hashes[i], "name": content_ids[i], "content": contents[i].as_py()}
            for i in np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes))
        ]
        output_batch = batch.drop_columns(["content", "order"])
        output_batch = output_batch.append_column(
            "content", pa.nulls(len(batch), pa.binary())
        )
        output_batch = output_batch.append_column("name", pa.array(content_ids))
        schema = pa.schema([field.with_nullable(True) for field in output_batch.schema])
        yield output_batch.cast(schema)
    if boundary_runs:
        yield pa.RecordBatch.from_pylist(boundary_runs, schema)


def _split_into_blocks(
    ignored: bytes, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, storing document metadata on each text's first block.

    An empty text produces one empty block.
    """
    for rows, texts in iter_text_chunks(batches):
        normalized = [text.translate(None, ignored) for text in texts]
        offsets = sizes_to_offsets(list(map(len, normalized)))
        n_blocks = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
        doc_indices = np.repeat(np.arange(len(texts)), n_blocks)
        positions = concat_ranges(0, n_blocks)
        block_offsets = np.append(
            offsets[doc_indices] + positions * block_bytes, offsets[-1]
        )
        metadata_indices = pa.array(doc_indices, mask=positions > 0)
        n_chars = pa.array([len(text.decode(errors="replace")) for text in texts])
        digests = pa.array([hashlib.sha256(text).hexdigest() for text in normalized])
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "position": positions,
                "width": n_blocks[doc_indices],
                "n_chars": n_chars.take(metadata_indices),
                "text_sha256": digests.take(metadata_indices),
                "content": binary_array(
                    np.frombuffer(b"".join(normalized), np.uint8), block_offsets
                ),
            }
        )

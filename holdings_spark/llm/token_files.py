"""Read and write a tokenized corpus as Huffman-coded files, sorted by ascending ``doc_id``.

An output directory contains three Parquet tables, so Spark can write it to any storage backend:

``codebook``
    The code length in ``bits`` of each token ``id`` that occurs, which defines the canonical code.
``frames``
    One file per ``shard`` and one row per run of complete documents: their ``doc_ids`` and
    ``lengths``, the encoded ``payload`` and its ``payload_crc32``, and ``checkpoints``, the bit
    offset of each block of ``block_ids`` tokens. Each block can be decoded independently.
``shards``
    The starting token offset of each shard. It is written last and acts as the commit marker.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.llm.batches import (
    binary_array,
    unpack_binary_array,
    chunk_slices,
    sizes_to_offsets,
)
from holdings_spark.llm.huffman import HuffmanCode, compute_code_lengths
from holdings_spark.llm.ordering import compute_partition_offsets
from holdings_spark.llm.tokens import Encoder, stage_tokens
from holdings_spark.sources.scratch import staging

_FRAME_SCHEMA = (
    "shard long, start_in_shard long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, lengths array<long>, block_ids long, checkpoints array<long>, "
    "payload binary, payload_crc32 long"
)
# Keep row groups small: frames are large rows, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    max_bits: int = 20,
    block_ids: int = 256,
    frame_ids: int = 1 << 18,
) -> None:
    """Tokenize documents and write them to a new directory, using one corpus-wide Huffman code.

    Null text is treated as empty and written as just the end token. Texts are never truncated, so a
    long text produces a large frame. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by ``doc_id``. Identical texts with different ids are all written. Other columns
    are ignored. When token counts tie, the smaller token id never gets the shorter code. Empty
    input produces a directory with no frames.

    Args:
        max_bits: the maximum code length. The decoding table has ``2 ** max_bits`` entries.
        block_ids: the number of tokens between checkpoints.
        frame_ids: the target number of tokens per frame.
    """
    spark, dtype = docs.sparkSession, encoder.dtype
    with staging(spark) as stage:
        tokens = stage_tokens(docs, encoder, stage)
        ids, counts = _count_token_ids(tokens, dtype, encoder.n_ids)
        code_lengths = compute_code_lengths(counts, max_bits)
        codebook = spark.createDataFrame(pa.table({"id": ids, "bits": code_lengths}))
        codebook.coalesce(1).write.parquet(f"{path}/codebook")

        def encode_frames(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(ids, code_lengths)
            start_in_shard = 0
            for batch in batches:
                for rows in chunk_slices(batch["ids"], frame_ids * dtype.itemsize):
                    token_ids, offsets = unpack_binary_array(batch["ids"][rows], dtype)
                    payload, checkpoints = code.encode(token_ids, block_ids)
                    doc_ids = batch["doc_id"][rows].to_numpy()
                    frame = {
                        "shard": TaskContext.get().partitionId(),
                        "start_in_shard": start_in_shard,
                        "n_tokens": len(token_ids),
                        "first_doc_id": doc_ids[0],
                        "last_doc_id": doc_ids[-1],
                        "doc_ids": doc_ids,
                        "lengths": np.diff(offsets),
                        "block_ids": block_ids,
                        "checkpoints": checkpoints,
                        "payload": payload,
                        "payload_crc32": zlib.crc32(payload),
                    }
                    yield pa.RecordBatch.from_pylist([frame])
                    start_in_shard += len(token_ids)

        sorted_tokens = tokens.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        frames = sorted_tokens.mapInArrow(encode_frames, _FRAME_SCHEMA)
        frames.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/frames")
    shards = compute_partition_offsets(
        _read_frames(spark, path), "shard", {"shard_start": "n_tokens"}
    )
    shards.write.parquet(f"{path}/shards")


def read_tokens(
    spark: SparkSession, path: str, first: int = -(2**63), last: int = 2**63 - 1
) -> DataFrame:
    """Read documents with ids from ``first`` to ``last`` inclusive, decoding only their blocks.

    Returns ``doc_id``, ``start`` (the document's token offset in the whole corpus), ``n_tokens``
    and ``ids`` (packed little-endian unsigned 32-bit integers). A corrupt frame raises an error.
    """
    codebook = spark.read.parquet(f"{path}/codebook").toArrow()
    ids = codebook["id"].to_numpy()
    code_lengths = codebook["bits"].to_numpy()

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(ids, code_lengths)
        for batch in batches:
            for frame in batch.to_struct_array():
                yield _decode_frame(code, frame.as_py(), first, last)

    overlaps_range = (F.col("last_doc_id") >= first) & (F.col("first_doc_id") <= last)
    shards = F.broadcast(
        spark.read.parquet(f"{path}/shards")
    )  # Small table: one row per file.
    frames = (
        _read_frames(spark, path)
        .filter(overlaps_range & F.lit(first <= last))
        .join(shards, "shard")
    )
    return frames.mapInArrow(
        decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _count_token_ids(
    tokens: DataFrame, dtype: np.dtype, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted distinct token ids and their counts, at most ``vocab_size`` of each."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in chunk_slices(batch["ids"]):
                counts += np.bincount(
                    unpack_binary_array(batch["ids"][rows], dtype)[0],
                    minlength=vocab_size,
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    return totals["id"].to_numpy(), totals["n"].to_numpy()


def _decode_frame(
    code: HuffmanCode, frame: dict, first: int, last: int
) -> pa.RecordBatch:
    if zlib.crc32(frame["payload"]) != frame["payload_crc32"]:
        raise ValueError(
            f"the frame that starts at document {frame['first_doc_id']} is damaged"
        )
    doc_ids = np.array(frame["doc_ids"])
    block_ids = frame["block_ids"]
    low = np.searchsorted(doc_ids, first)
    high = np.searchsorted(doc_ids, last, side="right")
    offsets = sizes_to_offsets(frame["lengths"])[low : high + 1]
    blocks = slice(offsets[0] // block_ids, -(-offsets[-1] // block_ids))
    token_ids = code.decode(
        frame["payload"], np.array(frame["checkpoints"][blocks]), block_ids
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[low:high],
            "start": frame["shard_start"] + frame["start_in_shard"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": binary_array(token_ids, offsets - blocks.start * block_ids),
        }
    )

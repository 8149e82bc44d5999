"""Word shingle sets and prefix filtering for Jaccard similarity joins.

With shingles ordered by ascending frequency, two sets with Jaccard similarity t must share a
shingle within the first 1 - t of each set, its prefix (Chaudhuri, Ganti and Kaushik, 2006). A
document whose prefix shingles occur in no other document therefore has no near duplicates.
"""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdings_spark.llm.batches import (
    binary_array,
    unpack_binary_array,
    distinct,
    sizes_to_offsets,
    run_start_mask,
    iter_text_chunks,
)
from holdings_spark.llm.corpus import prepare_texts
from holdings_spark.llm.words import LOWER_CASE, mix64, split_words, window_hashes

# Target text size per shard. Documents are sharded by id, and a task holds a whole shard in memory.
SHARD_BYTES = 4 << 20
# Shingles are counted by the high bits of their hash: a bucket id plus 32 bits within the bucket.
# Key collisions only overestimate frequency. A rank packs a frequency class above the key bits.
_KEY_BITS = 57

_PROFILE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("n_shared", pa.int64()),
        ("rarity", pa.float64()),
        ("digest", pa.binary()),
        ("shingles", pa.binary()),
        ("rare", pa.list_(pa.int64())),
    ]
)


def build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts, LOWER_CASE)
    hashes = mix64(window_hashes(words.hashes(), words.bounds, "1" * width))
    spans = pairwise(words.bounds.tolist())
    return [
        distinct(hashes[start : max(end - width + 1, min(start + 1, end))])
        for start, end in spans
    ]


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Build a shingle profile for each document, including its ``doc_id`` and ``n_shingles``.

    The remaining columns are populated only for near-duplicate candidates:
        shingles, digest: the shingle hashes as bytes, and their digest.
        n_shared: the number of shingles that also occur in another document.
        rare: the sorted ranks of the shared shingles in the document's prefix.
        rarity: the approximate mean inverse frequency of the document's shingles.

    Frequencies cover every shingle in the corpus. Each shard pre-aggregates its counts, so it
    shuffles each distinct shingle once, and receives ranks only for those that occur more than once.
    """
    texts = prepare_texts(docs)
    n_bytes = texts.agg(F.sum(F.length("text") + 100)).first()[0] or 1
    n_shards = max(
        -(-n_bytes // SHARD_BYTES), docs.sparkSession.sparkContext.defaultParallelism
    )
    shift = 64 - min(32 + n_shards.bit_length(), _KEY_BITS)

    def count_keys(shard: pa.Table) -> pa.Table:
        return _count_keys(width, shift, shard)

    def profile_shard(shard: pa.Table, shard_ranks: pa.Table) -> pa.Table:
        return _profile_shard(width, shift, threshold, shard, shard_ranks)

    # Both passes over the shards reuse the same shuffle of the texts.
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
    shards = _group_round_robin(texts.withColumn("shard", shard_id), "shard")
    key_counts = shards.applyInArrow(
        count_keys, "bucket int, sender int, keys binary, counts binary"
    )
    ranks = _group_round_robin(key_counts, "bucket").applyInArrow(
        _rank_shared_keys, "sender int, ranks binary"
    )
    cogrouped = shards.cogroup(_group_round_robin(ranks, "sender"))
    return cogrouped.applyInArrow(profile_shard, from_arrow_schema(_PROFILE_SCHEMA))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Partition equal-sized groups round-robin by integer id to avoid hash partitioning skew."""
    return df.repartitionById(get_shuffle_partitions(df), group_col).groupBy(group_col)


def _shingle_shard(shard: pa.Table, width: int) -> list[np.ndarray]:
    chunks = iter_text_chunks(shard.to_batches())
    return [
        shingles for _, texts in chunks for shingles in build_shingle_sets(texts, width)
    ]


def _count_keys(width: int, shift: int, shard: pa.Table) -> pa.Table:
    """Return one row per bucket with the shard's distinct keys and their counts, capped at 255."""
    keys, counts = np.unique(
        np.concatenate(_shingle_shard(shard, width)) >> shift, return_counts=True
    )
    buckets = (keys >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(keys))
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "sender": pa.repeat(shard["shard"][0], len(offsets) - 1),
            "keys": binary_array(keys.astype(np.uint32), offsets),
            "counts": binary_array(np.minimum(counts, 255).astype(np.uint8), offsets),
        }
    )


def _rank_shared_keys(bucket: pa.Table) -> pa.Table:
    """Return, for each shard, the ranks of its keys that occur more than once in the corpus."""
    keys, offsets = unpack_binary_array(bucket["keys"], np.uint32)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, unpack_binary_array(bucket["counts"], np.uint8)[0])[
        inverse
    ]
    is_shared = totals > 1
    frequency_class = np.frexp(totals[is_shared])[1].astype(np.int64)
    ranks = (
        frequency_class << _KEY_BITS
        | bucket["bucket"][0].as_py() << 32
        | keys[is_shared]
    )
    rank_offsets = sizes_to_offsets(is_shared)[offsets]
    shard_ranks = pa.table(
        {"sender": bucket["sender"], "ranks": binary_array(ranks, rank_offsets)}
    )
    return shard_ranks.filter(np.diff(rank_offsets) > 0)


def _profile_shard(
    width: int, shift: int, threshold: Fraction, shard: pa.Table, shard_ranks: pa.Table
) -> pa.Table:
    ranks = np.frombuffer(b"".join(shard_ranks["ranks"].to_pylist()), np.int64)
    keys = ranks & (1 << _KEY_BITS) - 1
    order = np.argsort(keys)
    ranks = ranks[order]
    keys = np.append(keys[order], 1 << _KEY_BITS)
    rows = []
    for doc_id, shingles in zip(
        shard["doc_id"].to_pylist(), _shingle_shard(shard, width)
    ):
        doc_keys = (shingles >> shift).view(np.int64)
        n = len(shingles)
        positions = np.searchsorted(keys, doc_keys)
        shared_ranks = ranks[positions[keys[positions] == doc_keys]]
        n_rare = len(shared_ranks) - math.ceil(threshold * n) + 1
        rows.append({"doc_id": doc_id, "n_shingles": n})
        if n and n_rare > 0:
            rows[-1] |= {
                "n_shared": len(shared_ranks),
                "rarity": (
                    n - len(shared_ranks) + (0.5 ** (shared_ranks >> _KEY_BITS)).sum()
                )
                / n,
                "digest": hashlib.sha256(shingles).digest(),
                "shingles": shingles.tobytes(),
                "rare": distinct(np.sort(shared_ranks)[:n_rare]),
            }
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

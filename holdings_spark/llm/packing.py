"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed bag of tokens is projected to a low-dimensional space. The documents are
sorted along a Hilbert curve through that space and concatenated, and the resulting token stream is
split into sequences.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm.batches import (
    binary_array,
    unpack_binary_array,
    chunk_slices,
    sizes_to_offsets,
    concat_ranges,
)
from holdings_spark.llm.ordering import add_running_totals
from holdings_spark.llm.tokens import Encoder, stage_tokens
from holdings_spark.llm.words import mix64
from holdings_spark.sources.scratch import stage

_NUM_BUCKETS = 1024
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    context: int = 2048,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``context`` tokens.

    Only the last sequence may be incomplete. Null text is treated as empty and packed as just the
    end token. Long texts continue into the following sequences, so every token is in exactly one
    piece. Documents with the same Hilbert index, such as identical texts, are ordered by
    ``doc_id``. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` count as
    one document. Other columns are ignored. Empty input returns no rows.

    Returns one row per piece:
        doc_id, doc_tokens, curve_key: the document's id, token count and Hilbert index.
        start, length: the piece's token offset within the document, and its token count.
        sequence_id, offset: the sequence, numbered from 0 along the curve, and the offset in it.
        ids: the token ids, as little-endian unsigned 32-bit integers.
    """
    if context < 1 or not 2 <= dimensions <= 16:
        raise ValueError("context must be positive, and dimensions between 2 and 16")
    directions = (
        np.random.default_rng(seed).integers(0, 2, (_NUM_BUCKETS, dimensions)) * 2 - 1
    )
    curve_key = {"curve_key long": partial(_compute_curve_keys, directions)}
    tokens = stage_tokens(docs, encoder, stage, curve_key)
    # Sort only the lengths, so the token ids are shuffled just once, in the join with positions.
    layout = add_running_totals(
        tokens.drop("ids"), ["curve_key", "doc_id"], {"position": "n_tokens"}
    )
    positioned = tokens.join(layout.select("doc_id", "position"), "doc_id")
    return positioned.mapInArrow(
        partial(_split_into_pieces, context, encoder.dtype), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, context: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``. ``ids`` is padded
    to ``context`` tokens, unless ``n_tokens`` is a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {context})"
    concatenated_ids = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            f"rpad({concatenated_ids}, 4 * int({padded_length}), X'{pad_hex}') AS ids",
        )
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - reflect)
            axes[0] ^= low_mask * reflect | swap_mask
            axis ^= swap_mask
    digits = axes.T[:, None, :] >> np.arange(bits)[::-1, None] & 1
    gray = digits.reshape(len(coords), bits * len(axes))
    return np.bitwise_xor.accumulate(gray, axis=1) @ (
        1 << np.arange(gray.shape[1])[::-1]
    )


def _compute_curve_keys(
    directions: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    id_to_bucket = (
        mix64(np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64)) % _NUM_BUCKETS
    ).view(int)
    buckets = id_to_bucket.take(ids)
    counts = np.array(
        [
            np.bincount(buckets[a:b], minlength=_NUM_BUCKETS)
            for a, b in pairwise(offsets)
        ]
    )
    # Square roots downweight frequent tokens. Integer sums are deterministic across executors.
    vectors = (16 * np.sqrt(counts)).astype(np.int64)
    points = (
        vectors @ directions / np.sqrt(np.maximum((vectors**2).sum(axis=1), 1))[:, None]
    )
    # Coordinates are approximately standard normal; map them to the interval (0, 1).
    scaled = 0.5 + 0.5 * points / np.sqrt(1 + points**2)
    bits = min(16, 62 // directions.shape[1])
    return hilbert_keys((scaled * 2**bits).astype(np.int64), bits)


def _split_into_pieces(
    context: int, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["ids"]):
            ids, offsets = unpack_binary_array(batch["ids"][row_slice], dtype)
            doc_starts = batch["position"][row_slice].to_numpy()
            sizes = np.diff(offsets)
            doc_ends = doc_starts + sizes
            n_pieces = np.where(
                sizes > 0, (doc_ends - 1) // context - doc_starts // context + 1, 0
            )
            doc_indices = np.repeat(np.arange(len(sizes)), n_pieces)
            sequence_ids = concat_ranges(doc_starts // context, n_pieces)
            piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * context)
            lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * context)
                - piece_starts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": lengths,
                    "ids": binary_array(ids.astype("<u4"), sizes_to_offsets(lengths)),
                    "doc_tokens": sizes[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % context,
                    "curve_key": batch["curve_key"][row_slice].take(doc_indices),
                }
            )

"""Tests for token counts, token files and sequence packing."""

import heapq
import itertools
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdings_spark.llm import queries
from holdings_spark.llm.huffman import HuffmanCode, compute_code_lengths
from holdings_spark.llm.packing import hilbert_keys, pack_documents, assemble_sequences
from holdings_spark.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncation_losses,
)
from holdings_spark.llm.token_files import read_tokens, write_tokens
from holdings_spark.llm.tokens import Encoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    checksum,
    make_documents_df,
    generate_text,
    read_texts,
    encode_texts,
)
from tests.support import assert_same_rows

TEXTS = {100 + n: generate_text(7 * (n % 20), n % 30) for n in range(40)}


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@pytest.fixture(scope="module")
def ids():
    return encode_texts(TEXTS | EDGE_CASE_TEXTS)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, TEXTS, with_odd=True)


def expected_token_layout(ids: dict[int, list[int]]) -> list[tuple]:
    offsets = itertools.accumulate(
        (len(ids[doc_id]) for doc_id in sorted(ids)), initial=0
    )
    return [
        (doc_id, offset, len(ids[doc_id]), ids[doc_id])
        for doc_id, offset in zip(sorted(ids), offsets)
    ]


def test_length_profile_quantiles_and_truncation_losses_match_brute_force(
    docs, encoder, ids, at_scale
):
    lengths = sorted(map(len, ids.values()))
    n_docs, total_tokens = len(lengths), sum(lengths)
    profile = length_profile(length_histogram(docs, encoder))

    def get_lengths_above(limit: int) -> list[int]:
        return [length for length in lengths if length > limit]

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert_same_rows(
        profile,
        [
            (
                k,
                lengths.count(k),
                len(get_lengths_above(k)),
                sum(get_lengths_above(k)),
                n_docs,
                total_tokens,
                count_retained_tokens(k),
                cdf,
            )
            for k in set(lengths)
            for cdf in [1 - len(get_lengths_above(k)) / n_docs]
        ],
    )
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    expected = [(p, lengths[max(math.ceil(p * n_docs), 1) - 1]) for p in probabilities]
    assert_same_rows(length_quantiles(profile, probabilities), expected)
    limits = [0, 1, lengths[20], 2048, 10**9]
    expected = [
        (
            k,
            len(get_lengths_above(k)),
            count_retained_tokens(k),
            total_tokens - count_retained_tokens(k),
        )
        for k in limits
    ]
    assert_same_rows(truncation_losses(profile, limits), expected)


def test_unconstrained_code_matches_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 1000, 300)
    heap, optimal_cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        optimal_cost += merged
    assert compute_code_lengths(counts, 25) @ counts == optimal_cost


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([34, 21, 13, 5, 3, 2, 1, 1])
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    optimal_cost = min(
        counts @ candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, max_bits)
    assert (
        lengths.max() <= max_bits
        and (2.0**-lengths).sum() == 1
        and lengths @ counts == optimal_cost
    )
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 2)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([7, 3, 9, 5]), np.array([3, 2, 1, 3]))
    payload, checkpoints = code.encode(np.array([9, 3, 5, 7, 9]), block_ids=2)
    assert payload == bytes([0b0_10_110_11, 0b1_0_000000]) and checkpoints.tolist() == [
        0,
        3,
        9,
    ]


@pytest.mark.parametrize("n_ids", [1, 2, 40])
def test_blocks_decode_independently(n_ids):
    code = HuffmanCode(
        np.arange(n_ids), compute_code_lengths(2 ** np.arange(n_ids), max_bits=25)
    )
    token_ids = np.random.default_rng(2).integers(0, n_ids, 1003)
    payload, checkpoints = code.encode(token_ids, block_ids=10)
    assert code.decode(payload, checkpoints, 10)[:1003].tolist() == token_ids.tolist()
    assert (
        code.decode(payload, checkpoints[57:58], 10).tolist()
        == token_ids[570:580].tolist()
    )


def test_token_files_round_trip(spark, docs, encoder, ids, tmp_path, at_scale):
    path = str(tmp_path / "tokens")
    write_tokens(docs, encoder, path, max_bits=11, block_ids=16, frame_ids=500)
    expected = [
        (*row, pack_token_ids(token_ids))
        for *row, token_ids in expected_token_layout(ids)
    ]
    assert_same_rows(read_tokens(spark, path), expected)
    expected_in_range = [row for row in expected if 6 <= row[0] <= 117]
    assert_same_rows(read_tokens(spark, path, first=6, last=117), expected_in_range)
    assert read_tokens(spark, path, first=50, last=60).isEmpty()

    files = sorted(Path(path).glob("frames/*.parquet"))
    frame_doc_ids = [
        row for file in files for row in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 1 and sum(frame_doc_ids, []) == sorted(ids)
    assert max(pq.read_table(f"{path}/codebook")["bits"].to_pylist()) == 11


def test_reading_corrupt_frame_raises(spark, encoder, tmp_path):
    write_tokens(make_documents_df(spark, TEXTS), encoder, f"{tmp_path}/sound")
    for table in ("codebook", "frames", "shards"):
        df = spark.read.parquet(f"{tmp_path}/sound/{table}")
        if table == "frames":  # Simulate corruption by dropping the first payload byte.
            df = df.withColumn("payload", F.substr("payload", F.lit(2)))
        df.write.parquet(f"{tmp_path}/damaged/{table}")
    with pytest.raises(Exception, match="is damaged"):
        read_tokens(spark, f"{tmp_path}/damaged").collect()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_sequences_contiguously_in_hilbert_order(docs, encoder, ids, at_scale):
    packed_df = pack_documents(docs, encoder, context=100)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in pieces:
        token_ids = ids[piece.doc_id]
        assert divmod(position, 100) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= 100 - piece.offset and piece.doc_tokens == len(
            token_ids
        )
        assert piece.ids == pack_token_ids(
            token_ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
    doc_order = sorted({(piece.curve_key, piece.doc_id) for piece in pieces})
    token_stream = [token for _, doc_id in doc_order for token in ids[doc_id]]
    assert len(doc_order) == len(ids) and position == len(token_stream)

    sequences = sorted(assemble_sequences(packed_df, context=100).collect())
    padding = (
        0 if (len(token_stream) % 100).bit_count() == 1 else -len(token_stream) % 100
    )
    assert b"".join(row.ids for row in sequences) == pack_token_ids(
        token_stream + [0] * padding
    )


@pytest.mark.parametrize(("text", "size"), [("a b c", 4), ("a b c d", 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, text, size
):
    [row] = assemble_sequences(
        pack_documents(make_documents_df(spark, {1: text}), encoder, 16), 16, pad_id=7
    ).collect()
    assert row.ids == pack_token_ids((encode_texts({1: text})[1] + [7] * 16)[:size])


def test_packing_groups_documents_by_topic(spark, encoder):
    rng = np.random.default_rng(3)
    topics = [
        "red green blue",
        "cat dog horse",
        "one two three",
        "sun moon star",
        "oak elm ash",
    ]
    texts = {n: " ".join(rng.choice(topics[n % 5].split(), 300)) for n in range(100)}
    pieces = (
        pack_documents(make_documents_df(spark, texts), encoder)
        .filter("start = 0")
        .sort("sequence_id", "offset")
    )
    topic_order = [piece.doc_id % 5 for piece in pieces.collect()]
    assert sum(a != b for a, b in itertools.pairwise(topic_order)) <= 12


def test_empty_input_returns_no_tokens(spark, encoder, tmp_path):
    empty_df = make_documents_df(spark, [])
    profile = length_profile(length_histogram(empty_df, encoder))
    assert profile.isEmpty() and length_quantiles(profile, [0.5]).isEmpty()
    assert assemble_sequences(pack_documents(empty_df, encoder)).isEmpty()
    write_tokens(empty_df, encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_queries_account_for_all_corpus_tokens(spark, small_dir):
    ids = encode_texts(read_texts(small_dir))
    total_tokens = sum(map(len, ids.values()))
    expected = [
        (*row, checksum(token_ids)) for *row, token_ids in expected_token_layout(ids)
    ]
    assert_same_rows(queries.written_tokens(spark, small_dir), expected)
    assert (
        queries.token_length_profile(spark, small_dir).first().total_tokens
        == total_tokens
    )
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == total_tokens
    assert max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 2048
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids[piece.doc_id][piece.start :][: piece.length]
        )

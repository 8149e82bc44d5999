import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdings_spark.llm.corpus import deduplicate_by_doc_id
from holdings_spark.llm.shingles import build_shingle_sets
from holdings_spark.llm.tokens import Encoder
from holdings_spark.llm.word_cache import WordCache, supports_word_cache
from holdings_spark.llm.words import PRESERVE_CASE, split_lines, split_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    shingle_set,
    tokenizer_path,
)

WORDWISE = tokenizer_path()
BYTEWISE = tokenizer_path("byte_bpe_50k.json")

fragment_strategy = st.sampled_from(
    [*" \n\t\x0b\xa0\x85.,'!asBÉİß7́\x00", "<|endoftext|>", "long" * 6]
)
text_batch_strategy = st.lists(
    st.text() | st.lists(fragment_strategy).map("".join), min_size=1, max_size=5
)
hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(WORDWISE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORDWISE)


def assert_encoder_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, batch: list[str]
) -> None:
    ids, offsets = encoder.encode([text.encode() for text in batch])
    for text, token_ids in zip(batch, np.split(ids, offsets[1:-1]), strict=True):
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@hypothesis_settings
@given(text_batch_strategy)
def test_word_and_line_spans_match_split_and_hash_without_collisions(batch):
    batch = [text.encode() for text in batch]
    for spans, separator in [
        (split_words(batch, PRESERVE_CASE), None),
        (split_lines(batch), b"\n"),
    ]:
        actual = [
            spans.data[start : start + size]
            for start, size in zip(spans.starts, spans.sizes)
        ]
        expected = [
            (i, part) for i, text in enumerate(batch) for part in text.split(separator)
        ]
        assert list(zip(spans.owners(), actual)) == expected
        hashes = spans.hashes()
        assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@hypothesis_settings
@given(text_batch_strategy)
def test_shingle_hashing_preserves_intersection_sizes(batch):
    hashed_sets = [
        set(hashes)
        for hashes in build_shingle_sets([text.encode() for text in batch], 2)
    ]
    reference_sets = [shingle_set(text, 2) for text in batch]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


@hypothesis_settings
@given(batch=text_batch_strategy)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, batch):
    assert_encoder_matches_tokenizer(encoder, tokenizer, batch)


def test_encoder_matches_tokenizer_on_latin_characters_and_edge_cases(
    encoder, tokenizer
):
    character_texts = [
        f"{chr(codepoint)} a{chr(codepoint)}{chr(codepoint)}b."
        for codepoint in range(0x400)
    ]
    assert_encoder_matches_tokenizer(
        encoder, tokenizer, [*character_texts, *EDGE_CASE_TEXTS.values()]
    )


def test_undersized_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(WordCache, "SLOT_BITS", 3)
    monkeypatch.setattr(WordCache, "MAX_ENTRIES", 300)
    small_cache_encoder = Encoder(WORDWISE)
    for seed in range(6):
        assert_encoder_matches_tokenizer(
            small_cache_encoder,
            tokenizer,
            [generate_text(200, seed), "a" * 23 + "bcdefg"[seed]],
        )


def test_whitespace_preserving_tokenizer_bypasses_word_cache(tokenizer):
    byte_level_tokenizer = Tokenizer.from_file(BYTEWISE)
    assert supports_word_cache(tokenizer) and not supports_word_cache(
        byte_level_tokenizer
    )
    assert_encoder_matches_tokenizer(
        Encoder(BYTEWISE), byte_level_tokenizer, ["two  spaces,\n\nand lines. ", ""]
    )


def test_deduplicates_documents_by_id(spark):
    docs = make_documents_df(spark, [], with_odd=True)
    deduplicated_df = deduplicate_by_doc_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == sorted(EDGE_CASE_TEXTS.items())

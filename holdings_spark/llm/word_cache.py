"""Word-level tokenization cache for tokenizers whose tokens never span whitespace."""

import string
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from holdings_spark.llm.batches import sizes_to_offsets, concat_ranges
from holdings_spark.llm.words import PRESERVE_CASE, Spans, mix64, split_words

_PROBE_TEXT = " It's  a test,\tof 12 WORDS.\n\nNo.1 Café, (e.g. camelCase) \u0301a...\r\n\v\fend. "
_PROBE_TEXT += " ".join(f"word{mark}" for mark in string.punctuation)
# End of the Latin code point range. Unicode normalization never combines adjacent Latin letters.
_LATIN_END = 0x250


def supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Check that a tokenizer drops whitespace and splits off punctuation, as the cache requires."""
    texts = [_PROBE_TEXT.encode()]
    dtype = np.dtype(np.uint32)
    cached_ids, _ = WordCache(tokenizer, dtype).encode(texts)
    return np.array_equal(cached_ids, tokenize_uncached(tokenizer, texts, dtype)[0])


def tokenize_uncached(
    tokenizer: Tokenizer, texts: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of all texts and the start offset of each text."""
    decoded = (text.decode(errors="replace") for text in texts)
    return _flatten_with_offsets(
        [tokenizer.encode(t, add_special_tokens=False).ids for t in decoded], dtype
    )


class WordCache:
    """Caches token IDs by word, so each distinct word is tokenized roughly once.

    Each word hashes to a slot that points to the latest entry with that hash. A cache hit requires
    an exact byte match, so collisions affect performance but never correctness.
    """

    MAX_ENTRIES = 1 << 21
    MAX_IDS = 1 << 24
    SLOT_BITS = 23
    MAX_WORD_BYTES = (
        23  # A word and its length pack into three uint64s. Longer words always miss.
    )

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._model = tokenizer.model
        self._encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self._encode_marks = lru_cache(maxsize=1024)(self._encode)
        self._spelled = _build_latin_letter_map(tokenizer)
        self._is_plain = frozenset(map(chr, self._spelled)).issuperset
        self._slots = np.zeros(1 << self.SLOT_BITS, np.int32)
        self._keys = np.zeros(
            (1, 3), np.uint64
        )  # Entry 0 is a sentinel that matches no word.
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, dtype)
        self._n_entries = 1

    def is_full(self) -> bool:
        n_ids = self._offsets[self._n_entries]
        return self._n_entries >= self.MAX_ENTRIES or n_ids >= self.MAX_IDS

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = _split_trailing_punctuation(split_words(texts, PRESERVE_CASE))
        keys = self._keys_of(words)
        hashes = mix64(mix64(keys[:, 0] + keys[:, 2]) + keys[:, 1])
        slots = (hashes >> 64 - self.SLOT_BITS).view(np.int64)
        entries = self._slots[slots].astype(np.int64)
        key_diffs = self._keys.take(entries, axis=0) ^ keys
        is_mismatch = (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) != 0
        misses = np.flatnonzero(is_mismatch | (words.sizes > self.MAX_WORD_BYTES))

        entry_by_word: dict[bytes, int] = {}
        spans = zip(words.starts[misses].tolist(), words.sizes[misses].tolist())
        first_entry = self._n_entries
        entries[misses] = [
            entry_by_word.setdefault(
                words.data[start : start + size], first_entry + len(entry_by_word)
            )
            for start, size in spans
        ]
        self._add(list(entry_by_word))
        self._keys[entries[misses]] = keys[misses]
        self._slots[slots[misses]] = entries[misses]

        starts = self._offsets[entries]
        counts = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            sizes_to_offsets(counts)[words.bounds],
        )

    def _keys_of(self, words: Spans) -> np.ndarray:
        keys = np.zeros((len(words.starts), 3), np.uint64)
        keys[:, 0] = words.read(words.starts, words.sizes)
        for part, offset in [(1, 8), (2, 16)]:
            long_indices = np.flatnonzero(words.sizes > offset)
            keys[long_indices, part] = words.read(
                words.starts[long_indices] + offset, words.sizes[long_indices] - offset
            )
        lengths = np.minimum(words.sizes, self.MAX_WORD_BYTES + 1).view(np.uint64)
        keys[:, 2] = keys[:, 2] << 8 | lengths
        return keys

    def _tokenize(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        stripped = text.rstrip(string.punctuation)
        if not self._is_plain(stripped):
            return self._encode(text)
        # Calling the model directly is three times as fast as the full tokenizer pipeline.
        ids = [
            token.id
            for token in self._model.tokenize(stripped.translate(self._spelled))
        ]
        return (
            ids if stripped == text else ids + self._encode_marks(text[len(stripped) :])
        )

    def _add(self, words: list[bytes]) -> None:
        ids, offsets = _flatten_with_offsets(
            list(map(self._tokenize, words)), self._ids.dtype
        )
        first_entry = self._n_entries
        n_ids = self._offsets[self._n_entries]
        self._n_entries += len(words)
        self._keys = _ensure_capacity(self._keys, self._n_entries)
        self._offsets = _ensure_capacity(self._offsets, self._n_entries + 1)
        self._ids = _ensure_capacity(self._ids, n_ids + len(ids))
        self._offsets[first_entry : self._n_entries + 1] = n_ids + offsets
        self._ids[n_ids : n_ids + len(ids)] = ids


def _ensure_capacity(array: np.ndarray, n_rows: int) -> np.ndarray:
    if n_rows <= len(array):
        return array
    resized = np.zeros((n_rows * 3 // 2, *array.shape[1:]), array.dtype)
    resized[: len(array)] = array
    return resized


def _split_trailing_punctuation(words: Spans) -> Spans:
    """Split a trailing comma or period into its own span when it follows a letter in a-z."""
    data = np.frombuffer(words.data, np.uint8)
    last_indices = words.starts + words.sizes - 1
    last_byte = data[last_indices]
    prev_byte = data[last_indices - 1]
    should_split = (
        ((last_byte == ord(",")) | (last_byte == ord(".")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    offsets = sizes_to_offsets(should_split + 1)
    starts = np.repeat(last_indices, should_split + 1)
    sizes = np.ones(offsets[-1], np.int64)
    starts[offsets[:-1]], sizes[offsets[:-1]] = words.starts, words.sizes - should_split
    return Spans(words.data, starts, sizes, offsets[words.bounds])


def _build_latin_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that the tokenizer keeps within a word to its normalized form."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content[0].isalpha() for token in added_tokens
    ):
        return {}
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
        match tokenizer.pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a")):
            case [(piece, _)] if len(piece) > 2 and piece[0] == piece[-1] == "a":
                letter_map[ord(letter)] = piece[1:-1]
    return letter_map


def _flatten_with_offsets(
    id_lists: list[list[int]], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), dtype), sizes_to_offsets(
        list(map(len, id_lists))
    )

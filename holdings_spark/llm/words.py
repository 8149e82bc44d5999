"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np

from holdings_spark.llm.batches import sizes_to_offsets, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(WHITESPACE, lower=False)
LOWER_CASE = _build_translation_table(WHITESPACE, lower=True)
STRIP_PUNCTUATION = _build_translation_table(
    WHITESPACE + string.punctuation.encode(), lower=True
)


class Spans(NamedTuple):
    """Byte spans (e.g. words) in a batch of texts. Text i has spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to 8 bytes at each start as a uint64. ``data`` must end in 8 padding bytes."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        hashes = mix64(
            self.read(self.starts, self.sizes)
            + self.sizes.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_indices = np.flatnonzero(self.sizes > 8)
        n_extra_blocks = (self.sizes[long_indices] - 1) // 8
        span_indices = np.repeat(long_indices, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self.read(
            self.starts[span_indices] + offsets, self.sizes[span_indices] - offsets
        )
        blocks = mix64(blocks ^ mix64(offsets.view(np.uint64)))
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(blocks, sizes_to_offsets(n_extra_blocks)[:-1])
        )
        return hashes

    def owners(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: list[bytes], translation_table: bytes) -> Spans:
    """Split texts into word spans after applying one of the translation tables above."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    )
    return Spans(data, starts, transitions[1::2] - transitions[::2], bounds)


def split_lines(texts: list[bytes]) -> Spans:
    """Split texts into line spans, excluding line feeds. An empty text yields one empty line."""
    data = b"\n".join([*texts, b" " * 8])
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return Spans(data, starts, ends - starts, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, mask: str) -> np.ndarray:
    """Hash the sliding window starting at each span, using the positions where ``mask`` is ``1``.

    Windows never cross text boundaries: positions past the end of a text are zero-padded.
    """
    n_texts, padding = len(bounds) - 1, len(mask) - 1
    positions = concat_ranges(
        bounds[:-1] + padding * np.arange(n_texts), np.diff(bounds)
    )
    rolling_hashes = np.zeros(len(hashes) + padding * n_texts, np.uint64)
    padded_hashes = np.zeros(len(rolling_hashes) + padding, np.uint64)
    padded_hashes[positions] = hashes
    for offset, flag in enumerate(mask):
        if flag == "1":
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
            rolling_hashes *= _HASH_MULTIPLIER
    return rolling_hashes[positions]

"""Canonical, length-limited Huffman coding for token ids."""

import numpy as np

from holdings_spark.llm.batches import sizes_to_offsets, run_start_mask

# A code must fit in a byte-aligned 32-bit read, which may start up to seven bits before the code.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute code lengths of at most ``max_bits`` that minimize the encoded size for ``counts``.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    n = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or n > 1 << max_bits:
        raise ValueError(
            f"max_bits must suffice for {n} ids and be at most {MAX_CODE_BITS}"
        )
    if n < 2:
        return np.ones(n, np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[frequency_order], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < n)
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(n, np.int64)
    n_selected = 2 * n - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[frequency_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code, with codewords assigned in order of length, then token id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))
        n_patterns = 1 << self._width - lengths
        # The decoding tables have an entry for every pattern of ``_width`` bits.
        self._id_at = np.repeat(ids.astype("<u4"), n_patterns)
        self._length_at = np.repeat(lengths.astype(np.uint8), n_patterns)

        self._length_of = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._length_of[ids] = lengths
        self._code_of = np.zeros(
            len(self._length_of), np.uint64
        )  # Left-aligned in 64 bits.
        self._code_of[ids] = (
            sizes_to_offsets(n_patterns)[:-1].view(np.uint64) << 64 - self._width
        )

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode ids as an MSB-first bitstream and return it with each block's bit offset."""
        lengths = self._length_of.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = sizes_to_offsets(lengths)
        starts = offsets[:-1]
        # A code may span two consecutive 32-bit words.
        aligned_codes = self._code_of.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.add.reduceat(
            aligned_codes, np.flatnonzero(run_start_mask(starts >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_ids].copy(),
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode ``block_ids`` ids from each bit offset. Ids past the payload's end are undefined.

        Blocks are independent, so each step decodes one id per block in a vectorized lookup.
        """
        padded = payload + bytes(4)
        words = np.ndarray(len(payload) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        patterns = np.empty((block_ids, len(positions)), np.uint32)
        for step in range(block_ids):
            lookahead = words.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            patterns[step] = lookahead >> 32 - self._width
            positions += self._length_at.take(patterns[step])
        return self._id_at.take(patterns.T.ravel())

"""Language-independent, document-level text statistics for quality scoring."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdings_spark.llm.batches import chunk_slices, distinct, run_start_mask
from holdings_spark.llm.corpus import to_utf8_bytes
from holdings_spark.llm.words import STRIP_PUNCTUATION, split_words, window_hashes

STATISTICS = (
    # Fractions of non-whitespace characters, except capital_share, which is a fraction of letters.
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    # Word statistics, excluding ASCII punctuation. Short words are up to 3 bytes, long ones over 15.
    # Repeated words are counted per 100-word window so that long texts don't all look repetitive.
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    # Statistics of non-blank lines. A finished line ends in a full stop or a question mark.
    "mean_line_bytes",
    "repeated_line_share",
    "finished_line_share",
)

# Punctuation used in ordinary prose. All other punctuation is classified as a symbol.
_PUNCTUATION = ".,;:?'\"-()¿«»‘’“”–—、。，？"
_SPACE, _SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(6)


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct column of the ``STATISTICS``. All fields are 0 for null or empty text."""
    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
        np.uint8,
    )

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows].to_pylist() for rows in chunk_slices(texts))
        values = np.array(
            [
                row
                for chunk in chunks
                for row in _iter_text_statistics(chunk, char_classes)
            ],
            float,
        )
        return pa.StructArray.from_arrays(
            list(values.reshape(-1, len(STATISTICS)).T), STATISTICS
        )

    # Mark the UDF nondeterministic so the optimizer won't inline it into every expression using it.
    return statistics.asNondeterministic()(to_utf8_bytes(text))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PUNCTUATION:
        return _MARK
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    return _DIGIT if category[0] == "N" else _SYMBOL


def _iter_text_statistics(
    texts: list[bytes], char_classes: np.ndarray
) -> Iterator[tuple]:
    words = split_words(texts, STRIP_PUNCTUATION)
    hashes = words.hashes()
    trigrams = window_hashes(hashes, words.bounds, "111")
    for text, (start, end) in zip(texts, pairwise(words.bounds)):
        word_stats = _word_statistics(
            words.sizes[start:end], hashes[start:end], trigrams[start:end]
        )
        yield *_character_statistics(
            text, char_classes
        ), *word_stats, *_line_statistics(text)


def _character_statistics(text: bytes, char_classes: np.ndarray) -> tuple:
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=_SYMBOL + 1
    ).tolist()
    n_non_space = max(len(code_points) - counts[_SPACE], 1)
    n_letters = counts[_SMALL] + counts[_CAPITAL]
    other_shares = (
        counts[char_class] / n_non_space for char_class in (_DIGIT, _MARK, _SYMBOL)
    )
    return n_letters / n_non_space, counts[_CAPITAL] / max(n_letters, 1), *other_shares


def _word_statistics(
    sizes: np.ndarray, hashes: np.ndarray, trigrams: np.ndarray
) -> tuple:
    n = len(hashes)
    frequencies = np.diff(np.flatnonzero(run_start_mask(np.sort(hashes))), append=n)
    counts = (
        sizes.sum(),
        np.count_nonzero(sizes <= 3),
        np.count_nonzero(sizes > 15),
        n - len(distinct(hashes + np.arange(n, dtype=np.uint64) // 100)),
        frequencies.max(initial=0),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        n - len(distinct(trigrams)),
    )
    return n, *(count / max(n, 1) for count in counts)


def _line_statistics(text: bytes) -> tuple:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_finished = sum(line.endswith((b".", b"?")) for line in lines)
    counts = sum(map(len, lines)), len(lines) - len(set(lines)), n_finished
    return tuple(count / max(len(lines), 1) for count in counts)

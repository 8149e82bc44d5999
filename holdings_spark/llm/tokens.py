"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from holdings_spark.llm.batches import binary_array, iter_text_chunks
from holdings_spark.llm.corpus import prepare_texts
from holdings_spark.llm.word_cache import (
    WordCache,
    supports_word_cache,
    tokenize_uncached,
)
from holdings_spark.session import overriding
from holdings_spark.sources.scratch import Stager

DEFAULT_TOKENIZER = "word_bpe_49k.json"
DEFAULT_END_ID = 1

# Builds a column from the ``(ids, offsets)`` returned by ``Encoder.encode``.
TokenColumnFn = Callable[[np.ndarray, np.ndarray], np.ndarray | pa.Array]

# Keep Arrow batches small to leave worker memory for the word cache.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class Encoder:
    """A tokenizer wrapper that appends an optional end-of-document token.

    Args:
        path: the tokenizer file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
            It is loaded on the driver and sent to the executors.
        end_id: the token id appended to every document, or None to append nothing.
    """

    def __init__(self, path: str | None = None, end_id: int | None = DEFAULT_END_ID):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.n_ids = max(*self._tokenizer.get_vocab().values(), end_id or 0) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._is_wordwise = supports_word_cache(self._tokenizer)
        self._cache = None

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._is_wordwise:
            if self._cache is None or self._cache.is_full():
                self._cache = WordCache(self._tokenizer, self.dtype)
            ids, offsets = self._cache.encode(texts)
        else:
            ids, offsets = tokenize_uncached(self._tokenizer, texts, self.dtype)
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each document's ``doc_id`` and token count ``n_tokens``."""
    return _map_tokens(docs, encoder, {})


def stage_tokens(
    docs: DataFrame,
    encoder: Encoder,
    stager: Stager,
    extra_columns: Mapping[str, TokenColumnFn] | None = None,
) -> DataFrame:
    """Tokenize once and stage the token counts along with the ``ids``, packed as ``encoder.dtype``.

    Args:
        extra_columns: builders for additional columns, keyed by DDL field such as ``"key long"``.
    """
    tokens = _map_tokens(
        docs, encoder, {"ids binary": binary_array, **(extra_columns or {})}
    )
    with overriding(docs.sparkSession, _SMALL_BATCH_CONF):
        return stager(tokens, compression="zstd")


def _map_tokens(
    docs: DataFrame, encoder: Encoder, column_fns: Mapping[str, TokenColumnFn]
) -> DataFrame:
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache stays warm.
        if "encoder" not in encoder_bc.value:
            encoder_bc.value["encoder"] = cloudpickle.loads(encoder_bc.value["pickled"])
        for rows, texts in iter_text_chunks(batches):
            ids, offsets = encoder_bc.value["encoder"].encode(texts)
            columns = {
                field.split()[0]: fn(ids, offsets) for field, fn in column_fns.items()
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "n_tokens": np.diff(offsets), **columns}
            )

    schema = ", ".join(["doc_id long", "n_tokens long", *column_fns])
    return prepare_texts(docs).mapInArrow(tokenize, schema)

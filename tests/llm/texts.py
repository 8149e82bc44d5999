"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
import struct
import zlib
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdings_spark.equivalent_sql import load_sql
from holdings_spark.llm.tokens import DEFAULT_TOKENIZER
from tests.support import make_df, run_sql

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score count row name place position start length ids id kept keep_id shard region weight "
    "n_tokens component_id statistics positive label terms content digest"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, a few of which are very frequent."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo pi da gu fe".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in words)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "word"),
    (5, "WORD"),
    (6, generate_text(60, 1)),
    (6, generate_text(60, 1)),
    (7, generate_text(60, 1)),
    (8, "an earlier version"),
    (8, "the version that sorts last"),
    (None, generate_text(30, 2)),
    (-9, "Ünïcödé 漢字 and 🙂 İ ΣΑΣ é \x00 <|endoftext|> it's 42.\nEnd,"),
    (2**62, generate_text(120_000, 3)),
    (10, "x" * 9_000),
]
# The edge case rows after deduplication: one text per non-null ID.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_documents_df(
    spark: SparkSession, rows: Mapping | Iterable, with_odd: bool = False
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that operators must ignore."""
    rows = [
        *(rows.items() if isinstance(rows, Mapping) else rows),
        *(EDGE_CASE_ROWS * with_odd),
    ]
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: Mapping[int, str]) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(tokenizer_path()).encode
    return {
        doc_id: [*encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))


def shingle_set(text: str, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def read_texts(data_dir: str) -> dict[int, str]:
    query = f"SELECT doc_id, coalesce(text, '') FROM '{data_dir}/documents.parquet'"
    return dict(duckdb.sql(query).fetchall())


def run_corpus_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, load_sql(query_name))

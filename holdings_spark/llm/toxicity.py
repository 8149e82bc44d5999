"""A toxicity classifier trained only on confirmed toxic examples and unlabelled text.

Terms are hashed words and word prefixes, so inflections of the same stem are counted together.
Spark selects the terms that are overrepresented in toxic examples relative to the corpus, and a
linear model is fitted to their frequencies using the non-negative positive-unlabelled (nnPU) risk.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm.batches import distinct, iter_text_chunks
from holdings_spark.llm.corpus import sample_documents, prepare_texts, to_utf8_bytes
from holdings_spark.llm.positive_unlabelled import SparseMatrix, fit_linear
from holdings_spark.llm.rule_ensemble import sigmoid
from holdings_spark.llm.words import (
    STRIP_PUNCTUATION,
    Spans,
    mix64,
    split_words,
    window_hashes,
)
from holdings_spark.relational.joins import broadcast_if_small
from holdings_spark.sources.scratch import Stager, staging

_TERM_BITS = 23
_STEM_BYTES = (4, 5, 6, 7)
# Term rates are per 100 words. Smoothing keeps one occurrence in a short text from dominating.
_SMOOTHING_WORDS = 50
# Term selection thresholds: the number of toxic examples containing the term, and its G statistic.
_MIN_EXAMPLES = 3
_MIN_EVIDENCE = 8.0
# Regularization strength, relative to the sampling error of the positive-class risk.
_PENALTY = 0.04


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 15_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``toxic_ids`` as positive and all ``docs`` as unlabelled.

    Toxic ids that are null, duplicated or missing from ``docs`` are tolerated. Exact duplicates and
    most near duplicates of an example count once. With no positives, every score equals the prior.

    Terms are counted across all documents, and every term that meets the selection thresholds is
    included in the model.

    Args:
        prior: the fraction of all documents that are toxic.
        max_positives, max_unlabelled: the maximum sizes of the two random samples used to fit the
            term weights. Only these samples' rates for the selected terms are collected.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    texts = prepare_texts(docs)
    with staging(docs.sparkSession) as stage:
        corpus_minhashes = stage(
            texts.mapInArrow(_compute_minhashes, "doc_id long, likeness long")
        )
        toxic_minhashes = stage(corpus_minhashes.join(toxic_ids, "doc_id", "left_semi"))
        terms = _select_discriminative_terms(
            texts, toxic_minhashes, corpus_minhashes, stage
        )
        if 0 in (len(terms), max_positives, max_unlabelled):
            return ToxicityModel(
                terms, np.zeros(len(terms)), float(np.log(prior / (1 - prior)))
            )
        positives = _deduplicate_by_minhash(
            sample_documents(toxic_minhashes, max_positives, seed)
        )
        unlabelled = _deduplicate_by_minhash(
            sample_documents(corpus_minhashes, max_unlabelled, seed + 1)
        ).select("*", F.lit(False))
        train_labels = positives.withColumn("positive", F.lit(True)).union(unlabelled)
        features, is_positive = _collect_features(
            texts.join(F.broadcast(train_labels), "doc_id"), terms
        )
    penalty = _PENALTY * prior / np.sqrt(is_positive.sum())
    return ToxicityModel(
        terms, *fit_linear(features, len(terms), is_positive, prior, penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based on its full text.

    Every row is scored, including duplicates and rows with a null id. Identical texts get the same
    score. Null or empty text gets the model's lowest score. Other columns are ignored. Empty input
    gives no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_index = _build_term_index(model.terms)
        for rows, texts in iter_text_chunks(batches):
            margins = (
                _extract_features(texts, term_index).times(model.weights, len(texts))
                + model.bias
            )
            yield rows.append_column("score", pa.array(sigmoid(margins)))

    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def _hash_terms(words: Spans) -> np.ndarray:
    """Return term hashes, with one row for whole words and one per stem length. 0 means no term."""
    prefixes = words.read(words.starts, words.sizes)
    stems = [
        mix64(prefixes << 64 - 8 * size) * (words.sizes >= size) for size in _STEM_BYTES
    ]
    return (np.array([words.hashes(), *stems]) >> 64 - _TERM_BITS).view(np.int64)


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its five-word-shingle MinHash, which near duplicates tend to share."""
    for rows, texts in iter_text_chunks(batches):
        words = split_words(texts, STRIP_PUNCTUATION)
        shingles = window_hashes(words.hashes(), words.bounds, "11111").view(np.int64)
        minhashes = [
            shingles[start:end].min(initial=2**63 - 1)
            for start, end in pairwise(words.bounds)
        ]
        yield rows.append_column("likeness", pa.array(minhashes, pa.int64()))


def _deduplicate_by_minhash(minhashes: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each MinHash value (the ``likeness`` column)."""
    return (
        minhashes.groupBy("likeness")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents that contain each term within one partition."""
    counts = np.zeros(1 << _TERM_BITS, np.int64)
    for _, texts in iter_text_chunks(batches):
        words = split_words(texts, STRIP_PUNCTUATION)
        doc_term_keys = distinct((words.owners() << 32 | _hash_terms(words)).ravel())
        np.add.at(counts, doc_term_keys & 0xFFFFFFFF, 1)
    terms = np.flatnonzero(counts)
    yield pa.record_batch({"term": terms, "n_texts": counts[terms]})


def _select_discriminative_terms(
    texts: DataFrame,
    toxic_minhashes: DataFrame,
    corpus_minhashes: DataFrame,
    stage: Stager,
) -> np.ndarray:
    """Return the terms overrepresented in the positives, sorted by descending G statistic.

    ``toxic_minhashes`` covers the confirmed toxic texts, and ``corpus_minhashes`` covers all texts.
    """
    positive_ids = stage(_deduplicate_by_minhash(toxic_minhashes))
    if not (n_positives := positive_ids.count()):
        return np.zeros(0, np.int64)
    duplicate_ids = stage(
        corpus_minhashes.select("doc_id").join(
            _deduplicate_by_minhash(corpus_minhashes), "doc_id", "left_anti"
        )
    )
    positive_rate = n_positives / (
        n_positives + corpus_minhashes.count() - duplicate_ids.count()
    )

    def count_terms(ids: DataFrame, how: str, positive: bool) -> DataFrame:
        filtered_texts = texts.join(broadcast_if_small(ids), "doc_id", how)
        counts = filtered_texts.mapInArrow(
            _count_document_frequencies, "term long, n_texts long"
        )
        return counts.withColumn("positive", F.lit(positive))

    n_toxic = F.expr("sum(if(positive, n_texts, 0))")
    n_total = F.sum("n_texts")
    cells = [
        (n_toxic, n_total * positive_rate),
        (n_total - n_toxic, n_total * (1 - positive_rate)),
    ]
    g_statistic = 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / expected) for n, expected in cells
    )
    selected_terms = (
        count_terms(positive_ids, "left_semi", positive=True)
        .union(count_terms(duplicate_ids, "left_anti", positive=False))
        .groupBy("term")
        .agg(
            n_toxic.alias("toxic"), n_total.alias("uses"), g_statistic.alias("evidence")
        )
        .filter(F.col("toxic") > F.col("uses") * positive_rate)
        .filter(
            f"term <> 0 AND toxic >= {_MIN_EXAMPLES} AND evidence >= {_MIN_EVIDENCE}"
        )
    )
    table = selected_terms.select("term", "evidence").toArrow()
    return table.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_numpy()


def _build_term_index(terms: np.ndarray) -> np.ndarray:
    """Build a lookup array from term hash to 1-based feature index, with 0 for unknown terms."""
    term_index = np.zeros(1 << _TERM_BITS, np.min_scalar_type(len(terms)))
    term_index[terms] = np.arange(len(terms)) + 1
    return term_index


def _extract_features(texts: list[bytes], term_index: np.ndarray) -> SparseMatrix:
    """Return a sparse matrix of the log-scaled rate of each indexed term in each text."""
    words = split_words(texts, STRIP_PUNCTUATION)
    feature_ids = term_index.take(_hash_terms(words))
    term_type, word_idx = np.nonzero(feature_ids)
    doc_term_keys, counts = np.unique(
        words.owners()[word_idx] << 32 | feature_ids[term_type, word_idx],
        return_counts=True,
    )
    rows = doc_term_keys >> 32
    rates = 100 * counts / (np.diff(words.bounds)[rows] + _SMOOTHING_WORDS)
    return SparseMatrix(rows, (doc_term_keys & 0xFFFFFFFF) - 1, np.log1p(3 * rates))


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    features = examples.select("doc_id", "positive", "text").mapInArrow(
        partial(_extract_batch_features, terms),
        "doc_id long, positive boolean, columns array<long>, values array<double>",
    )
    table = features.toArrow().sort_by(
        [("positive", "ascending"), ("doc_id", "ascending")]
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    return SparseMatrix(rows, columns, values), table["positive"].to_numpy()


def _extract_batch_features(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    term_index = _build_term_index(terms)
    for rows, texts in iter_text_chunks(batches):
        features = _extract_features(texts, term_index)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        rows = rows.append_column(
            "columns", pa.ListArray.from_arrays(offsets, features.columns)
        )
        yield rows.append_column(
            "values", pa.ListArray.from_arrays(offsets, features.values)
        )

"""Text quality classifier based on a sparse rule ensemble over document-level statistics."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm.corpus import sample_documents, deduplicate_by_doc_id
from holdings_spark.llm.rule_ensemble import RuleEnsemble, fit_rules
from holdings_spark.llm.text_statistics import STATISTICS, compute_text_statistics

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Fit a model to ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Null labels and labels with no matching document are ignored. Conflicting labels resolve to the
    lower value. ``docs`` is deduplicated by ``doc_id``. With no training examples, every score is
    0.5.

    Args:
        max_examples: maximum number of labelled documents to sample at random. Their statistics are
            collected to the driver for training.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = sample_documents(
        valid_labels.join(texts, "doc_id", "left_semi"), max_examples, seed
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id").alias("order"),
            "label",
            compute_text_statistics("text").alias("of"),
        )
        .select("order", "label", "of.*")
        .toArrow()
        .sort_by("order")
    )
    features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    model = fit_rules(
        features, examples["label"].to_numpy().astype(float), STATISTICS, seed=seed
    )
    log.info("quality rules from %d examples:\n%s", len(features), model)
    return model


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    Every row is scored on its full text, including duplicates and rows with a null id. Identical
    texts get the same score. Null text is treated as empty. Other columns are ignored. Empty input
    returns no rows.
    """
    return _score_rows(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score"
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return _score_rows(docs, model).filter(F.col("score") >= threshold).select("row.*")


def _score_rows(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    with_stats = docs.select(
        F.struct("*").alias("row"), compute_text_statistics("text").alias("statistics")
    )
    return with_stats.select(
        "row", model.probability(F.col("statistics")).alias("score")
    )

"""Corpus token counts, computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows then
give the totals, any quantile, and the tokens retained under any context limit.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.llm.ordering import add_running_totals
from holdings_spark.llm.tokens import Encoder, count_tokens


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the document count ``n_docs`` for each tokenized length ``n_tokens``.

    Null text is treated as empty and encodes to just the end token. Texts are never truncated. Rows
    with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Identical texts
    with different ids are counted separately. Other columns are ignored. Empty input gives no rows.
    """
    return (
        count_tokens(docs, encoder)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a length histogram, or to a union of histograms from several corpora.

    Returns for each length:
        longer_docs, longer_tokens: the count and total length of all longer documents.
        total_docs, total_tokens: the count and total length of all documents in the corpus.
        truncated_tokens: the tokens retained if every document is truncated to this length.
        quantile: the fraction of documents that are at most this long.
    """
    lengths = histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    suffix_sums = add_running_totals(
        lengths.withColumn("tokens", F.expr("n_tokens * n_docs")),
        [F.desc("n_tokens")],
        {"longer_docs": "n_docs", "longer_tokens": "tokens"},
    )
    totals = suffix_sums.selectExpr(
        "struct(sum(n_docs) AS docs, sum(tokens) AS tokens)"
    ).scalar()
    return suffix_sums.withColumn("whole", totals).selectExpr(
        "n_tokens",
        "n_docs",
        "longer_docs",
        "longer_tokens",
        "whole.docs AS total_docs",
        "whole.tokens AS total_tokens",
        "whole.tokens - longer_tokens + longer_docs * n_tokens AS truncated_tokens",
        "(whole.docs - longer_docs) / whole.docs AS quantile",
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of ``n_tokens`` for each probability (``share``) in [0, 1]."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    decimal_probs = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(16,15)>"
    )
    rank = "greatest(ceil(share * total_docs), 1)"
    return (
        profile.withColumn("share", F.explode(decimal_probs))
        .filter(f"total_docs - longer_docs - {rank} BETWEEN 0 AND n_docs - 1")
        .select(F.col("share").cast("double"), "n_tokens")
    )


def truncation_losses(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_docs``, ``kept_tokens`` and ``lost_tokens`` for each ``context`` limit."""
    contexts = F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    # Suffix sums decrease with length, so the max above a limit is the sum at the next length.
    max_above_limit = "max(IF(n_tokens > context, {}, 0))".format
    return (
        profile.withColumn("context", contexts)
        .groupBy("context", "total_tokens")
        .agg(
            F.expr(max_above_limit("longer_docs + n_docs")).alias("cut_docs"),
            F.expr(max_above_limit("longer_tokens + n_docs * n_tokens")).alias(
                "their_tokens"
            ),
        )
        .selectExpr(
            "context",
            "cut_docs",
            "total_tokens - their_tokens + cut_docs * context AS kept_tokens",
            "their_tokens - cut_docs * context AS lost_tokens",
        )
    )

"""Queries that run each corpus operator on a data directory's full tables with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.llm.block_naming import find_exact_duplicates
from holdings_spark.llm.corpus import held_out, read_corpus_table, read_training_labels
from holdings_spark.llm.decontamination import (
    find_benchmark_overlaps,
    summarize_contamination,
)
from holdings_spark.llm.jaccard_join import cluster_near_duplicates
from holdings_spark.llm.line_chunks import remove_repeated_chunks
from holdings_spark.llm.packing import pack_documents
from holdings_spark.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from holdings_spark.llm.token_counts import length_histogram, length_profile
from holdings_spark.llm.token_files import read_tokens, write_tokens
from holdings_spark.llm.tokens import Encoder
from holdings_spark.llm.toxicity import fit_toxicity_model, score_toxicity
from holdings_spark.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_pages,
    create_rule_table,
)
from holdings_spark.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return _scores_to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(_read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity.

    Toxic training labels provide the positive examples. The other training labels are used only to
    estimate the class prior.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    [prior] = labels.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 20)"
    ).first()
    model = fit_toxicity_model(docs, labels.filter("toxic = 1"), prior)
    return _scores_to_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps with benchmark items, and with how many."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return summarize_contamination(docs, find_benchmark_overlaps(docs, benchmark))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component of near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return _with_crc32(pack_documents(_read_documents(spark, data_dir), Encoder()))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and the verdicts for its aliases."""
    return classify_pages(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def written_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to encoded token files, then read them back and checksum each one."""
    output = output or new_scratch_path(spark, "tokens")
    write_tokens(_read_documents(spark, data_dir), Encoder(), output)
    return _with_crc32(read_tokens(spark, output))


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncated corpus size for each length in tokens."""
    return length_profile(length_histogram(_read_documents(spark, data_dir), Encoder()))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _with_crc32(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

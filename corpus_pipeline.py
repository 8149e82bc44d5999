"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last only filters rows and preserves
all input columns, regardless of their names.

All stages treat null text as empty and process long texts without truncation. Rows with a null
``doc_id`` are dropped, and duplicate ids are resolved by keeping the row whose text sorts last.
Empty input produces empty output.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.llm.block_naming import find_exact_duplicates
from holdings_spark.llm.corpus import (
    deduplicate_by_doc_id,
    read_corpus_table,
    read_training_labels,
    exclude_documents,
)
from holdings_spark.llm.decontamination import find_benchmark_overlaps
from holdings_spark.llm.jaccard_join import cluster_near_duplicates
from holdings_spark.llm.packing import pack_documents
from holdings_spark.llm.quality import fit_quality_model, filter_by_quality
from holdings_spark.llm.tokens import Encoder
from holdings_spark.sources.folders import Folder
from holdings_spark.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in ``sf_dir``.

    Quality filtering is skipped if the model learns no rules, for example when there are no labels.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_quality_model(training_docs, read_training_labels(spark, sf_dir))
    return (
        filter_by_quality(deduplicate_by_doc_id(docs), model)
        if model.weights
        else deduplicate_by_doc_id(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs).filter("doc_id <> component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    return exclude_documents(
        docs,
        find_benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its ids and assigned sequence."""
    return pack_documents(docs, Encoder())


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is checkpointed to Parquet and read back by the next stage.

    Args:
        output: checkpoint directory; defaults to a new one under the cluster's shared directory.
            An interrupted run resumes after its last completed stage, so use a separate directory
            for each input.
    """
    output_folder = Folder(spark, output or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        if not output_folder.contains(f"{name}.done"):
            log.info("running stage %s", name)
            attempt_dir = f"{name}-{uuid.uuid4().hex[:8]}"
            result = transform(spark, docs, sf_dir)
            result.write.parquet(
                f"{output_folder.path}/{attempt_dir}", compression="zstd"
            )
            output_folder.publish_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(
            f"{output_folder.path}/{output_folder.read_text(f'{name}.done')}"
        )
    return docs

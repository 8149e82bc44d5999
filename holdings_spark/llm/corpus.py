"""Read corpus tables, and deduplicate, filter and sample documents by ``doc_id``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.relational.groups import top_n_per_group
from holdings_spark.relational.joins import broadcast_if_small
from holdings_spark.sources.scratch import stage


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results could not reference them. For duplicate ids,
    the row whose text sorts last is kept. The id column is checked first, so texts are shuffled
    only when duplicates exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    order_by = [F.desc_nulls_last("row.text"), F.col("row").cast("string")]
    return top_n_per_group(rows, ["doc_id"], order_by, 1).select("row.*")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and select ``doc_id`` as long and ``text`` as binary."""
    deduplicated = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    return deduplicated.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and anti-join against ``excluded_docs``, preserving all columns."""
    excluded_ids = broadcast_if_small(stage(excluded_docs.select("doc_id"))).alias(
        "gone"
    )
    join_condition = F.col("docs.doc_id") == F.col("gone.doc_id")
    return (
        deduplicate_by_doc_id(docs)
        .alias("docs")
        .join(excluded_ids, join_condition, "left_anti")
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are for evaluation only."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def sample_documents(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Return a random sample of up to ``n`` rows, determined only by ``doc_id`` and the seed."""
    return df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), *df.columns).limit(n)

"""Deduplicate a large table of string columns and join it to a lookup, shuffling it only once.

Rows are repartitioned before deduplication. Duplicates are rare, so map-side partial aggregation
would save little and spill nearly every row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.packed import pack_cells, unpack_cells
from holdings_spark.relational.joins import join_null_safe, size_in_bytes
from holdings_spark.relational.skew import compute_hot_key_slices
from holdings_spark.sources.scratch import stage_bucketed

# Bucketing column: a struct of the row's join keys and its salt (``_slice``).
BUCKET_KEY = "_bucket_key"

# Measured as Parquet input size. A task's two hash tables and sort need about 60x this much memory.
BYTES_PER_BUCKET = 1536 * 1024
# Spark reports a very large estimate when a DataFrame's size is unknown.
_MAX_PLAUSIBLE_BYTES = 400 * 1024**3


def distinct_cells(rows: DataFrame) -> DataFrame:
    """Deduplicate a table of string columns, scaling the partition count to its size."""
    packed = rows.select(pack_cells(rows.columns))
    repartitioned = packed.repartition(_estimate_bucket_count(rows), "_line", "_cells")
    return unpack_cells(repartitioned.distinct(), rows.columns)


def deduplicate_into_buckets(
    rows: DataFrame,
    add_keys: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    skewed: str,
) -> DataFrame:
    """Deduplicate and stage a table of string columns, with a ``BUCKET_KEY`` for ``join_bucketed``.

    Args:
        add_keys: adds the ``keys`` columns, derived only from each row's own values.
        skewed: a skewed column of ``rows``. Rows with hot values are salted by content hash, so
            duplicates stay in the same bucket while each hot key is spread across buckets.
    """
    columns = rows.columns
    n_buckets = _estimate_bucket_count(rows)
    salted_key = F.struct(*keys, "_slice")
    salted = rows.join(
        F.broadcast(compute_hot_key_slices(rows, skewed)), skewed, "left"
    ).withColumn(
        "_slice", F.coalesce(F.pmod(F.xxhash64(*columns), "_slices"), F.lit(0))
    )
    # Match Spark's bucket assignment so that each task writes a single file.
    bucket_id = F.pmod(F.hash(salted_key), F.lit(n_buckets)).alias("_bucket")
    packed = add_keys(salted).select(bucket_id, "_slice", *pack_cells(columns))
    deduplicated = unpack_cells(
        packed.repartitionById(n_buckets, "_bucket").distinct(), columns
    )
    keyed = add_keys(deduplicated).select(*columns, salted_key.alias(BUCKET_KEY))
    return stage_bucketed(keyed, BUCKET_KEY, n_buckets)


def join_bucketed(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the output of ``deduplicate_into_buckets`` to a lookup using null-safe equality.

    The lookup is replicated per salt value and shuffled. The bucketed rows are not reshuffled.
    """
    salted_keys = (
        rows.select(BUCKET_KEY).distinct().select(BUCKET_KEY, f"{BUCKET_KEY}.*")
    )
    salted_lookup = join_null_safe(salted_keys, lookup, keys, "inner").drop(
        *keys, "_slice"
    )
    return rows.join(salted_lookup.hint("shuffle_hash"), BUCKET_KEY, "left")


def _estimate_bucket_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    size_bytes = size_in_bytes(rows)
    if size_bytes > _MAX_PLAUSIBLE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        size_bytes // BYTES_PER_BUCKET + 1, spark.sparkContext.defaultParallelism
    )
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))

"""Helpers for unions and for joining large tables to lookup tables."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.relational.skew import find_hot_keys

MAX_CATALOG_BYTES = 16 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(catalog: DataFrame) -> DataFrame:
    """Add a broadcast hint if the catalog is small enough; otherwise Spark uses a shuffle join."""
    return (
        F.broadcast(catalog) if size_in_bytes(catalog) <= MAX_CATALOG_BYTES else catalog
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_counts: str | None = None,
) -> DataFrame:
    """Join ``df`` to a potentially large lookup table using null-safe equality.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. For a larger
    one, hot keys are salted and their lookup rows are replicated per salt value, so that each hot
    key is spread across tasks.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        row_counts: a lookup column with the number of ``df`` rows for each key. It avoids an extra
            scan of ``df`` and is dropped from the result.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    hot_keys = None
    if size_in_bytes(lookup) > conf.autoBroadcastJoinThreshold():
        hot_keys = find_hot_keys(lookup if row_counts else df, keys, row_counts)
    if row_counts:
        lookup = lookup.drop(row_counts)
    if hot_keys is None:
        return join_null_safe(df, lookup, keys, how)

    # Beyond a few salt values per shuffle partition, more replication would not reduce skew.
    n_salts = F.when(
        hot_keys.matches, min(hot_keys.slices, 4 * conf.numShufflePartitions())
    ).otherwise(1)
    # Hashing the input partition ID spreads even identical rows. Unlike a random salt, it is
    # deterministic across task retries.
    salted = df.withColumn(
        "_slice", F.pmod(F.expr("hash(spark_partition_id(), *)"), n_salts)
    )
    salted_lookup = lookup.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_slice"], how).drop("_slice")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    joined = left.join(right.withColumnsRenamed(aliases), reduce(and_, conditions), how)
    return joined.drop(*aliases.values())


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

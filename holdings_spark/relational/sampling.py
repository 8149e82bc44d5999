"""Table previews and samples for manual inspection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.sources.scratch import stage

_BUCKETS = 16_384


def take_first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, numbered from 1 in ``place``."""
    sort_keys = [F.asc_nulls_last(column) for column in order]
    first_rows = (
        df.orderBy(*sort_keys).limit(n).coalesce(1).sortWithinPartitions(*sort_keys)
    )
    return first_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer.

    The sample is uniform and depends only on the seed and the data, not on row order or file
    layout. Each row gets an exponentially distributed sort key derived from its hash, and the ``n``
    smallest are selected. The c duplicates of a row share a hash, so their keys are cumulative sums
    of exponentials with rates c, c - 1, ..., 1: the order statistics of c independent draws.

    Counting the duplicates of every row would shuffle the whole table. A hash bucket's row count is
    an upper bound on that count, and is used to filter out nearly all rows before the shuffle.
    """
    # Null flags are hashed too, since the hash function skips null values.
    row_struct = F.expr(
        f"struct({', '.join(f'`{c}`, isnull(`{c}`)' for c in df.columns)})"
    )
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), row_struct))
    hashed = hashed.withColumn("_bucket", F.pmod("_hash", F.lit(_BUCKETS)))
    bucket_counts = stage(hashed.groupBy("_bucket").agg(F.count("*").alias("_load")))

    # Expect 2n + 100 rows under the threshold; the probability of fewer than n is below 1e-30.
    n_expected, n_rows = 2 * n + 100, F.sum("_load")
    threshold = F.when(n_rows > n_expected, -F.log1p(-n_expected / n_rows)).otherwise(
        math.inf
    )
    lower_bound = _exponential_variate(F.lit(1)) / F.col("_load")
    candidates = (
        hashed.join(F.broadcast(bucket_counts), "_bucket")
        .filter(lower_bound < bucket_counts.select(threshold).scalar())
        .groupBy(*df.columns, "_hash")
        .agg(F.count("*").alias("_copies"))
    )

    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_copies", F.lit(max(n, 1))).cast("int"))
    )
    sort_key = F.aggregate(
        F.sequence(F.lit(1), "_copy"),
        F.lit(0.0),
        lambda acc, i: acc + _exponential_variate(i) / (F.col("_copies") - i + 1),
    )
    keyed = candidates.withColumn("_copy", copy_index).withColumn("_arrival", sort_key)
    return keyed.orderBy("_arrival").limit(n).select(*df.columns)


def _exponential_variate(draw_index: Column) -> Column:
    """Return a standard exponential variate determined by the row hash and ``draw_index``."""
    uniform = F.shiftrightunsigned(F.xxhash64("_hash", draw_index), 11) / float(2**53)
    return -F.log1p(-uniform)

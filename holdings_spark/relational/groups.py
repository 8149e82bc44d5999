"""Per-group ranks, totals and modes that never require a whole group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.relational.joins import join_null_safe
from holdings_spark.relational.skew import find_hot_keys, filter_hot_keys
from holdings_spark.sources.scratch import stage

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_number(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based row number per group as ``place``, or a global one if ``by`` is empty.

    Regular groups use a window, while hot groups are range-partitioned and sorted. Either way, each
    row is shuffled once.
    """
    if not by:
        return _with_row_number_by_range(df, by, order)
    staged = stage(df)
    row_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    )
    if (hot_keys := find_hot_keys(staged, by)) is None:
        return staged.withColumn("place", row_number)
    regular = staged.filter(~hot_keys.matches).withColumn("place", row_number)
    return regular.unionByName(
        _with_row_number_by_range(staged.filter(hot_keys.matches), by, order)
    )


def _with_row_number_by_range(
    df: DataFrame, by: Sequence[str], order: Order
) -> DataFrame:
    """Number rows within sorted range partitions, then add an offset per group and partition.

    There is one offset per partition plus at most one per group. Only a few groups take this path,
    so the offsets are broadcast.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    # Range boundaries are randomly sampled. Materialize so both uses below see the same partitions.
    staged = stage(ordered.withColumns(id_columns))

    row_count = F.count("*").alias("_size")
    last_id = F.max("place").alias("_last")
    stats = staged.groupBy(*by, "_slice").agg(row_count, last_id)
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = stats.select(
        *by, "_slice", (running_count - F.col("_last")).alias("_shift")
    )
    joined = join_null_safe(staged, F.broadcast(offsets), [*by, "_slice"], "inner")
    return joined.withColumn("place", F.col("place") + F.col("_shift")).drop(
        "_slice", "_shift"
    )


def with_group_total(
    df: DataFrame, by: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Add ``total_col`` with the sum of ``value_col`` over each row's group.

    Regular groups use a window. Hot groups are capped in number, so their totals are aggregated and
    broadcast instead, and their rows are salted to spread them across window partitions.
    """
    totals = df.groupBy(*by).agg(
        F.sum(value_col).alias("_hot_total"), F.count("*").alias("_hot_rows")
    )
    is_hot = F.col("_hot_rows").isNotNull()
    window = Window.partitionBy(*by, F.when(is_hot, F.hash(*df.columns)))
    group_total = F.when(is_hot, F.col("_hot_total")).otherwise(
        F.sum(value_col).over(window)
    )
    joined = join_null_safe(
        df, F.broadcast(filter_hot_keys(totals, "_hot_rows")), by, "left"
    )
    return joined.select(*df.columns, group_total.alias(total_col))


def count_values_per_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each column's value counts per group in ``votes``, optionally weighted.

    Grouping sets let all ``columns`` share one shuffle. Each result row counts a value of one
    column, and the others are null.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    grouped = df.groupingSets([[*by, column] for column in columns], *by, *columns)
    return grouped.agg(frequency.alias("votes"))


def winner(column: str) -> Column:
    """Aggregate value counts to the column's non-null mode, breaking ties by smallest value."""
    sort_key = f"named_struct('rank', -votes, 'value', `{column}`)"
    return F.expr(f"min(IF(`{column}` IS NULL, NULL, {sort_key})).value").alias(column)


def mode_per_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per group with the most frequent non-null value of each column."""
    return (
        count_values_per_group(df, by, columns, weight)
        .groupBy(*by)
        .agg(*map(winner, columns))
    )

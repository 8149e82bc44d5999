"""Compute ordered running totals over a whole table without moving it to a single partition."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.llm.batches import sizes_to_offsets
from holdings_spark.sources.scratch import stage


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals over all preceding rows, excluding the current row.

    ``totals`` maps each output column to the integer column to sum. The table is range-partitioned
    and sorted, and each partition is summed independently, then offset by the totals of the
    preceding partitions. ``order_by`` must have no ties.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = dict.fromkeys(totals, 0)
        for batch in batches:
            for name, column in totals.items():
                sums = running[name] + sizes_to_offsets(batch[column].to_numpy())
                batch, running[name] = (
                    batch.append_column(name, pa.array(sums[:-1])),
                    sums[-1],
                )
            partition_ids = pa.repeat(TaskContext.get().partitionId(), len(batch))
            yield batch.append_column("_slice", partition_ids)

    schema = df.withColumns(
        {name: F.lit(0).cast("long") for name in [*totals, "_slice"]}
    ).schema
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_sums = stage(ordered.mapInArrow(accumulate, schema))
    offsets = compute_partition_offsets(
        local_sums, "_slice", {f"_{name}": column for name, column in totals.items()}
    )
    joined = local_sums.join(F.broadcast(offsets), "_slice")
    return joined.select(
        *df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in totals]
    )


def compute_partition_offsets(
    df: DataFrame, partition_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Return one row per partition, with the ``totals`` columns summed over earlier partitions."""
    preceding = Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(partition_col).agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name) for name in totals
    ]
    return sums.select(partition_col, *offsets)

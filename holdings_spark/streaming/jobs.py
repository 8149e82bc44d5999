"""Streaming job definitions that connect each stream to its landing directories."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdings_spark.operators.portfolio import all_positions
from holdings_spark.schemas import (
    ASSETS,
    INTERNATIONAL,
    LOCAL,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
)
from holdings_spark.session import overriding
from holdings_spark.sources.store import Store
from holdings_spark.sources.tables import read_table
from holdings_spark.streaming import balances, cleaning
from holdings_spark.streaming.runner import read_feed

POSITION_FEEDS = (LOCAL, INTERNATIONAL)


class StreamSpec(NamedTuple):
    """A streaming job's input tables, start function and output table."""

    feeds: tuple[str, ...]
    start: Callable[[DataFrame, str, str | None], StreamingQuery]
    table: str


STREAMS = {
    "repair_local": StreamSpec(
        (RAW_LOCAL,), cleaning.repair_local, cleaning.REPAIRED_TABLE
    ),
    "clean_international": StreamSpec(
        (RAW_INTERNATIONAL,), cleaning.clean_international, INTERNATIONAL
    ),
    "snapshot_totals": StreamSpec(
        POSITION_FEEDS, balances.snapshot_totals, balances.SNAPSHOT_TOTALS
    ),
    "latest_balances": StreamSpec(
        POSITION_FEEDS, balances.latest_balances, balances.LATEST_BALANCES
    ),
    "current_metrics": StreamSpec(
        POSITION_FEEDS, balances.current_metrics, balances.CURRENT_METRICS
    ),
}


def follow(
    spark: SparkSession,
    stream: str,
    landing_dir: str,
    output: str,
    catalog_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a stream over the Parquet files in ``landing_dir/<table>/`` and return its output table.

    Args:
        catalog_dir: the data directory containing the asset catalog. Defaults to ``landing_dir``.
        every: the trigger interval for polling new files. By default the stream processes the files
            that have arrived since its last run, then stops.
        partitions: the number of shuffle partitions. Defaults to the session's setting. The state
            store's partition count is fixed on the first run.
    """
    spec = STREAMS[stream]
    feed_dfs = [
        read_feed(spark, f"{landing_dir}/{name}", name, files_per_batch)
        for name in spec.feeds
    ]
    if spec.feeds == POSITION_FEEDS:
        input_df = all_positions(
            *feed_dfs, read_table(spark, catalog_dir or landing_dir, ASSETS)
        )
    else:
        [input_df] = feed_dfs
    with overriding(
        spark, {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    ):
        query = spec.start(input_df, output, every)
    query.awaitTermination()
    return Store(spark, output).read(spec.table)

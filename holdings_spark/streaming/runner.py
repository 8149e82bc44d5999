"""Streaming reads from a landing directory, with exactly-once micro-batch commits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdings_spark.schemas import SCHEMAS
from holdings_spark.session import overriding
from holdings_spark.sources.store import Commit, Store

BatchWriter = Callable[[DataFrame, Commit], None]

# Use RocksDB for state that can outgrow the heap. Explicit session settings take precedence.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``source_dir`` as a stream with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start(
    stream_df: DataFrame,
    output: str,
    write_batch: BatchWriter,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and an open commit.

    The commit records the batch ID to make writes idempotent. If the query stops between that
    commit and Spark's own, Spark replays the batch, which rebuilds state without writing again.

    Args:
        every: the trigger interval for polling new files, such as ``"1 minute"``. By default the
            query processes all available files, then stops.
        large_state: whether state grows with the input row count, and so should default to RocksDB.
    """
    spark = stream_df.sparkSession
    store = Store(spark, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_commit = store.latest("batch")
        committed_batch_id = latest_commit.notes["batch"] if latest_commit else -1
        if committed_batch_id > batch_id:
            raise RuntimeError(
                f"the tables in {output} are ahead of its stream checkpoint"
            )
        if committed_batch_id == batch_id:
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch=batch_id) as commit:
            write_batch(batch_df, commit)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output.rstrip('/')}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    defaults = LARGE_STATE_SETTINGS if large_state else {}
    # The query copies the session's settings at startup, so a temporary override is enough.
    with overriding(
        spark, {name: spark.conf.get(name, defaults[name]) for name in defaults}
    ):
        return writer.start()

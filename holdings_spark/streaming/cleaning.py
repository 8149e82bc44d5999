"""Streaming cleaning of the raw history tables, using the same operators as the batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdings_spark.operators import cleaning
from holdings_spark.operators.cleaning import DOLLAR_FEED
from holdings_spark.operators.repair import REPAIRED_COLUMNS
from holdings_spark.sources.store import Commit
from holdings_spark.streaming.runner import start

REPAIRED_TABLE = "reparado_cop"


def repair_local(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and repair raw COP rows, and append them to ``reparado_cop``.

    Imputation is left to the batch job, since any new row could change a previously imputed value.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(REPAIRED_TABLE, batch_df)

    repaired_df = cleaning.deduplicate_and_repair_local(raw, first_arrivals).selectExpr(
        *REPAIRED_COLUMNS, "fecha"
    )
    return start(repaired_df, output, write_batch, every, large_state=True)


def clean_international(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and clean raw USD rows, appending to the same three tables as the batch job.

    Cleaned strings go to ``limpio_usd``, then each row to ``posiciones_usd`` or ``rechazos_usd``.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(DOLLAR_FEED.clean_table, DOLLAR_FEED.to_types(batch_df).annotated)
        commit.append_all(
            DOLLAR_FEED.typed_tables(commit.read(DOLLAR_FEED.clean_table))
        )

    cleaned_df = cleaning.clean_international(raw, first_arrivals)
    return start(cleaned_df, output, write_batch, every, large_state=True)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row only in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Aggregating combines them
    map-side before the shuffle. A row is new when its min and max batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )

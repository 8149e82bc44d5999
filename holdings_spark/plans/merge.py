"""Merge newly loaded extracts into the stored histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.operators import merging
from holdings_spark.operators.cleaning import FEEDS, Feed
from holdings_spark.plans.layers import Layers
from holdings_spark.plans.workspace import Inputs, open_output_store
from holdings_spark.relational.joins import union_all
from holdings_spark.session import run_concurrently
from holdings_spark.sources.scratch import stage
from holdings_spark.sources.store import Commit


def merge_new_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw histories and upsert them, replacing any stored snapshot that was resent.

    The first run copies the stored histories from ``data_dir`` to ``output`` as it merges. Later
    runs merge into that copy and overwrite only the affected date partitions. Both histories and
    the run's rejected rows are published in a single commit, and the merge is idempotent.
    If ``output`` is the final layer of a refresh, its published tables and views are updated too.

    Returns one row per currency, client and date, indicating if it was added, replaced or kept.
    """
    inputs = Inputs(spark, data_dir)
    store = open_output_store(spark, output, "merged-histories")

    def merge_raw_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
        return merge_feed(inputs, commit, feed, inputs.table(feed.raw_table))

    with store.commit() as commit:
        merge_results = run_concurrently(spark, merge_raw_feed, FEEDS)
    if layers := Layers.around(store):
        layers.publish_views()
    return union_all(
        merging.summarize_snapshot_actions(
            existing, incoming, store.read(feed.table), feed.amount
        ).select(F.lit(feed.currency).alias("moneda"), "*")
        for feed, (existing, incoming) in zip(FEEDS, merge_results)
    )


def merge_feed(
    inputs: Inputs, commit: Commit, feed: Feed, raw: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Clean raw rows, write the merged history, and return the existing and incoming rows."""
    incoming, rejects = feed.to_types(feed.clean(raw)).split()
    commit.replace(feed.rejects_table, rejects)
    if not commit.store.has(feed.table):
        existing = inputs.table(feed.table)
        commit.replace(feed.table, merging.replace_snapshots(existing, incoming))
        return existing, incoming

    existing = commit.store.read(feed.table)
    # At most one row per date. Dynamic partition pruning requires a filter on the broadcast side.
    incoming_dates = stage(incoming.groupBy("fecha").count()).filter("count > 0")
    affected_rows = existing.join(
        F.broadcast(incoming_dates), "fecha", "left_semi"
    ).select(existing.columns)
    commit.replace_dates(feed.table, merging.replace_snapshots(affected_rows, incoming))
    return existing, incoming

"""End-to-end batch pipeline from CSV extracts to typed histories, published views and segments.

Each layer has its own directory under the output location and its own catalog database:

* ``raw``: the source files as text;
* ``clean``: both histories as repaired, deduplicated text;
* ``final``: the typed histories, their rejected rows, the catalogs and the segments. This layer
  serves as the data directory for the other queries;
* ``views``: the eight portfolio views.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.operators import profiling
from holdings_spark.operators.cleaning import FEEDS, Feed
from holdings_spark.operators.merging import upsert_catalog, validate_unique_key
from holdings_spark.plans import views
from holdings_spark.plans.ingest import load_lines
from holdings_spark.plans.layers import FINAL, VIEWS, Layers
from holdings_spark.plans.merge import merge_feed
from holdings_spark.plans.segments import rescore_clients
from holdings_spark.plans.workspace import Inputs
from holdings_spark.schemas import (
    CATALOGS,
    CLIENT_ID,
    DATED_TABLES,
    EXTRACT_FILES,
    EXTRACT_LINES,
    RAW_HISTORIES,
    SEGMENTS,
)
from holdings_spark.session import run_concurrently
from holdings_spark.sources.csv_files import ExtractFolder
from holdings_spark.sources.deliveries import read_delivery_folders
from holdings_spark.sources.scratch import new_scratch_path, stage, staging
from holdings_spark.sources.store import Commit

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    input_dir: str,
    output: str,
    encodings: Mapping[str, str] | None = None,
    database_prefix: str = "",
) -> DataFrame:
    """Rebuild all layers from a directory of CSV files and return each client's current metrics.

    Each layer is published atomically and records a fingerprint of its input files.
    After an interruption, the next run resumes from the first stale layer.

    Args:
        encodings: the encoding of each file that is not UTF-8, keyed by file name.
        database_prefix: prefix for the layers' database names, to isolate separate refreshes.

    Raises:
        DataQualityError: a file has invalid bytes, malformed quoting or an unknown column, or a
            catalog has a null or duplicate code or a null label. A missing file only logs a
            warning and produces an empty table.
    """
    extracts = ExtractFolder(spark, input_dir, encodings or {})
    for file in extracts.absent_files:
        log.warning("%s is absent from %s and is skipped", file, input_dir)
    layers = Layers(spark, output, database_prefix)
    fingerprint = extracts.fingerprint()

    def refresh_layer(name: str, build: Callable[..., None], *inputs) -> Commit:
        store = layers.store(name)
        commit = store.latest("source")
        if commit and commit.notes["source"] == fingerprint:
            store.register()
        else:
            with store.commit(source=fingerprint) as commit:
                build(commit, *inputs)
        return commit

    raw_commit = refresh_layer("raw", _load, extracts)
    histories = {table: raw_commit.read(table) for table in RAW_HISTORIES}
    for table, n_rows in profiling.row_counts(histories).collect():
        log.info("%s has %d rows", table, n_rows)
    refresh_layer(
        FINAL,
        _write_final_layer,
        raw_commit,
        refresh_layer("clean", _write_clean_layer, raw_commit),
    )
    layers.publish_views()
    return layers.table(VIEWS, views.METRICS_VIEW)


def refresh_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries_dir: str | None = None,
    database_prefix: str = "",
) -> DataFrame:
    """Ingest delivered CSV files and update the stored histories, views and segment table.

    The first run initializes the ``final`` and ``views`` layers from the tables in ``data_dir``.
    Every run loads new deliveries into the ``deliveries`` layer, with their load report and
    quarantined lines. It then cleans and merges the union of the raw histories and all delivered
    lines, upserts the catalogs, and assigns current clients to the existing segments. Each step is
    idempotent, so an interrupted run can safely be restarted.

    Returns the published segment table, enriched with client attributes from the published views.

    Args:
        deliveries_dir: directory with one subdirectory of files per delivery number. If omitted,
            deliveries are read from ``extracto_lineas`` in ``data_dir``.
        database_prefix: prefix for the layers' database names, to isolate separate refreshes.
    """
    inputs = Inputs(spark, data_dir)
    layers = Layers(
        spark, output or new_scratch_path(spark, "refresh"), database_prefix
    )
    final_store = layers.store(FINAL)
    delivery_store = layers.store("deliveries")
    if missing_tables := [
        name
        for name in (*DATED_TABLES, *CATALOGS, SEGMENTS)
        if not final_store.has(name)
    ]:
        with final_store.commit() as commit:
            commit.replace_all(inputs.tables(*missing_tables))
    layers.publish_views()

    if deliveries_dir:
        load_lines(stage(read_delivery_folders(spark, deliveries_dir)), delivery_store)
    else:
        load_lines(inputs.table(EXTRACT_LINES), delivery_store)

    def merge_raw_feed(feed: Feed) -> None:
        delivered_rows = delivery_store.read(feed.raw_table).drop("id_entrega")
        merge_feed(
            inputs,
            commit,
            feed,
            inputs.table(feed.raw_table).unionByName(delivered_rows),
        )

    with final_store.commit() as commit:
        commit.replace_all(
            {
                c: upsert_catalog(final_store.read(c), delivery_store.read(c))
                for c in CATALOGS
            }
        )
        run_concurrently(spark, merge_raw_feed, FEEDS)
    layers.publish_views()
    rescore_clients(inputs, final_store, layers.table(VIEWS, views.METRICS_VIEW))
    return _read_published_clients(layers)


def _load(commit: Commit, extracts: ExtractFolder) -> None:
    def load_file(file: str) -> None:
        table = EXTRACT_FILES[file]
        df = commit.replace(table, files.rows(file))
        if catalog := CATALOGS.get(table):
            validate_unique_key(df, catalog.code, file, filled=[catalog.label])

    with staging(commit.store.spark) as stage_temporarily:
        files = extracts.read(stage_temporarily)
        files.require_sound()
        run_concurrently(commit.store.spark, load_file, EXTRACT_FILES)


def _write_clean_layer(commit: Commit, raw: Commit) -> None:
    def clean_feed(feed: Feed) -> None:
        commit.replace(feed.clean_table, feed.annotated(raw.read(feed.raw_table)))

    run_concurrently(commit.store.spark, clean_feed, FEEDS)


def _write_final_layer(commit: Commit, raw: Commit, clean: Commit) -> None:
    tables = {catalog: raw.read(catalog) for catalog in CATALOGS}
    for feed in FEEDS:
        tables |= feed.typed_tables(clean.read(feed.clean_table))
    commit.replace_all(tables)


def _read_published_clients(layers: Layers) -> DataFrame:
    positions_by_client = layers.table(VIEWS, views.TOTAL_VIEW).groupBy(CLIENT_ID)
    client_columns = [CLIENT_ID, "true AS is_current", "perfil_riesgo", "banca"]
    return (
        layers.table(FINAL, SEGMENTS)
        .join(
            positions_by_client.agg(F.count("*").alias("n_positions")),
            CLIENT_ID,
            "left",
        )
        .join(
            layers.table(VIEWS, views.METRICS_VIEW).selectExpr(*client_columns),
            CLIENT_ID,
            "left",
        )
        .fillna({"n_positions": 0, "is_current": False})
    )

"""Read, validate and load the CSV files delivered by offices."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.plans.workspace import Inputs, open_output_store
from holdings_spark.relational.joins import join_lookup
from holdings_spark.schemas import (
    ASSETS,
    CATALOGS,
    EXTRACT_FILES,
    EXTRACT_LINES,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
)
from holdings_spark.sources.deliveries import Deliveries, read_delivery_folders
from holdings_spark.sources.scratch import stage
from holdings_spark.sources.store import Store

DELIVERY_KEY = ["id_entrega"]

REPORT = "load_report"
QUARANTINE = "quarantine"
PENDING_QUARANTINE = "pending_quarantine"

log = logging.getLogger(__name__)


def read_local_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered peso lines into the raw schema, regardless of header order and spelling."""
    return _read_deliveries(spark, data_dir, RAW_LOCAL).rows(RAW_LOCAL)


def read_international_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse delivered dollar lines into the raw schema.

    Publishes ``skipped_files`` (skipped line counts per file and reason) and ``skipped_lines``
    (each bad line with its raw bytes), and logs the totals.
    """
    deliveries = _read_deliveries(spark, data_dir, RAW_INTERNATIONAL).split_once()
    with open_output_store(spark, output, "skipped-extracts").commit() as commit:
        tables = {
            "skipped_files": deliveries.skipped(),
            "skipped_lines": deliveries.bad_lines(),
        }
        skipped = commit.replace_all(tables)["skipped_files"]
    by_reason = skipped.groupBy("reason").agg(F.sum("n_lines"), F.count("*"))
    for reason, n_lines, n_files in sorted(by_reason.collect()):
        log.warning("skipped %d lines of %d dollar files: %s", n_lines, n_files, reason)
    return deliveries.rows(RAW_INTERNATIONAL)


def read_latin1_asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered asset catalogs as Latin-1, preserving accented characters."""
    return _read_deliveries(spark, data_dir, ASSETS).rows(ASSETS)


def check_catalog_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered catalog lines with a missing or duplicate code or a missing label."""
    return _read_deliveries(spark, data_dir, *CATALOGS).catalog_violations()


def skipped_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable lines per delivered file and reason, to show what offices must resend."""
    return _read_deliveries(spark, data_dir, *EXTRACT_FILES.values()).skipped()


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the lines that cannot be loaded, and publish them with their bytes as ``quarantine``."""
    bad_lines = _read_deliveries(spark, data_dir, *EXTRACT_FILES.values()).bad_lines()
    with open_output_store(spark, output, "quarantine").commit() as commit:
        return commit.replace(QUARANTINE, bad_lines).drop("contenido")


def load_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the deliveries in ``data_dir`` and return a per-file report; see ``load_lines``."""
    lines = Inputs(spark, data_dir).table(EXTRACT_LINES)
    return load_lines(lines, open_output_store(spark, output, "deliveries"))


def load_delivery_folders(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivery files from ``input_dir/<number>/``; see ``load_lines``."""
    lines = read_delivery_folders(spark, input_dir)
    return load_lines(stage(lines), open_output_store(spark, output, "deliveries"))


def load_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Atomically load each delivery that is not yet in the store, and return ``load_report``.

    A single commit appends valid lines to the five text tables and bad lines to ``quarantine``.
    A delivery with a rejected file is skipped entirely and retried on the next run, so the office
    can correct it. Until then, its bad lines are stored in ``pending_quarantine``.
    """
    retained_report = None
    if store.has(REPORT):
        previous_report = store.read(REPORT)
        already_loaded_ids = _get_loaded_delivery_ids(previous_report)
        retained_report = previous_report.join(
            already_loaded_ids, DELIVERY_KEY, "left_semi"
        )
        lines = join_lookup(lines, already_loaded_ids, DELIVERY_KEY, "left_anti")

    deliveries = Deliveries.read(lines, EXTRACT_FILES.values()).split_once()
    bad_lines = deliveries.bad_lines()
    report = deliveries.load_report()
    tables = {
        table: deliveries.rows(table).drop("num_linea")
        for table in EXTRACT_FILES.values()
    }
    tables[QUARANTINE] = bad_lines
    with store.commit() as commit:
        report = commit.replace(
            REPORT,
            report if retained_report is None else report.unionByName(retained_report),
        )
        loaded_ids = stage(_get_loaded_delivery_ids(report))
        commit.append_all(
            {
                name: join_lookup(df, loaded_ids, DELIVERY_KEY, "left_semi")
                for name, df in tables.items()
            }
        )
        commit.replace(
            PENDING_QUARANTINE,
            join_lookup(bad_lines, loaded_ids, DELIVERY_KEY, "left_anti"),
        )

    issue_counts = (
        report.filter("status IN ('absent', 'refused')")
        .groupBy("archivo", "status")
        .count()
    )
    for file, status, n_deliveries in sorted(issue_counts.collect()):
        log.warning("%s is %s in %d deliveries", file, status, n_deliveries)
    return report


def _read_deliveries(spark: SparkSession, data_dir: str, *tables: str) -> Deliveries:
    return Deliveries.read(Inputs(spark, data_dir).table(EXTRACT_LINES), tables)


def _get_loaded_delivery_ids(report: DataFrame) -> DataFrame:
    return report.filter("status = 'loaded'").select(DELIVERY_KEY).distinct()

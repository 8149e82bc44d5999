"""Individual cleaning steps, end-to-end cleaning jobs and audits for the raw histories."""

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.errors import DataQualityError
from holdings_spark.operators import audit, cleaning, repair
from holdings_spark.operators.cleaning import DOLLAR_FEED, PESO_FEED, Feed
from holdings_spark.plans.workspace import Inputs, open_output_store
from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CATALOGS,
    CLIENT_ID,
    LOCAL,
    PROFILES,
    RAW_HISTORIES,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
)

# Maps each code column in the peso history to the catalog it references.
CODED_COLUMNS = {"cod_activo": ASSETS, "cod_perfil": PROFILES, "cod_banca": BANKS}


def normalize_local_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing values and balance formats in the raw peso history."""
    return repair.normalize(Inputs(spark, data_dir).table(RAW_LOCAL))


def repair_client_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peso row's reconstructed client ID and date alongside their source columns."""
    repairable_rows = repair.filter_repairable_rows(
        Inputs(spark, data_dir).table(RAW_LOCAL)
    )
    source_columns = [CLIENT_ID, "ingestion_day", "macroactivo"]
    repaired = repair.repair_date(repair.repair_client_id(repairable_rows))
    return repaired.selectExpr(
        *source_columns, *repair.CLIENT_AND_DATE_COLUMNS, "fecha"
    )


def repair_shifted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign each peso row's class, asset, balance, profile and bank, keeping source columns."""
    repairable_rows = repair.filter_repairable_rows(
        Inputs(spark, data_dir).table(RAW_LOCAL)
    )
    source_columns = [
        CLIENT_ID,
        "macroactivo",
        "cod_activo",
        "aba",
        "cod_perfil_riesgo",
        "cod_banca",
        "year",
    ]
    return repair.repair_shifted_values(repairable_rows).selectExpr(
        *source_columns, *repair.VALUE_COLUMNS
    )


def impute_local_gaps(
    spark: SparkSession, data_dir: str, overwrite: bool = True
) -> DataFrame:
    """Repair and deduplicate peso rows, imputing values from each client's other rows."""
    raw = Inputs(spark, data_dir).table(RAW_LOCAL)
    return cleaning.clean_local(raw, overwrite).selectExpr(*repair.REPAIRED_COLUMNS)


def clean_local_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw peso history and return it with typed columns.

    Publishes ``limpio_cop`` (raw and repaired values), ``posiciones_cop`` and ``rechazos_cop``.
    """
    return _clean_history(spark, data_dir, output, PESO_FEED)


def clean_international_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw dollar history and return it with typed columns.

    Publishes ``limpio_usd`` (deduplicated text), ``posiciones_usd`` and ``rechazos_usd``.
    """
    return _clean_history(spark, data_dir, output, DOLLAR_FEED)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """List rows from both histories that fail type conversion; with ``strict``, raise if any do.

    Publishes the full rows as ``rechazos_cop`` and ``rechazos_usd``, even in strict mode.
    """
    inputs = Inputs(spark, data_dir)
    rejects = {
        PESO_FEED.rejects_table: cleaning.find_local_rejects(inputs.table(RAW_LOCAL)),
        DOLLAR_FEED.rejects_table: cleaning.find_international_rejects(
            inputs.table(RAW_INTERNATIONAL)
        ),
    }
    with open_output_store(spark, output, "rejected-rows").commit() as commit:
        reasons = cleaning.reject_reasons(*commit.replace_all(rejects).values())
    if strict and (n_rejected := reasons.count()):
        raise DataQualityError(
            f"{n_rejected} rows cannot be typed; see {commit.store.location}"
        )
    return reasons


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by outcome: dropped, duplicate, rejected, uncatalogued or position."""
    return audit.reconcile_row_counts(
        *Inputs(spark, data_dir).tables(*RAW_HISTORIES, ASSETS).values()
    )


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values changed, filled or left empty by row repair, per snapshot date and column."""
    return audit.count_repair_changes(Inputs(spark, data_dir).table(RAW_LOCAL))


def repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recovered and unrecovered rows for each type of column shift."""
    inputs = Inputs(spark, data_dir)
    return audit.count_repair_outcomes(inputs.table(RAW_LOCAL), inputs.table(ASSETS))


def uncatalogued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored peso rows excluded from the portfolio as uncatalogued, with their likely asset."""
    inputs = Inputs(spark, data_dir)
    return audit.find_uncatalogued_rows(inputs.table(LOCAL), inputs.table(ASSETS))


def unmatched_catalog_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the catalogs, with the rows and amounts dropped or left unlabelled."""
    inputs = Inputs(spark, data_dir)
    catalog_codes = {
        column: inputs.table(catalog).select(CATALOGS[catalog].code)
        for column, catalog in CODED_COLUMNS.items()
    }
    return audit.find_unmatched_codes(inputs.table(LOCAL), catalog_codes)


def rounded_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate full client IDs for each ID rounded by a spreadsheet."""
    return audit.find_rounded_id_candidates(
        *Inputs(spark, data_dir).tables(*RAW_HISTORIES).values()
    )


def _clean_history(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    raw = Inputs(spark, data_dir).table(feed.raw_table)
    with open_output_store(spark, output, "clean-history").commit() as commit:
        cleaned = commit.replace(feed.clean_table, feed.annotated(raw))
        return commit.replace_all(feed.typed_tables(cleaned))[feed.table]

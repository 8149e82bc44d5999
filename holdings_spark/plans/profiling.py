"""Profile the input tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.operators import profiling, sketches
from holdings_spark.plans.workspace import Inputs, open_output_store
from holdings_spark.relational.sampling import take_first_rows
from holdings_spark.schemas import (
    CATALOGS,
    CLIENT_ID,
    RAW_HISTORIES,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
)

# Raw columns whose value counts reveal values shifted from an adjacent column.
FREQUENT_VALUE_COLUMNS = {
    RAW_LOCAL: (
        CLIENT_ID,
        "macroactivo",
        "cod_activo",
        "cod_perfil_riesgo",
        "cod_banca",
    ),
    RAW_INTERNATIONAL: (
        CLIENT_ID,
        "simbol",
        "nombre_activo",
        "tasa_cupon",
        "cantidad",
        "fecha_vencimiento",
    ),
}

SAMPLE_SIZE = 5
SAMPLE_SEED = 42


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw history, as a control total for a load."""
    return profiling.row_counts(Inputs(spark, data_dir).tables(*RAW_HISTORIES))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value in ``FREQUENT_VALUE_COLUMNS``, most frequent first."""
    return profiling.value_counts(
        _select_frequent_value_columns(Inputs(spark, data_dir))
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent values in ``FREQUENT_VALUE_COLUMNS`` without exact counting."""
    return sketches.estimate_frequent_values(
        _select_frequent_value_columns(Inputs(spark, data_dir)), share
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.estimate_column_cardinality(
        Inputs(spark, data_dir).tables(*RAW_HISTORIES)
    )


def missing_cells_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column and snapshot date to help detect bad extracts."""
    return profiling.missing_by_date(Inputs(spark, data_dir).tables(*RAW_HISTORIES))


def sample_rows(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ``n`` random rows from each raw history."""
    return profiling.sample_tables(
        Inputs(spark, data_dir).tables(*RAW_HISTORIES), n, seed
    )


def profile_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the five input tables and return each column's size, missing count and inferred type.

    Publishes ``profile``, ``value_counts``, ``catalog_previews`` and ``history_samples``. The last
    two contain five rows per table and are also printed.
    """
    inputs = Inputs(spark, data_dir)

    def preview_catalog(catalog: DataFrame) -> DataFrame:
        return take_first_rows(catalog.toDF("code", "label"), ["code"], SAMPLE_SIZE)

    tables = {
        "profile": profiling.column_profile(inputs.tables(*RAW_HISTORIES, *CATALOGS)),
        "value_counts": value_counts(spark, data_dir),
        "catalog_previews": profiling.profile_each_table(
            inputs.tables(*CATALOGS), preview_catalog
        ),
        "history_samples": sample_rows(spark, data_dir),
    }
    with open_output_store(spark, output, "profile").commit() as commit:
        written_tables = commit.replace_all(tables)
    for table, source_tables in [
        ("catalog_previews", CATALOGS),
        ("history_samples", RAW_HISTORIES),
    ]:
        written_tables[table].show(SAMPLE_SIZE * len(source_tables), truncate=40)
    return written_tables["profile"]


def _select_frequent_value_columns(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        name: inputs.table(name).select(*columns)
        for name, columns in FREQUENT_VALUE_COLUMNS.items()
    }

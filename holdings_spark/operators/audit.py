"""Data quality audits of what cleaning changed, dropped or left invalid."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.money import total
from holdings_spark.operators import cleaning
from holdings_spark.operators.repair import (
    corruption_conditions,
    repair,
    filter_repairable_rows,
)
from holdings_spark.relational.joins import broadcast_if_small, union_all
from holdings_spark.schemas import CLIENT_ID, RAW_INTERNATIONAL, RAW_LOCAL

# Maps each repairable raw column to the column that holds its repaired value.
REPAIRED_COLUMN_MAP = {
    CLIENT_ID: "new_id_sistema",
    "ingestion_month": "new_month",
    "ingestion_day": "new_ingestion_day",
    "macroactivo": "new_macroactivo",
    "cod_activo": "new_cod_activo",
    "aba": "new_aba",
    "cod_perfil_riesgo": "new_cod_perfil",
    "cod_banca": "new_cod_banca",
}

# Client id formats: spreadsheet scientific notation (six significant digits) and full precision.
ROUNDED_ID_PATTERN = r"\A[1-9]\.[0-9]{5}E\+[0-9]{2}\z"
FULL_ID_PATTERN = r"\A[1-9][0-9]{6,17}\z"


def reconcile_row_counts(
    raw_local_df: DataFrame, raw_international_df: DataFrame, assets_df: DataFrame
) -> DataFrame:
    """Reconcile raw row counts with dropped, duplicate, rejected, uncatalogued and position rows."""
    local_df = cleaning.type_local(cleaning.clean_local(raw_local_df)).checked
    local_df = _flag_unknown_codes(
        local_df, "new_cod_activo", assets_df.select("cod_activo"), "uncatalogued"
    )
    international_result = cleaning.type_international(
        cleaning.clean_international(raw_international_df)
    )
    return _count_rows_by_stage(
        RAW_LOCAL, raw_local_df, filter_repairable_rows(raw_local_df), local_df
    ).unionByName(
        _count_rows_by_stage(
            RAW_INTERNATIONAL,
            raw_international_df,
            cleaning.filter_well_formed_international(raw_international_df),
            international_result.checked.withColumn("uncatalogued", F.lit(False)),
        )
    )


def count_repair_changes(raw_local_df: DataFrame) -> DataFrame:
    """Count the values that repair changed, filled or left null, per repaired date and column."""
    column_stats_sql = ", ".join(
        f"""struct(
            '{raw_col}' AS column_name,
            count(*) AS n_rows,
            count_if({raw_col} IS DISTINCT FROM {repaired_col}) AS n_changed,
            count_if({raw_col} IS NULL AND {repaired_col} IS NOT NULL) AS n_filled,
            count_if({repaired_col} IS NULL) AS n_null)"""
        for raw_col, repaired_col in REPAIRED_COLUMN_MAP.items()
    )
    by_date = repair(filter_repairable_rows(raw_local_df)).groupBy("fecha")
    counts_df = by_date.agg(F.expr(f"array({column_stats_sql})").alias("cells"))
    return counts_df.select("fecha", F.inline("cells"))


def count_repair_outcomes(raw_local_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Count row outcomes per corruption type after repair, without deduplication or imputation.

    A row with several corruption types counts under its first match in ``corruption_conditions``.
    """
    corruption_labels = [
        F.when(condition, label) for label, condition in corruption_conditions().items()
    ]
    checked_df = cleaning.type_local(
        repair(filter_repairable_rows(raw_local_df))
    ).checked
    is_valid = F.isnull("failed_column")
    return (
        _flag_unknown_codes(
            checked_df, "new_cod_activo", assets_df.select("cod_activo"), "uncatalogued"
        )
        .groupBy(F.coalesce(*corruption_labels, F.lit("none")).alias("damage"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("failed_column").alias("n_rejected"),
            F.count_if(is_valid & F.col("uncatalogued")).alias("n_uncatalogued"),
            F.count_if(is_valid & ~F.col("uncatalogued")).alias("n_positions"),
        )
    )


def find_uncatalogued_rows(local_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    """Return stored peso rows that all views exclude because their asset code is not in the catalog.

    A code recovered from the balance column keeps its ``.0`` suffix. ``likely_code`` is the code
    with that suffix and surrounding spaces removed, or null if it still has no catalog match.
    """
    codes_df = assets_df.select("cod_activo")
    unmatched_df = local_df.join(
        broadcast_if_small(codes_df), "cod_activo", "left_anti"
    )
    normalized_df = unmatched_df.withColumn(
        "tidied", F.regexp_replace(F.trim("cod_activo"), r"\.0+\z", "")
    )
    likely_code_sql = "IF(is_unknown, NULL, tidied) AS likely_code"
    return _flag_unknown_codes(
        normalized_df, "tidied", codes_df, "is_unknown"
    ).selectExpr(
        CLIENT_ID, "fecha", "macroactivo", "cod_activo", "aba", likely_code_sql
    )


def find_unmatched_codes(
    local_df: DataFrame, known_codes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return codes missing from their catalog, with row counts, client counts and total balances.

    Args:
        known_codes: maps each peso history column to check to a one-column DataFrame of valid codes.
    """
    for column, codes_df in known_codes.items():
        local_df = _flag_unknown_codes(local_df, column, codes_df, f"unknown_{column}")
    checks_sql = ", ".join(
        f"struct('{column}' AS column_name, {column} AS code, unknown_{column} AS is_unknown)"
        for column in known_codes
    )
    return (
        local_df.filter(" OR ".join(f"unknown_{column}" for column in known_codes))
        .selectExpr(CLIENT_ID, "aba", "fecha", f"inline(array({checks_sql}))")
        .filter("is_unknown")
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(CLIENT_ID).alias("n_clients"),
            total("aba").alias("aba"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
    )


def find_rounded_id_candidates(*raw_dfs: DataFrame) -> DataFrame:
    """For each rounded id (e.g. 7.00012E+12), find the full ids in the histories that round to it.

    Applying the same rounding to each full id replaces a range join with a group-by.
    """
    client_id = F.col(CLIENT_ID)
    is_full_id = client_id.rlike(FULL_ID_PATTERN)
    id_counts_df = (
        union_all(df.select(CLIENT_ID) for df in raw_dfs).groupBy(CLIENT_ID).count()
    )
    return (
        id_counts_df.filter(is_full_id | client_id.rlike(ROUNDED_ID_PATTERN))
        .select(
            F.when(is_full_id, _to_scientific_notation(client_id))
            .otherwise(client_id)
            .alias("rounded_id"),
            F.when(is_full_id, client_id.try_cast("long")).alias("candidate"),
            F.when(~is_full_id, F.col("count")).alias("rounded_rows"),
        )
        .groupBy("rounded_id")
        .agg(
            F.sum("rounded_rows").alias("n_rows"),
            F.count("candidate").alias("n_candidates"),
            F.min("candidate").alias("min_candidate"),
            F.max("candidate").alias("max_candidate"),
        )
        .filter("n_rows > 0")
    )


def _to_scientific_notation(full_id: Column) -> Column:
    """Round a full id half up to six significant digits, e.g. 9999995 becomes 1.00000E+07."""
    digits = F.floor((F.substring(full_id, 1, 7).try_cast("long") + 5) / 10).cast(
        "string"
    )
    exponent = F.length(full_id) + F.length(digits) - 7
    mantissa = [F.substring(digits, 1, 1), F.substring(digits, 2, 5)]
    return F.format_string("%s.%sE+%02d", *mantissa, exponent)


def _flag_unknown_codes(
    df: DataFrame, column: str, codes_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose code is null or missing from ``codes_df``, a single column of unique codes."""
    lookup_df = broadcast_if_small(codes_df.toDF("_known"))
    joined_df = df.join(lookup_df, F.col(column) == F.col("_known"), "left")
    return joined_df.withColumn(flag_col, F.isnull("_known")).drop("_known")


def _count_rows_by_stage(
    table: str, raw_df: DataFrame, filtered_df: DataFrame, checked_df: DataFrame
) -> DataFrame:
    """Return one row with a history's counts at load, before deduplication and after casting."""
    count_dfs = [
        raw_df.selectExpr("count(*) AS n_raw"),
        filtered_df.selectExpr("count(*) AS n_kept"),
        checked_df.selectExpr(
            "count(failed_column) AS n_rejected",
            "count_if(failed_column IS NULL) AS n_clean",
            "count_if(failed_column IS NULL AND uncatalogued) AS n_uncatalogued",
        ),
    ]
    unioned_df = union_all(count_dfs)
    return unioned_df.selectExpr(
        *(f"sum({c}) AS {c}" for c in unioned_df.columns)
    ).selectExpr(
        f"'{table}' AS tabla",
        "n_raw AS total_registros",
        "n_raw - n_kept AS n_dropped",
        "n_kept - n_rejected - n_clean AS n_repeats",
        "n_rejected",
        "n_clean",
        "n_uncatalogued",
        "n_clean - n_uncatalogued AS n_positions",
    )

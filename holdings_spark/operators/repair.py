"""Repair malformed rows in the raw COP history.

The extracts contain three kinds of corruption, all involving the client ID:

* the ID is split across two columns, shifting all later values one column to the right;
* the ID is concatenated with the asset class, shifting all later values one column to the left;
* the trailing digits of the ID are in the day column.

Misplaced values are detected by format. The heuristics are deliberately simple and can produce
false positives: a balance of 100.5 looks like an asset code. ``operators.audit`` measures the
impact. The repair is a single projection over the raw columns, so it also supports streaming.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.cells import (
    float_spelling,
    nullify_missing_values,
    parse_snapshot_date,
)
from holdings_spark.schemas import CLIENT_ID, RAW_LOCAL, get_column_names

# Known feed values and formats used to detect misplaced values.
RECOGNIZED_CLASSES = ("FICs", "Renta Variable")
ASSET_CODE_PREFIX = "10"
PROFILE_CODE_PREFIX = "14"
MISTYPED_ASSET_CODE = "10007"
INTENDED_ASSET_CODE = "1007"
RETAIL_BANK_CODE = "PN"
MAX_CODE_LENGTH = 6
BANK_CODE_LENGTH = 2
MAX_DAY_LENGTH = 2

CLIENT_AND_DATE_COLUMNS = (
    "new_id_sistema",
    "new_year",
    "new_month",
    "new_ingestion_day",
)
VALUE_COLUMNS = (
    "new_macroactivo",
    "new_cod_activo",
    "new_aba",
    "new_cod_perfil",
    "new_cod_banca",
)
REPAIRED_COLUMNS = (*CLIENT_AND_DATE_COLUMNS, *VALUE_COLUMNS)


def normalize(raw_df: DataFrame) -> DataFrame:
    """Convert missing values to null and format balances as floats, as the length checks expect."""
    normalized = nullify_missing_values(raw_df, get_column_names(RAW_LOCAL))
    return normalized.withColumn("aba", float_spelling(F.col("aba")))


def filter_repairable_rows(raw_df: DataFrame) -> DataFrame:
    """Normalize rows and drop those without a client ID, which cannot be attributed."""
    return normalize(raw_df).filter(F.col(CLIENT_ID).isNotNull())


def repair(rows: DataFrame) -> DataFrame:
    """Add all repaired columns and ``fecha`` to repairable rows, keeping the original columns."""
    return repair_shifted_values(repair_date(repair_client_id(rows)))


def repair_client_id(rows: DataFrame) -> DataFrame:
    """Reconstruct the client ID from its fragments."""
    conditions = corruption_conditions()
    id_prefix = F.when(
        conditions["glued_id"], F.regexp_extract(CLIENT_ID, r"\A[0-9]+", 0)
    )
    id_parts = [
        id_prefix.otherwise(F.col(CLIENT_ID)),
        F.when(conditions["id_in_day"], F.col("ingestion_day")),
        F.when(conditions["split_id"], F.col("macroactivo")),
    ]
    return rows.withColumn("new_id_sistema", F.concat_ws("", *id_parts))


def corruption_conditions() -> dict[str, Column]:
    """Return the predicate that detects each kind of corruption."""
    client_id = F.col(CLIENT_ID)
    return {
        "split_id": F.col("macroactivo").rlike(r"\A[0-9]{6,}+\z"),
        "glued_id": client_id.rlike(r"\A[0-9][^A-Za-z]*+[A-Za-z]")
        & ~client_id.rlike(r"[Ee]\+"),
        "id_in_day": F.length("ingestion_day") > MAX_DAY_LENGTH,
    }


def repair_date(rows: DataFrame) -> DataFrame:
    """Reconstruct the snapshot date, defaulting a missing or overwritten day to 1."""
    day = F.col("ingestion_day")
    repaired = coalesce_candidates(
        rows,
        {
            "new_year": ["ingestion_year"],
            "new_month": ["ingestion_month", "month"],
            "new_ingestion_day": [
                F.when(F.length(day) <= MAX_DAY_LENGTH, day),
                F.lit("1"),
            ],
        },
    )
    snapshot_date = parse_snapshot_date(
        F.col("new_year"), F.col("new_month"), F.col("new_ingestion_day")
    )
    return repaired.withColumn("fecha", snapshot_date)


def repair_shifted_values(rows: DataFrame) -> DataFrame:
    """Recover asset class, asset code, balance, profile and bank, trying adjacent columns first."""
    asset_code = F.col("cod_activo")
    balance = F.col("aba")
    profile_code = F.col("cod_perfil_riesgo")
    bank_code = F.col("cod_banca")
    class_suffix = F.regexp_extract(
        CLIENT_ID, rf"\A[0-9]++({'|'.join(RECOGNIZED_CLASSES)})\z", 1
    )
    is_mistyped = (asset_code == MISTYPED_ASSET_CODE) | (
        balance == f"{MISTYPED_ASSET_CODE}.0"
    )
    return coalesce_candidates(
        rows,
        {
            "new_macroactivo": [
                F.nullif(class_suffix, F.lit("")),
                F.when(asset_code.isin(*RECOGNIZED_CLASSES), asset_code),
                "macroactivo",
            ],
            "new_cod_activo": [
                _code_or_null(F.col("macroactivo"), ASSET_CODE_PREFIX),
                _code_or_null(balance, ASSET_CODE_PREFIX),
                F.when(is_mistyped, INTENDED_ASSET_CODE),
                asset_code,
            ],
            "new_aba": [
                F.when(
                    _too_long_for_code(asset_code) & asset_code.rlike(r"\A[0-9.]++\z"),
                    asset_code,
                ),
                F.when(_too_long_for_code(profile_code), profile_code),
                balance,
            ],
            "new_cod_perfil": [
                # "" is later imputed from the client's rows but, unlike null, is never defaulted.
                F.when(profile_code == RETAIL_BANK_CODE, ""),
                F.when(bank_code.startswith(PROFILE_CODE_PREFIX), bank_code),
                _code_or_null(balance, PROFILE_CODE_PREFIX),
                profile_code,
            ],
            "new_cod_banca": [
                _bank_code_or_null(F.col("year")),
                _bank_code_or_null(profile_code),
                bank_code,
            ],
        },
    )


def coalesce_candidates(
    rows: DataFrame, candidates: Mapping[str, Sequence[Column | str]]
) -> DataFrame:
    """Add each named column using its first non-null candidate."""
    return rows.withColumns(
        {name: F.coalesce(*values) for name, values in candidates.items()}
    )


def _too_long_for_code(column: Column) -> Column:
    return F.length(column) > MAX_CODE_LENGTH


def _code_or_null(column: Column, prefix: str) -> Column:
    return F.when(column.startswith(prefix) & ~_too_long_for_code(column), column)


def _bank_code_or_null(column: Column) -> Column:
    return F.when(F.length(column) == BANK_CODE_LENGTH, column)

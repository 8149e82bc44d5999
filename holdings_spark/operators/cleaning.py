"""Cleaning pipelines that turn each raw history into a typed table. Step order matters.

Pesos: normalize, drop rows without a client, deduplicate, repair, impute, cast.
Dollars: normalize, drop rows with shifted columns, deduplicate, fill missing symbols, cast.

Deduplication compares values before repair and casting, so two lots that only become identical
afterwards are both retained.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.cells import nullify_missing_values
from holdings_spark.operators import casting
from holdings_spark.operators.impute import HOLDING_KEY, impute
from holdings_spark.operators.repair import repair, filter_repairable_rows
from holdings_spark.relational.buckets import (
    BUCKET_KEY,
    distinct_cells,
    deduplicate_into_buckets,
)
from holdings_spark.schemas import (
    CLIENT_ID,
    DATE_PART_COLUMNS,
    DOLLARS,
    INTERNATIONAL,
    LOCAL,
    MONEY,
    PESOS,
    QUANTITY,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
    get_column_names,
)

# Default symbol for dollar securities, and the date pattern that identifies a shifted coupon field.
UNKNOWN_SYMBOL = "Desconocido"
DATE_IN_COUPON = "[0-9]/[0-9]{2}/[0-9]{4}"

# Projection that builds the typed peso history from the repaired and converted columns.
_LOCAL_COLUMNS = (
    "new_year AS ingestion_year",
    "new_month AS ingestion_month",
    "new_ingestion_day AS ingestion_day",
    CLIENT_ID,
    "new_macroactivo AS macroactivo",
    "new_cod_activo AS cod_activo",
    "aba",
    "new_cod_perfil AS cod_perfil",
    "new_cod_banca AS cod_banca",
    "new_year AS year",
    "new_month AS month",
    "fecha",
)

# Deduplication is pluggable because streaming uses its own implementation.
DeduplicateFn = Callable[[DataFrame], DataFrame]


class Feed(NamedTuple):
    """Table names and transformations for each stage of one currency's history."""

    currency: str
    amount: str
    raw_table: str
    clean_table: str
    table: str
    rejects_table: str
    clean: Callable[[DataFrame], DataFrame]
    to_types: Callable[[DataFrame], casting.ConversionResult]
    columns: Sequence[str]

    def annotated(self, raw: DataFrame) -> DataFrame:
        """Return the clean table with each row's conversion results in internal columns."""
        return self.to_types(self.clean(raw)).annotated

    def typed_tables(self, annotated_df: DataFrame) -> dict[str, DataFrame]:
        """Split the annotated clean table into accepted and rejected rows, keyed by table name."""
        result = casting.ConversionResult(annotated_df, self.columns)
        return {self.table: result.accepted, self.rejects_table: result.rejects}


def prepare_local_for_dedup(raw: DataFrame) -> DataFrame:
    """Normalize repairable peso rows and fill in missing months before deduplication."""
    month = F.coalesce("ingestion_month", "month")
    return filter_repairable_rows(raw).withColumn("ingestion_month", month)


def deduplicate_and_repair_local(
    raw: DataFrame, deduplicate: DeduplicateFn = distinct_cells
) -> DataFrame:
    """Deduplicate peso rows and add the repaired columns alongside the raw ones."""
    return repair(deduplicate(prepare_local_for_dedup(raw)))


def clean_local(raw: DataFrame, overwrite: bool = True) -> DataFrame:
    """Deduplicate, repair and impute the peso history, leaving values as strings."""
    # Only raw columns and keys are stored. Repair is a projection and is cheaper to recompute.
    deduplicated_df = deduplicate_into_buckets(
        prepare_local_for_dedup(raw), repair, HOLDING_KEY, skewed=CLIENT_ID
    )
    return impute(repair(deduplicated_df).drop("fecha"), overwrite).drop(BUCKET_KEY)


def type_local(clean: DataFrame) -> casting.ConversionResult:
    """Cast repaired peso rows. Client id and date are required; the balance is nullable."""
    conversions = [
        casting.whole_number_conversion(CLIENT_ID, "new_id_sistema"),
        casting.snapshot_date_conversion(
            "fecha", "new_year", "new_month", "new_ingestion_day"
        ),
        casting.decimal_conversion("aba", "new_aba", MONEY),
    ]
    return casting.ConversionResult(
        casting.apply_conversions(clean, conversions), _LOCAL_COLUMNS
    )


def filter_well_formed_international(raw: DataFrame) -> DataFrame:
    """Normalize dollar rows and drop those whose last field, the coupon, is null or holds a date.

    A name split across fields shifts the maturity date there, and a truncated line leaves it null.
    """
    normalized_df = nullify_missing_values(raw, get_column_names(RAW_INTERNATIONAL))
    return normalized_df.filter(~F.col("tasa_cupon").rlike(DATE_IN_COUPON))


def clean_international(
    raw: DataFrame, deduplicate: DeduplicateFn = distinct_cells
) -> DataFrame:
    """Drop malformed and duplicate dollar rows and fill missing symbols, leaving values as strings."""
    return deduplicate(filter_well_formed_international(raw)).fillna(
        {"simbol": UNKNOWN_SYMBOL}
    )


def type_international(clean: DataFrame) -> casting.ConversionResult:
    """Cast clean dollar rows. Client id and date are required; other columns are nullable."""
    conversions = [
        casting.whole_number_conversion(CLIENT_ID, CLIENT_ID),
        casting.snapshot_date_conversion("fecha", *DATE_PART_COLUMNS),
        casting.decimal_conversion("cantidad", "cantidad", QUANTITY),
        casting.decimal_conversion("valor_mercado", "valor_mercado", MONEY),
        casting.month_first_date_conversion("fecha_vencimiento", "fecha_vencimiento"),
        casting.decimal_conversion("tasa_cupon", "tasa_cupon", QUANTITY),
    ]
    return casting.ConversionResult(
        casting.apply_conversions(clean, conversions), get_column_names(INTERNATIONAL)
    )


def find_local_rejects(raw: DataFrame) -> DataFrame:
    """Return peso rows that fail casting. Skips imputation and shuffles only the rejected rows."""
    return type_local(
        repair(prepare_local_for_dedup(raw)).drop("fecha")
    ).rejects.distinct()


def find_international_rejects(raw: DataFrame) -> DataFrame:
    """Return dollar rows that fail casting. Shuffles only the rejected rows."""
    rejects_df = type_international(filter_well_formed_international(raw)).rejects
    return rejects_df.distinct().fillna({"simbol": UNKNOWN_SYMBOL})


def reject_reasons(
    local_rejects_df: DataFrame, international_rejects_df: DataFrame
) -> DataFrame:
    """Union both histories' rejects, reporting the currency, client, failed column and its text."""

    def select_reasons(
        rejects_df: DataFrame, currency: str, client_col: str
    ) -> DataFrame:
        id_cols = [
            F.lit(currency).alias("moneda"),
            F.col(client_col).alias("client_text"),
        ]
        return rejects_df.select(*id_cols, "failed_column", "failed_text")

    local_reasons_df = select_reasons(local_rejects_df, PESOS, "new_id_sistema")
    return local_reasons_df.unionByName(
        select_reasons(international_rejects_df, DOLLARS, CLIENT_ID)
    )


PESO_FEED = Feed(
    currency=PESOS,
    amount="aba",
    raw_table=RAW_LOCAL,
    clean_table="limpio_cop",
    table=LOCAL,
    rejects_table="rechazos_cop",
    clean=clean_local,
    to_types=type_local,
    columns=_LOCAL_COLUMNS,
)
DOLLAR_FEED = Feed(
    currency=DOLLARS,
    amount="valor_mercado",
    raw_table=RAW_INTERNATIONAL,
    clean_table="limpio_usd",
    table=INTERNATIONAL,
    rejects_table="rechazos_usd",
    clean=clean_international,
    to_types=type_international,
    columns=get_column_names(INTERNATIONAL),
)
FEEDS = (PESO_FEED, DOLLAR_FEED)

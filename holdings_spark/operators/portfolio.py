"""Combine COP and USD holdings into a single positions table.

A position is one lot held by one client on one snapshot date. No currency conversion is applied:
metrics that cover both currencies add COP and USD amounts as they are.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.cells import date_literal
from holdings_spark.relational.groups import with_row_number
from holdings_spark.relational.joins import broadcast_if_small, union_all
from holdings_spark.schemas import CLIENT_ID, DATE_PART_COLUMNS, DOLLARS, PESOS

_HOLDING_COLUMNS = (
    CLIENT_ID,
    "cod_activo",
    "nombre_activo",
    "macroactivo",
    "valor",
    "moneda",
)
_DATE_COLUMNS = (*DATE_PART_COLUMNS, "fecha")

SHARED_COLUMNS = (*_HOLDING_COLUMNS, "perfil_riesgo", "banca", *_DATE_COLUMNS)
LOCAL_COLUMNS = (
    *_HOLDING_COLUMNS,
    "cod_perfil",
    "perfil_riesgo",
    "cod_banca",
    "banca",
    *_DATE_COLUMNS,
)
PESO_ONLY_COLUMNS = ("macroactivo", "perfil_riesgo", "banca")


def local_positions(local: DataFrame, assets: DataFrame) -> DataFrame:
    """Join COP rows to their asset names, dropping rows whose code is not in the catalog."""
    return local.join(broadcast_if_small(assets), "cod_activo").selectExpr(
        CLIENT_ID,
        "cod_activo",
        "activo AS nombre_activo",
        "macroactivo",
        "aba AS valor",
        f"'{PESOS}' AS moneda",
        "cod_perfil",
        "cod_banca",
        *_DATE_COLUMNS,
    )


def international_positions(international: DataFrame) -> DataFrame:
    """Map USD rows to the shared schema. Their feed has no asset class, risk profile or bank."""
    null_columns = dict.fromkeys(PESO_ONLY_COLUMNS, F.lit(None).cast("string"))
    return (
        international.withColumnsRenamed(
            {"simbol": "cod_activo", "valor_mercado": "valor"}
        )
        .withColumns({"moneda": F.lit(DOLLARS), **null_columns})
        .selectExpr(*SHARED_COLUMNS)
    )


def all_positions(
    local: DataFrame, international: DataFrame, assets: DataFrame
) -> DataFrame:
    """Union COP and USD positions for all dates, leaving risk profile and bank as codes."""
    usd_positions = international_positions(international).drop(
        "perfil_riesgo", "banca"
    )
    return union_all([local_positions(local, assets), usd_positions])


def with_profile(positions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the risk profile label, or null for an unknown code."""
    profile_lookup = broadcast_if_small(
        profiles.withColumnRenamed("cod_perfil_riesgo", "cod_perfil")
    )
    return positions.join(profile_lookup, "cod_perfil", "left")


def with_bank(positions: DataFrame, banks: DataFrame) -> DataFrame:
    """Add the banking segment label, or null for an unknown code."""
    return positions.join(broadcast_if_small(banks), "cod_banca", "left")


def current_positions(positions: DataFrame) -> DataFrame:
    """Filter to the latest snapshot date, pruning partitions and row groups at runtime."""
    return positions.filter(F.col("fecha") == latest_position_date(positions))


def latest_position_date(positions: DataFrame) -> Column:
    """Return the latest position date across all clients and both currencies.

    Every USD row is a valid position, so COP rows before the latest USD date do not need to be
    scanned or joined to the catalog.
    """
    usd_positions = positions.filter(F.col("moneda") == DOLLARS)
    return latest_date(positions.filter(F.col("fecha") >= latest_date(usd_positions)))


def latest_date(df: DataFrame) -> Column:
    """Return the latest ``fecha`` as a scalar subquery, or ``date.min`` for an empty table."""
    return df.selectExpr(f"nvl(max(fecha), DATE '{date.min}')").scalar()


def filter_positions(
    positions: DataFrame,
    clients: Collection[int] | None = None,
    start: date | None = None,
    end: date | None = None,
    currency: str | None = None,
) -> DataFrame:
    """Filter positions by client, inclusive date range and currency; None disables a filter."""
    if clients is not None:
        positions = positions.filter(F.col(CLIENT_ID).isin(list(clients)))
    if start is not None:
        positions = positions.filter(F.col("fecha") >= date_literal(start))
    if end is not None:
        positions = positions.filter(F.col("fecha") <= date_literal(end))
    if currency is not None:
        positions = positions.filter(F.col("moneda") == currency)
    return positions


def find_client_with_most_positions(positions: DataFrame) -> DataFrame:
    """Return the client with the most positions, if any, breaking ties by lowest ID."""
    position_counts = positions.groupBy(CLIENT_ID).count()
    return (
        position_counts.orderBy(F.desc("count"), CLIENT_ID).limit(1).select(CLIENT_ID)
    )


def filter_to_client_with_most_positions(positions: DataFrame) -> DataFrame:
    """Filter positions to the client returned by ``find_client_with_most_positions``."""
    return positions.filter(
        F.col(CLIENT_ID) == find_client_with_most_positions(positions).scalar()
    )


def client_list(positions: DataFrame) -> DataFrame:
    """Return the distinct clients, numbered by ascending ID."""
    return with_row_number(
        positions.select(CLIENT_ID).distinct(), by=[], order=[CLIENT_ID]
    )


def snapshot_dates(positions: DataFrame) -> DataFrame:
    """List snapshot dates in order, with position counts per currency and the overall date range."""
    daily_counts = positions.groupBy("fecha").agg(
        F.count_if(F.col("moneda") == PESOS).alias("cop_rows"),
        F.count_if(F.col("moneda") == DOLLARS).alias("usd_rows"),
    )
    # The array stays small: at most one entry per calendar day, regardless of position count.
    sorted_dates = daily_counts.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("dates")
    )
    return sorted_dates.selectExpr(
        "get(dates, 0).fecha AS min_fecha",
        "try_element_at(dates, -1).fecha AS max_fecha",
        "posexplode(dates) AS (earlier, day)",
    ).selectExpr(
        "day.fecha",
        "earlier + 1 AS place",
        "min_fecha",
        "max_fecha",
        "day.cop_rows",
        "day.usd_rows",
    )

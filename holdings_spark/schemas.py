"""Names and schemas of the tables that the jobs read and write."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CLIENT_ID = "id_sistema_cliente"
DATE_PART_COLUMNS = ("ingestion_year", "ingestion_month", "ingestion_day")

PESOS = "COP"
DOLLARS = "USD"

MONEY = DecimalType(20, 4)
MONEY_TOTAL = DecimalType(38, 4)
QUANTITY = DecimalType(24, 8)

RAW_LOCAL = "historico_macroactivos"
RAW_INTERNATIONAL = "historico_internacional"
LOCAL = "posiciones_cop"
INTERNATIONAL = "posiciones_usd"
PROFILES = "cat_perfil_riesgo"
ASSETS = "catalogo_activos"
BANKS = "catalogo_banca"
SEGMENTS = "cliente_segmento"
EXTRACT_LINES = "extracto_lineas"

RAW_HISTORIES = (RAW_LOCAL, RAW_INTERNATIONAL)

# Tables partitioned by snapshot date.
DATED_TABLES = (LOCAL, INTERNATIONAL)


class CatalogColumns(NamedTuple):
    """Column names of a code-to-label lookup table."""

    code: str
    label: str


CATALOGS = {
    PROFILES: CatalogColumns("cod_perfil_riesgo", "perfil_riesgo"),
    ASSETS: CatalogColumns("cod_activo", "activo"),
    BANKS: CatalogColumns("cod_banca", "banca"),
}

# Maps each of the five CSV files in a delivery to its target table.
EXTRACT_FILES = {
    "cat_perfil_riesgo.csv": PROFILES,
    "catalogo_activos.csv": ASSETS,
    "catalogo_banca.csv": BANKS,
    "historico_aba_macroactivos.csv": RAW_LOCAL,
    "historico_aba_usd_internacional.csv": RAW_INTERNATIONAL,
}
FILE_BY_TABLE = {table: file for file, table in EXTRACT_FILES.items()}
CATALOG_FILES = tuple(FILE_BY_TABLE[table] for table in CATALOGS)

# Offices export this file as Latin-1, and all others as UTF-8.
LATIN_1_FILE = FILE_BY_TABLE[ASSETS]


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from names or (name, type) pairs. The type defaults to string."""
    fields = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(name, data_type) for name, data_type in fields])


SCHEMAS = {
    RAW_LOCAL: _build_schema(
        *DATE_PART_COLUMNS,
        CLIENT_ID,
        "macroactivo",
        "cod_activo",
        "aba",
        "cod_perfil_riesgo",
        "cod_banca",
        "year",
        "month",
    ),
    RAW_INTERNATIONAL: _build_schema(
        *DATE_PART_COLUMNS,
        CLIENT_ID,
        "simbol",
        "cusip",
        "isin",
        "nombre_activo",
        "cantidad",
        "valor_mercado",
        "fecha_vencimiento",
        "tasa_cupon",
    ),
    LOCAL: _build_schema(
        *DATE_PART_COLUMNS,
        (CLIENT_ID, LongType()),
        "macroactivo",
        "cod_activo",
        ("aba", MONEY),
        "cod_perfil",
        "cod_banca",
        "year",
        "month",
        ("fecha", DateType()),
    ),
    INTERNATIONAL: _build_schema(
        *DATE_PART_COLUMNS,
        (CLIENT_ID, LongType()),
        "simbol",
        "cusip",
        "isin",
        "nombre_activo",
        ("cantidad", QUANTITY),
        ("valor_mercado", MONEY),
        ("fecha_vencimiento", DateType()),
        ("tasa_cupon", QUANTITY),
        ("fecha", DateType()),
    ),
    SEGMENTS: _build_schema(
        (CLIENT_ID, LongType()),
        ("segmento", IntegerType()),
        ("aum_total", DoubleType()),
        ("num_activos", IntegerType()),
        ("pct_mayor_posicion", DoubleType()),
        ("pct_exposicion_usd", DoubleType()),
    ),
    EXTRACT_LINES: _build_schema(
        ("id_entrega", LongType()),
        "archivo",
        ("num_linea", LongType()),
        ("contenido", BinaryType()),
    ),
    **{table: _build_schema(*catalog) for table, catalog in CATALOGS.items()},
}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return SCHEMAS[table].fieldNames()


def build_empty_query(schema: StructType) -> str:
    """Build a SQL query that returns an empty result with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"

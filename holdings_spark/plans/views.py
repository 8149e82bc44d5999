"""The eight portfolio views, exposed as DataFrames and SQL views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_spark.functions.money import total
from holdings_spark.operators import metrics
from holdings_spark.operators.portfolio import (
    LOCAL_COLUMNS,
    PESO_ONLY_COLUMNS,
    SHARED_COLUMNS,
)
from holdings_spark.plans.workspace import Inputs
from holdings_spark.relational.joins import union_all
from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CLIENT_ID,
    DOLLARS,
    INTERNATIONAL,
    LOCAL,
    PESOS,
    PROFILES,
)

LOCAL_VIEW = "vw_portafolio_local"
INTERNATIONAL_VIEW = "vw_portafolio_internacional"
TOTAL_VIEW = "vw_portafolio_total"
CURRENT_VIEW = "vw_portafolio_actual"
SUMMARY_VIEW = "vw_resumen_cliente"
COMPOSITION_VIEW = "vw_composicion_activos"
PERCENT_VIEW = "vw_composicion_pct"
METRICS_VIEW = "vw_metricas_cliente"

# Maps each view to its monetary amount column.
VIEWS = {
    LOCAL_VIEW: "valor",
    INTERNATIONAL_VIEW: "valor",
    TOTAL_VIEW: "valor",
    CURRENT_VIEW: "valor",
    SUMMARY_VIEW: "total_portafolio",
    COMPOSITION_VIEW: "valor",
    PERCENT_VIEW: "valor",
    METRICS_VIEW: "aum_total",
}

# Adviser query: summarize high-AUM clients whose holdings in a currency are mostly in one asset.
CONCENTRATION_SQL = """
    SELECT client.banca, client.perfil_riesgo, holding.moneda,
           count(DISTINCT id_sistema_cliente) AS n_clients,
           sum(holding.valor) AS valor
    FROM vw_composicion_pct AS holding
    JOIN vw_metricas_cliente AS client USING (id_sistema_cliente)
    WHERE holding.pct_portafolio >= :min_share AND client.aum_total >= :min_aum
    GROUP BY ALL
"""
CONCENTRATION_PARAMETERS = {"min_share": 60, "min_aum": 100_000}


def portfolio_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return COP positions with their asset name, risk profile and banking segment."""
    inputs = Inputs(spark, data_dir)
    return inputs.labelled(inputs.local_positions()).selectExpr(*LOCAL_COLUMNS)


def portfolio_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD positions in the schema shared with COP positions."""
    return Inputs(spark, data_dir).international_positions()


def portfolio_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return COP and USD positions for all dates."""
    inputs = Inputs(spark, data_dir)
    return inputs.labelled(inputs.positions()).selectExpr(*SHARED_COLUMNS)


def portfolio_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions on the latest date, omitting clients or currencies with no rows that day."""
    inputs = Inputs(spark, data_dir)
    return inputs.labelled(inputs.current_positions()).selectExpr(*SHARED_COLUMNS)


def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's current asset count and total value per currency."""
    return metrics.client_summary(Inputs(spark, data_dir).current_positions())


def asset_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's current value by currency, asset class and asset."""
    return metrics.asset_composition(Inputs(spark, data_dir).current_positions())


def composition_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's percentage of the client's current holdings in that currency."""
    return metrics.composition_pct(asset_composition(spark, data_dir))


def client_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's current AUM, concentration and USD exposure."""
    inputs = Inputs(spark, data_dir)
    return metrics.client_metrics(inputs.labelled(inputs.current_positions()))


def build_summary_views(current_positions: DataFrame) -> dict[str, DataFrame]:
    """Build the four summary views of the current positions, keyed by view name."""
    composition = metrics.asset_composition(current_positions)
    return {
        SUMMARY_VIEW: metrics.client_summary(current_positions),
        COMPOSITION_VIEW: composition,
        PERCENT_VIEW: metrics.composition_pct(composition),
        METRICS_VIEW: metrics.client_metrics(current_positions),
    }


def publish_views(spark: SparkSession, data_dir: str) -> None:
    """Create or replace the session's temporary portfolio views without evaluating them."""
    current_positions = portfolio_current(spark, data_dir)
    views = {
        LOCAL_VIEW: portfolio_local(spark, data_dir),
        INTERNATIONAL_VIEW: portfolio_international(spark, data_dir),
        TOTAL_VIEW: portfolio_total(spark, data_dir),
        CURRENT_VIEW: current_positions,
        **build_summary_views(current_positions),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def define_history_views(spark: SparkSession, tables: str, views: str) -> None:
    """Create the three full-history views in database ``views``, reading from database ``tables``.

    Only views defined in SQL are visible to other sessions, and these are too large to materialize.
    """
    shared_columns = ", ".join(SHARED_COLUMNS)
    definitions = {
        LOCAL_VIEW: f"""
            FROM `{tables}`.{LOCAL}
            |> JOIN `{tables}`.{ASSETS} USING (cod_activo)
            |> LEFT JOIN `{tables}`.{PROFILES} ON cod_perfil = cod_perfil_riesgo
            |> LEFT JOIN `{tables}`.{BANKS} USING (cod_banca)
            |> EXTEND activo AS nombre_activo, aba AS valor, '{PESOS}' AS moneda
            |> SELECT {", ".join(LOCAL_COLUMNS)}""",
        INTERNATIONAL_VIEW: f"""
            FROM `{tables}`.{INTERNATIONAL}
            |> EXTEND simbol AS cod_activo, valor_mercado AS valor, '{DOLLARS}' AS moneda
            |> EXTEND {", ".join(f"string(NULL) AS {column}" for column in PESO_ONLY_COLUMNS)}
            |> SELECT {shared_columns}""",
        TOTAL_VIEW: f"""
            SELECT {shared_columns} FROM `{views}`.{LOCAL_VIEW}
            UNION ALL TABLE `{views}`.{INTERNATIONAL_VIEW}""",
    }
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{views}`.{name} AS {definition}")


def publish_portfolio_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and return control totals for each: row count, client count and amount."""
    publish_views(spark, data_dir)
    rows = union_all(
        spark.table(name).selectExpr(
            f"'{name}' AS view_name", CLIENT_ID, f"{amount_col} AS amount"
        )
        for name, amount_col in VIEWS.items()
    )
    # Placeholder rows with a null client ID keep empty views in the result.
    placeholders = spark.range(1).select(
        F.explode(F.lit(list(VIEWS))).alias("view_name")
    )
    return (
        union_all([rows, placeholders])
        .groupBy("view_name")
        .agg(
            F.count(CLIENT_ID).alias("n_rows"),
            F.count_distinct(CLIENT_ID).alias("n_clients"),
            total("amount").alias("total"),
        )
    )


def query_published_views(
    spark: SparkSession,
    data_dir: str,
    sql: str = CONCENTRATION_SQL,
    parameters: Mapping[str, Any] = CONCENTRATION_PARAMETERS,
) -> DataFrame:
    """Run a SQL query against the views. ``:name`` parameters are bound, never interpolated."""
    publish_views(spark, data_dir)
    return spark.sql(sql, args=dict(parameters))

"""Client report panels. Each is keyed by client, so a single job covers all clients.

Panels aggregate over every input snapshot: a lot held on ten dates is counted ten times. For a
point-in-time value, filter positions with the same start and end date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.money import (
    format_money,
    zero_if_null,
    percent,
    total,
    sum_or_zero,
)
from holdings_spark.operators.metrics import client_metrics
from holdings_spark.relational.groups import (
    with_row_number,
    top_n_per_group,
    with_group_total,
)
from holdings_spark.relational.joins import union_all
from holdings_spark.schemas import CLIENT_ID, DOLLARS, PESOS

# Display placeholders for a missing asset class and for any other missing label.
UNCLASSIFIED = "Sin clasificar"
NO_LABEL = "—"

TOP_ASSETS = 5

# Headline metrics shown as dashboard cards, in display order.
CARD_COLUMNS = ("aum_cop_text", "aum_usd_text", "n_activos", "perfil_riesgo", "banca")


def aggregate_holdings(positions: DataFrame) -> DataFrame:
    """Pre-aggregate lots to a grain from which every panel can be built."""
    asset_cols = ["moneda", "cod_activo", "nombre_activo", "macroactivo"]
    return positions.groupBy(CLIENT_ID, *asset_cols, "cod_perfil", "cod_banca").agg(
        total("valor").alias("valor"),
        F.max("valor").alias("largest_lot"),
        F.count("*").alias("n_lots"),
    )


def compute_headline_metrics(labelled_holdings: DataFrame) -> DataFrame:
    """Compute each client's totals, concentration, USD share, profile and bank, filling nulls."""

    def label_or_placeholder(label_col: str) -> Column:
        return F.coalesce(F.nullif(label_col, F.lit("")), F.lit(NO_LABEL)).alias(
            label_col
        )

    metrics = client_metrics(labelled_holdings, "n_lots", "largest_lot").select(
        CLIENT_ID,
        *(
            zero_if_null(amount).alias(amount)
            for amount in ("aum_cop", "aum_usd", "aum_total")
        ),
        F.col("num_activos").alias("n_activos"),
        zero_if_null("pct_mayor_posicion").alias("pct_mayor_posicion"),
        zero_if_null("pct_exposicion_usd").alias("pct_usd"),
        label_or_placeholder("perfil_riesgo"),
        label_or_placeholder("banca"),
    )
    return metrics.withColumns(
        {
            f"{amount}_text": format_money(amount, decimals=0)
            for amount in ("aum_cop", "aum_usd")
        }
    )


def class_share(positions: DataFrame) -> DataFrame:
    """Compute each client's COP value and percentage share by asset class."""
    cop_positions = positions.filter(F.col("moneda") == PESOS).fillna(
        {"macroactivo": UNCLASSIFIED}
    )
    class_values = cop_positions.groupBy(CLIENT_ID, "macroactivo").agg(
        sum_or_zero("valor").alias("valor")
    )
    with_totals = with_group_total(class_values, [CLIENT_ID], "valor", "whole")
    return with_totals.withColumn("pct", percent("valor", "whole")).drop("whole")


def usd_holdings(positions: DataFrame) -> DataFrame:
    """Sum each client's USD value by asset name and rank in ascending order."""
    usd_positions = positions.filter(F.col("moneda") == DOLLARS)
    assets = usd_positions.groupBy(CLIENT_ID, "nombre_activo").agg(
        sum_or_zero("valor").alias("valor")
    )
    ranked = with_row_number(
        assets, [CLIENT_ID], ["valor", F.asc_nulls_last("nombre_activo")]
    )
    return ranked.selectExpr(CLIENT_ID, "int(place) AS place", "nombre_activo", "valor")


def top_local_assets(positions: DataFrame, n: int = TOP_ASSETS) -> DataFrame:
    """Return each client's ``n`` largest COP assets, with numeric and formatted values."""
    assets = (
        positions.filter(F.col("moneda") == PESOS)
        .groupBy(CLIENT_ID, "cod_activo", "nombre_activo", "macroactivo")
        .agg(total("valor").alias("valor_total"))
    )
    order = [
        F.desc_nulls_last("valor_total"),
        "cod_activo",
        F.asc_nulls_last("macroactivo"),
    ]
    return top_n_per_group(assets, [CLIENT_ID], order, n).select(
        CLIENT_ID,
        "place",
        "cod_activo",
        "nombre_activo",
        F.coalesce("macroactivo", F.lit(NO_LABEL)).alias("macroactivo"),
        "valor_total",
        format_money("valor_total", decimals=2).alias("valor_text"),
    )


def build_dashboard(labelled_holdings: DataFrame) -> DataFrame:
    """Union all panels for a single client, with one row per ``panel`` and ``place``."""
    card_stack_args = ", ".join(
        f"{n}, '{card}', string({card})" for n, card in enumerate(CARD_COLUMNS, start=1)
    )
    class_rank_sql = (
        f"row_number() OVER (PARTITION BY {CLIENT_ID} ORDER BY macroactivo) AS place"
    )
    column_renames = {
        "nombre_activo": "label",
        "valor_total": "valor",
        "valor_text": "shown",
    }
    panels = {
        "cards": compute_headline_metrics(labelled_holdings).selectExpr(
            f"stack({len(CARD_COLUMNS)}, {card_stack_args}) AS (place, label, shown)"
        ),
        "classes": class_share(labelled_holdings).selectExpr("*", class_rank_sql),
        "usd": usd_holdings(labelled_holdings).withColumnsRenamed(column_renames),
        "top": top_local_assets(labelled_holdings).withColumnsRenamed(column_renames),
    }
    dashboard = union_all(
        panel.withColumn("panel", F.lit(name)) for name, panel in panels.items()
    )
    return dashboard.select(
        "panel", "place", "label", "cod_activo", "macroactivo", "valor", "pct", "shown"
    )

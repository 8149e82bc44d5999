"""Book-level aggregations by banking segment, asset, security and maturity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.functions.money import percent, total, sum_or_zero
from holdings_spark.operators.portfolio import latest_date
from holdings_spark.relational.components import connected_components
from holdings_spark.relational.groups import (
    mode_per_group,
    top_n_per_group,
    with_group_total,
)
from holdings_spark.relational.joins import join_lookup, join_null_safe
from holdings_spark.schemas import CLIENT_ID, DOLLARS, PESOS
from holdings_spark.sources.scratch import checkpoint

TOP_CLIENTS = 10


def aggregate_by_bank_and_profile(labelled_positions_df: DataFrame) -> DataFrame:
    """Aggregate client counts and AUM by each client's most frequent bank and risk profile.

    Includes subtotals and a grand total.
    """
    is_pesos = F.col("moneda") == PESOS
    labels_df = mode_per_group(
        labelled_positions_df.filter(is_pesos), [CLIENT_ID], ["banca", "perfil_riesgo"]
    )
    client_aum_df = labelled_positions_df.groupBy(CLIENT_ID).agg(
        total(F.when(is_pesos, F.col("valor"))).alias("aum_cop"),
        total(F.when(F.col("moneda") == DOLLARS, F.col("valor"))).alias("aum_usd"),
    )
    return (
        client_aum_df.join(labels_df, CLIENT_ID, "left")
        .cube("banca", "perfil_riesgo")
        .agg(
            F.expr("array('both', 'banca', 'perfil', 'total')[grouping_id()]").alias(
                "level"
            ),
            F.count("*").alias("n_clients"),
            sum_or_zero("aum_cop").alias("aum_cop"),
            sum_or_zero("aum_usd").alias("aum_usd"),
        )
        .selectExpr(
            "level", "banca", "perfil_riesgo", "n_clients", "aum_cop", "aum_usd"
        )
    )


def top_clients_by_bank(
    labelled_positions_df: DataFrame, n: int = TOP_CLIENTS
) -> DataFrame:
    """Return the top ``n`` clients per banking segment and currency, with their share of its value."""
    banks_df = mode_per_group(
        labelled_positions_df.filter(F.col("moneda") == PESOS), [CLIENT_ID], ["banca"]
    )
    by_client_currency = labelled_positions_df.groupBy(CLIENT_ID, "moneda")
    clients_df = by_client_currency.agg(sum_or_zero("valor").alias("valor")).join(
        banks_df, CLIENT_ID, "left"
    )

    group_cols = ["banca", "moneda"]
    top_clients_df = top_n_per_group(
        clients_df, group_cols, [F.desc("valor"), CLIENT_ID], n
    )
    totals_df = clients_df.groupBy(group_cols).agg(total("valor").alias("whole"))
    return join_null_safe(top_clients_df, totals_df, group_cols, "inner").select(
        *group_cols, "place", CLIENT_ID, "valor", percent("valor", "whole").alias("pct")
    )


def asset_ownership(positions_df: DataFrame) -> DataFrame:
    """Return each asset's holder count, value, top holder's share and share of the currency total."""
    asset_key = ["moneda", "nombre_activo"]
    holdings_df = positions_df.groupBy(*asset_key, CLIENT_ID).agg(
        sum_or_zero("valor").alias("holding")
    )
    # Break ties by lowest id. The bitwise complement reverses the id order without overflow.
    top_holder = F.max(F.struct("holding", F.bitwise_not(CLIENT_ID), CLIENT_ID))
    assets_df = holdings_df.groupBy(asset_key).agg(
        F.count("*").alias("n_holders"),
        total("holding").alias("valor"),
        top_holder[CLIENT_ID].alias("top_client"),
        top_holder["holding"].alias("top_holding"),
    )
    return with_group_total(assets_df, ["moneda"], "valor", "whole").select(
        *asset_key,
        "n_holders",
        "valor",
        "top_client",
        percent("top_holding", "valor").alias("pct_top_client"),
        percent("valor", "whole").alias("pct_currency"),
    )


def maturity_ladder(international_df: DataFrame) -> DataFrame:
    """Aggregate the latest dollar snapshot by client and maturity year, with value-weighted coupons."""
    weight_sql = (
        "IF(valor_mercado > 0 AND tasa_cupon IS NOT NULL, double(valor_mercado), NULL)"
    )
    maturities_df = (
        international_df.filter(F.col("fecha") == latest_date(international_df))
        .filter("fecha_vencimiento IS NOT NULL")
        .groupBy(CLIENT_ID, F.year("fecha_vencimiento").alias("maturity_year"))
        .agg(
            F.count("*").alias("n_positions"),
            sum_or_zero("valor_mercado").alias("valor"),
            F.expr(f"sum({weight_sql} * tasa_cupon) / sum({weight_sql})").alias(
                "coupon"
            ),
            F.min("fecha_vencimiento").alias("first_maturity"),
        )
    )
    running_total = F.sum("valor").over(
        Window.partitionBy(CLIENT_ID).orderBy("maturity_year")
    )
    return maturities_df.withColumn("running_valor", running_total).selectExpr(
        CLIENT_ID,
        "maturity_year",
        "n_positions",
        "valor",
        "running_valor",
        "coupon",
        "first_maturity",
    )


def group_security_identifiers(international_df: DataFrame) -> DataFrame:
    """Group CUSIPs and ISINs by security, linking identifiers that appear in the same row.

    Returns one row per identifier, with its group's smallest identifier, size and row count.
    """
    pairs_df = checkpoint(
        international_df.filter("cusip IS NOT NULL OR isin IS NOT NULL")
        .groupBy("cusip", "isin")
        .count()
        .selectExpr("'cusip:' || cusip AS a", "'isin:' || isin AS b", "count")
    )
    # Attribute each row to its CUSIP, falling back to its ISIN, to avoid double counting.
    identifiers_df = (
        pairs_df.selectExpr(
            "stack(2, a, count, b, IF(a IS NULL, count, 0)) AS (node, n_rows)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    components_df = connected_components(pairs_df.select("a", "b").dropna())
    members_df = checkpoint(
        identifiers_df.join(components_df, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("n_rows").alias("group_rows"),
    )
    return join_lookup(members_df, groups_df, ["component"], "inner").selectExpr(
        "substring_index(node, ':', 1) AS id_type",
        "substring(node, instr(node, ':') + 1) AS identifier",
        "group_id",
        "group_size",
        "group_rows",
    )

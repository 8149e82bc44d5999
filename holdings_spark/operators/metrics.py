"""Size, composition, concentration and USD exposure of each client's positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.functions.money import percent, rounded_percent, total
from holdings_spark.relational.groups import winner, with_group_total
from holdings_spark.schemas import CLIENT_ID, DOLLARS, PESOS

METRIC_COLUMNS = (
    CLIENT_ID,
    "aum_cop",
    "aum_usd",
    "aum_total",
    "num_activos",
    "num_macroactivos",
    "num_monedas",
    "pct_mayor_posicion",
    "pct_exposicion_usd",
    "perfil_riesgo",
    "banca",
)


def client_summary(positions: DataFrame) -> DataFrame:
    """Return the distinct asset name count and total value per client and currency."""
    return positions.groupBy(CLIENT_ID, "moneda").agg(
        F.count_distinct("nombre_activo").alias("num_activos"),
        total("valor").alias("total_portafolio"),
    )


def asset_composition(positions: DataFrame) -> DataFrame:
    """Sum position values by client, currency, asset class and asset name."""
    grouped = positions.groupBy(CLIENT_ID, "moneda", "macroactivo", "nombre_activo")
    return grouped.agg(total("valor").alias("valor"))


def composition_pct(composition: DataFrame) -> DataFrame:
    """Add each asset's percentage of its client's holdings in that currency, to two decimals."""
    with_totals = with_group_total(composition, [CLIENT_ID, "moneda"], "valor", "whole")
    return with_totals.withColumn(
        "pct_portafolio", rounded_percent("valor", "whole")
    ).drop("whole")


def client_metrics(
    labelled_positions: DataFrame,
    lot_count_col: str = "1",
    largest_lot_col: str = "valor",
) -> DataFrame:
    """Return each client's measures, asset class count and most frequent risk profile and bank.

    Grouping sets compute the per-asset measures and label frequencies in one scan and one shuffle.

    Args:
        lot_count_col: column with the number of lots per row, for pre-aggregated input.
        largest_lot_col: column with the largest lot value per row, for pre-aggregated input.
    """
    label_cols = ["macroactivo", "perfil_riesgo", "banca"]
    partials = to_partial_aggregates(
        labelled_positions,
        [CLIENT_ID, *label_cols, f"{lot_count_col} AS votes"],
        largest_lot_col,
    )
    keys = ["nombre_activo", *label_cols]
    aggregated = partials.groupingSets(
        [[CLIENT_ID, key] for key in keys], CLIENT_ID, *keys
    ).agg(
        *_merge_expressions(),
        F.sum("votes").alias("votes"),
        F.grouping("nombre_activo").alias("is_vote"),
    )
    masked_amounts = {
        amount: F.expr(f"IF(is_vote = 0, {amount}, NULL)")
        for amount in ("aum_cop", "aum_usd")
    }
    n_classes = F.count("macroactivo").alias("num_macroactivos")
    label_aggs = [n_classes, winner("perfil_riesgo"), winner("banca")]
    return finalize_measures(
        aggregated.withColumns(masked_amounts), [CLIENT_ID], label_aggs
    ).selectExpr(*METRIC_COLUMNS)


def compute_measures(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute totals, diversification, concentration and USD exposure per group of positions.

    Concentration is the share of the largest single lot, not of the largest asset. Percentages are
    null where the total is 0 or null.
    """
    return finalize_measures(
        merge_partial_aggregates(
            to_partial_aggregates(positions, group_cols), group_cols
        ),
        group_cols,
    )


def to_partial_aggregates(
    positions: DataFrame, group_cols: Sequence[str], largest_lot_col: str = "valor"
) -> DataFrame:
    """Convert positions to partial aggregates that can be merged incrementally in any order."""
    return positions.selectExpr(
        *group_cols,
        "nombre_activo",
        f"IF(moneda = '{PESOS}', valor, 0) AS aum_cop",
        f"IF(moneda = '{DOLLARS}', valor, 0) AS aum_usd",
        f"{largest_lot_col} AS largest_lot",
        f"moneda = '{PESOS}' AS has_pesos",
        f"moneda = '{DOLLARS}' AS has_dollars",
    )


def merge_partial_aggregates(
    partials: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates into one row per group and asset name.

    Including the asset name in the first shuffle key reduces skew from very large clients and
    turns the distinct count of names into a plain count.
    """
    return partials.groupBy(*group_cols, "nombre_activo").agg(*_merge_expressions())


def finalize_measures(
    merged_partials: DataFrame,
    group_cols: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's final measures from one row of partial aggregates per asset name."""
    n_assets = F.count("nombre_activo").alias("num_activos")
    aggregated = merged_partials.groupBy(*group_cols).agg(
        *_merge_expressions(), n_assets, *extra_aggs
    )
    with_totals = aggregated.selectExpr(
        "*",
        "IF(largest_lot IS NULL, NULL, nvl(aum_cop, 0) + nvl(aum_usd, 0)) AS aum_total",
        "bigint(has_pesos) + bigint(has_dollars) AS num_monedas",
    )
    return with_totals.withColumns(
        {
            "pct_mayor_posicion": percent("largest_lot", "aum_total"),
            "pct_exposicion_usd": percent("aum_usd", "aum_total"),
        }
    ).drop("largest_lot", "has_pesos", "has_dollars")


def _merge_expressions() -> list[Column]:
    return [
        total("aum_cop").alias("aum_cop"),
        total("aum_usd").alias("aum_usd"),
        F.max("largest_lot").alias("largest_lot"),
        F.bool_or("has_pesos").alias("has_pesos"),
        F.bool_or("has_dollars").alias("has_dollars"),
    ]

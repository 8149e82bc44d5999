"""Changes in holdings and risk profiles across snapshots.

Positions are always aggregated to one row per client and date first. Window partitions are then
bounded by the number of dates, regardless of how many positions a client has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.functions.cells import date_literal
from holdings_spark.functions.money import zero_if_null, percent, total, sum_or_zero
from holdings_spark.operators.book import group_security_identifiers
from holdings_spark.operators.metrics import compute_measures
from holdings_spark.operators.portfolio import latest_position_date, with_profile
from holdings_spark.operators.report import UNCLASSIFIED
from holdings_spark.relational.groups import mode_per_group, with_group_total
from holdings_spark.relational.joins import join_lookup
from holdings_spark.schemas import CLIENT_ID, DOLLARS
from holdings_spark.sources.scratch import stage

ACCOUNT_KEY = (CLIENT_ID, "moneda")


def balances(positions: DataFrame) -> DataFrame:
    """Sum ``valor`` per client, currency and date; the sum is null if all lot values are null."""
    return positions.groupBy(*ACCOUNT_KEY, "fecha").agg(total("valor").alias("valor"))


def compute_metrics_history(positions: DataFrame) -> DataFrame:
    """Compute AUM, diversification, concentration and dollar exposure per client and date."""
    return compute_measures(positions, [CLIENT_ID, "fecha"]).selectExpr(
        CLIENT_ID,
        "fecha",
        "aum_cop",
        "aum_usd",
        "aum_total",
        "num_activos",
        "pct_mayor_posicion",
        "pct_exposicion_usd",
    )


def compute_monthly_balances(positions: DataFrame) -> DataFrame:
    """Compute each account's monthly average and closing balance and month-over-month change."""
    monthly_balances = (
        balances(positions)
        .withColumns(
            {"valor": zero_if_null("valor"), "month_start": F.trunc("fecha", "month")}
        )
        .repartition(*ACCOUNT_KEY)
        .groupBy(*ACCOUNT_KEY, "month_start")
        .agg(
            F.count("*").alias("n_dates"),
            (F.sum("valor").cast("double") / F.count("*")).alias("average"),
            F.max_by("valor", "fecha").alias("closing"),
        )
    )
    month_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(month_window), 1) == F.col(
        "month_start"
    )
    change = F.when(
        is_consecutive, F.col("closing") - F.lag("closing").over(month_window)
    )
    return monthly_balances.withColumn("change", change)


def latest_balances(positions: DataFrame) -> DataFrame:
    """Return the latest and previous available balance for each client and currency."""
    date_desc_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(F.desc("fecha"))
    daily_balances = balances(positions).withColumn("valor", zero_if_null("valor"))
    ranked = daily_balances.withColumns(
        {
            "previous_fecha": F.lead("fecha").over(date_desc_window),
            "previous_valor": F.lead("valor").over(date_desc_window),
            "place": F.row_number().over(date_desc_window),
        }
    )
    latest = ranked.filter("place = 1").drop("place")
    return latest.withColumn("change", F.col("valor") - F.col("previous_valor"))


def compute_position_changes(positions: DataFrame) -> DataFrame:
    """Compare each holding's value on its currency's last two dates and classify the change."""
    is_after = F.col("is_after")
    holdings = (
        _filter_last_two_dates(positions)
        .groupBy(*ACCOUNT_KEY, "nombre_activo")
        .agg(
            sum_or_zero(F.when(~is_after, F.col("valor"))).alias("valor_before"),
            sum_or_zero(F.when(is_after, F.col("valor"))).alias("valor_after"),
            F.bool_or(~is_after).alias("held_before"),
            F.bool_or(is_after).alias("held_after"),
        )
    )
    change = F.col("valor_after") - F.col("valor_before")
    status = (
        F.when(~F.col("held_before"), "opened")
        .when(~F.col("held_after"), "closed")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    position_changes = holdings.withColumns({"change": change, "status": status})
    return position_changes.drop("held_before", "held_after")


def compute_price_and_flow_effects(international: DataFrame) -> DataFrame:
    """Attribute each client's dollar value change between the last two dates to price and flow.

    ``price_effect`` is the gain or loss from revaluing the earlier quantities at the later prices.
    ``net_flow`` is the residual: purchases minus sales, including holdings not priced on both dates.

    Securities are keyed by their group of linked CUSIPs and ISINs, so they still match if the name
    or one identifier changes. Lots with neither identifier fall back to the name, and are treated
    as unpriced if that is also missing.
    """
    sum_exprs = [
        F.expr(
            f"sum(IF({date_filter} AND valor_mercado IS NOT NULL, {column}, 0))"
        ).alias(name)
        for name, column, date_filter in [
            ("valor_before", "valor_mercado", "NOT is_after"),
            ("valor_after", "valor_mercado", "is_after"),
            ("units_before", "cantidad", "NOT is_after"),
            ("units_after", "cantidad", "is_after"),
        ]
    ]
    has_quantities = F.expr(
        "bool_and(cantidad IS NOT NULL OR valor_mercado IS NULL) AS is_counted"
    )
    lots = _filter_last_two_dates(international.withColumn("moneda", F.lit(DOLLARS)))
    keyed_lots = lots.withColumn(
        "id", F.expr("coalesce('cusip:' || cusip, 'isin:' || isin)")
    )
    security_groups = group_security_identifiers(international)
    group_lookup = security_groups.selectExpr(
        "id_type || ':' || identifier AS id", "group_id"
    )
    security_key = F.expr("coalesce(group_id, 'name:' || nombre_activo) AS security")
    grouped = join_lookup(keyed_lots, stage(group_lookup), ["id"]).groupBy(
        CLIENT_ID, security_key
    )
    holdings = grouped.agg(*sum_exprs, has_quantities)

    price_effect_sql = """IF(security IS NOT NULL AND is_counted AND units_before > 0 AND units_after > 0,
                 double(units_before) / units_after * valor_after - valor_before, 0)"""
    client_totals = holdings.groupBy(CLIENT_ID).agg(
        total("valor_before").alias("valor_before"),
        total("valor_after").alias("valor_after"),
        F.expr(f"sum({price_effect_sql})").alias("price_effect"),
    )
    return client_totals.withColumn(
        "net_flow", F.expr("valor_after - valor_before - price_effect")
    )


def find_lapsed_clients(positions: DataFrame) -> DataFrame:
    """Find clients with no current position in a currency they held, with their last balance."""
    last_seen = (
        balances(positions)
        .repartition(CLIENT_ID)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max("fecha").alias("last_fecha"),
            F.max_by("valor", "fecha").alias("last_valor"),
        )
        .withColumn(
            "days_absent", F.datediff(latest_position_date(positions), "last_fecha")
        )
    )
    is_active_client = F.min("days_absent").over(Window.partitionBy(CLIENT_ID)) == 0
    return last_seen.select(
        *ACCOUNT_KEY,
        "last_fecha",
        "days_absent",
        "last_valor",
        is_active_client.alias("still_client"),
    ).filter("days_absent > 0")


def build_risk_profile_periods(local: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of risk profiles; ``valid_to`` is exclusive and null if open.

    A client's profile on a date is the most frequent catalogued code among its rows for that date.
    """
    catalogued_rows = with_profile(local, profiles).filter("perfil_riesgo IS NOT NULL")
    daily_profiles = mode_per_group(
        catalogued_rows, [CLIENT_ID, "fecha"], ["cod_perfil"]
    )

    date_window = Window.partitionBy(CLIENT_ID).orderBy("fecha")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_profiles.withColumns(
        {
            "previous": F.lag("cod_perfil").over(date_window),
            "dates_left": F.count("*").over(unbounded_window)
            - F.row_number().over(date_window)
            + 1,
        }
    ).filter("cod_perfil IS DISTINCT FROM previous")
    periods = period_starts.withColumns(
        {
            "valid_to": F.lead("fecha").over(date_window),
            "n_dates": F.col("dates_left")
            - F.lead("dates_left", default=0).over(date_window),
        }
    )
    return with_profile(periods, profiles).selectExpr(
        CLIENT_ID,
        "fecha AS valid_from",
        "valid_to",
        "cod_perfil",
        "perfil_riesgo",
        "n_dates",
    )


def compute_class_mix_by_profile(
    local_positions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the asset class allocation of peso holdings per risk profile and date."""
    class_totals = (
        with_profile(local_positions, profiles)
        .fillna({"macroactivo": UNCLASSIFIED})
        .groupBy("fecha", "perfil_riesgo", "macroactivo", CLIENT_ID)
        .agg(total("valor").alias("valor"))
        .groupBy("fecha", "perfil_riesgo", "macroactivo")
        .agg(F.count("*").alias("n_clients"), sum_or_zero("valor").alias("valor"))
    )
    with_totals = with_group_total(
        class_totals, ["fecha", "perfil_riesgo"], "valor", "whole"
    )
    return with_totals.withColumn("pct", percent("valor", "whole")).drop("whole")


def _filter_last_two_dates(df: DataFrame) -> DataFrame:
    """Filter to each currency's last two dates, setting ``is_after`` to true on the later one."""
    dates_desc = F.sort_array(F.collect_set("fecha"), asc=False)
    dates_by_currency = df.groupBy("moneda").agg(
        F.slice(dates_desc, 1, 2).alias("days")
    )
    # Collects two dates for each of two currencies. Using them as literals enables partition pruning.
    latest_dates = dates_by_currency.select(
        "moneda", F.posexplode("days").alias("age", "day")
    ).collect()
    is_after = F.lit(None).cast("boolean")
    for currency, date_rank, snapshot_date in latest_dates:
        matches_snapshot = (F.col("moneda") == currency) & (
            F.col("fecha") == date_literal(snapshot_date)
        )
        is_after = F.when(matches_snapshot, date_rank == 0).otherwise(is_after)
    recent_rows = df.filter(
        F.col("fecha").isin([date_literal(row.day) for row in latest_dates])
    )
    return recent_rows.withColumn("is_after", is_after).filter("is_after IS NOT NULL")

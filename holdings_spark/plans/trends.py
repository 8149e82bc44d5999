"""Queries across snapshot dates."""

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.operators import sketches, trends
from holdings_spark.plans.workspace import Inputs
from holdings_spark.schemas import INTERNATIONAL, LOCAL, PROFILES


def client_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUM, diversification, concentration and USD exposure per client and date."""
    return trends.compute_metrics_history(Inputs(spark, data_dir).positions())


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's average and closing balance per month and currency."""
    return trends.compute_monthly_balances(Inputs(spark, data_dir).positions())


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions opened, closed, increased or reduced between the last two snapshots."""
    return trends.compute_position_changes(Inputs(spark, data_dir).positions())


def usd_price_and_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each client's latest change in USD value into price and trading effects."""
    return trends.compute_price_and_flow_effects(
        Inputs(spark, data_dir).table(INTERNATIONAL)
    )


def lapsed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that no longer hold positions in a currency, with their last known balance."""
    return trends.find_lapsed_clients(Inputs(spark, data_dir).positions())


def risk_profile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each client's risk profile was unchanged."""
    inputs = Inputs(spark, data_dir)
    return trends.build_risk_profile_periods(
        inputs.table(LOCAL), inputs.table(PROFILES)
    )


def class_mix_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset class allocation of each risk profile's COP holdings over time."""
    inputs = Inputs(spark, data_dir)
    return trends.compute_class_mix_by_profile(
        inputs.local_positions(), inputs.table(PROFILES)
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct client counts per currency."""
    return sketches.estimate_active_clients(Inputs(spark, data_dir).positions())


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of client balances per date and currency."""
    return sketches.estimate_balance_percentiles(Inputs(spark, data_dir).positions())

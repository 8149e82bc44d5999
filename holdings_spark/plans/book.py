"""Queries across clients, for commercial and product teams."""

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.operators import book, portfolio
from holdings_spark.plans.workspace import Inputs
from holdings_spark.schemas import BANKS, INTERNATIONAL


def book_by_bank_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current clients and assets by banking segment and risk profile, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return book.aggregate_by_bank_and_profile(
        inputs.labelled(inputs.current_positions())
    )


def top_clients_by_bank(
    spark: SparkSession, data_dir: str, n: int = book.TOP_CLIENTS
) -> DataFrame:
    """Return the largest current clients per banking segment and currency."""
    inputs = Inputs(spark, data_dir)
    positions = portfolio.with_bank(inputs.current_positions(), inputs.table(BANKS))
    return book.top_clients_by_bank(positions, n)


def asset_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset's current holders, total value and largest holder's share."""
    return book.asset_ownership(Inputs(spark, data_dir).current_positions())


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's dollar securities by maturity year as of the dollar feed's latest date."""
    return book.maturity_ladder(Inputs(spark, data_dir).table(INTERNATIONAL))


def security_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the CUSIPs and ISINs used for each dollar security over time, so it is counted once."""
    return book.group_security_identifiers(Inputs(spark, data_dir).table(INTERNATIONAL))

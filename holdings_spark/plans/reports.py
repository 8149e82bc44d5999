"""Client reports over a date range, and the lists that populate their filters."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdings_spark.operators import portfolio, report
from holdings_spark.operators.portfolio import filter_positions
from holdings_spark.plans.workspace import Inputs, open_output_store
from holdings_spark.relational.sampling import take_first_rows
from holdings_spark.schemas import CLIENT_ID
from holdings_spark.sources.scratch import checkpoint

# Default date range for a single panel. Both bounds are inclusive; None means unbounded.
DEFAULT_START = date(2024, 1, 31)
DEFAULT_END = date(2024, 5, 31)


def client_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client that has ever held a position, in ascending order."""
    return portfolio.client_list(Inputs(spark, data_dir).positions())


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot dates, their overall range and any missing currency feeds."""
    return portfolio.snapshot_dates(Inputs(spark, data_dir).positions())


def preview_positions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` positions in a deterministic order, regardless of storage layout."""
    columns = [CLIENT_ID, "fecha", "moneda", "nombre_activo", "valor"]
    return take_first_rows(
        Inputs(spark, data_dir).positions().select(columns), columns, n
    )


def client_range_positions(
    spark: SparkSession,
    data_dir: str,
    client: int | None = None,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
    currency: str | None = None,
) -> DataFrame:
    """Return a client's positions in a date range. Defaults to the client with most positions."""
    positions = Inputs(spark, data_dir).positions()
    if client is None:
        client_positions = portfolio.filter_to_client_with_most_positions(positions)
    else:
        client_positions = filter_positions(positions, clients=[client])
    filtered = filter_positions(
        client_positions, start=start, end=end, currency=currency
    )
    return filtered.selectExpr(
        CLIENT_ID, "fecha", "moneda", "nombre_activo", "macroactivo", "valor"
    )


def class_share(
    spark: SparkSession,
    data_dir: str,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
    clients: Collection[int] | None = None,
) -> DataFrame:
    """Return each client's COP value and percentage share by asset class over a date range."""
    cop_positions = Inputs(spark, data_dir).local_positions()
    return report.class_share(filter_positions(cop_positions, clients, start, end))


def usd_holdings_sorted(
    spark: SparkSession,
    data_dir: str,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
    clients: Collection[int] | None = None,
) -> DataFrame:
    """Return each client's USD value by asset over a date range, ranked in ascending order."""
    usd_positions = Inputs(spark, data_dir).international_positions()
    return report.usd_holdings(filter_positions(usd_positions, clients, start, end))


def top_local_assets(
    spark: SparkSession,
    data_dir: str,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
    n: int = report.TOP_ASSETS,
    clients: Collection[int] | None = None,
) -> DataFrame:
    """Return each client's ``n`` largest COP assets over a date range, formatted for display."""
    cop_positions = Inputs(spark, data_dir).local_positions()
    return report.top_local_assets(
        filter_positions(cop_positions, clients, start, end), n
    )


def client_dashboard(
    spark: SparkSession,
    data_dir: str,
    client: int | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build one client's dashboard: summary cards, asset classes, USD holdings and top assets.

    Covers all dates by default and publishes nothing. The result is empty if no client is given
    or the client has no positions in the date range.
    """
    inputs = Inputs(spark, data_dir)
    positions = filter_positions(
        inputs.positions(), [] if client is None else [client], start, end
    )
    return report.build_dashboard(
        checkpoint(inputs.labelled(report.aggregate_holdings(positions)))
    )


def busiest_client_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: date | None = DEFAULT_START,
    end: date | None = DEFAULT_END,
) -> DataFrame:
    """Build the dashboard for the client with the most positions (the most expensive request)."""
    top_client = portfolio.find_client_with_most_positions(
        Inputs(spark, data_dir).positions()
    ).first()
    return client_dashboard(
        spark, data_dir, top_client[CLIENT_ID] if top_client else None, start, end
    )


def client_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clients: Collection[int] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the full report (all clients and dates by default) and return its headline metrics.

    Publishes ``headline``, ``class_share``, ``usd_holdings`` and ``top_local_assets`` together.
    """
    inputs = Inputs(spark, data_dir)
    holdings = checkpoint(
        report.aggregate_holdings(
            filter_positions(inputs.positions(), clients, start, end)
        )
    )
    panels = {
        "headline": report.compute_headline_metrics(inputs.labelled(holdings)),
        "class_share": report.class_share(holdings),
        "usd_holdings": report.usd_holdings(holdings),
        "top_local_assets": report.top_local_assets(holdings),
    }
    with open_output_store(spark, output, "client-report").commit() as commit:
        return commit.replace_all(panels)["headline"]

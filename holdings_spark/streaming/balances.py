"""Incremental totals, balances and metrics over positions that may arrive out of order."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdings_spark.functions.cells import date_literal
from holdings_spark.functions.money import total
from holdings_spark.operators import metrics, trends
from holdings_spark.operators.trends import ACCOUNT_KEY
from holdings_spark.relational.joins import join_lookup
from holdings_spark.schemas import CLIENT_ID
from holdings_spark.sources.scratch import staging
from holdings_spark.sources.store import Commit
from holdings_spark.streaming.runner import BatchWriter, start

SNAPSHOT_TOTALS = "snapshot_totals"
LATEST_BALANCES = "latest_balances"
CURRENT_METRICS = "current_metrics"
CURRENT_HOLDINGS = "current_holdings"


def snapshot_totals(
    positions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``snapshot_totals``: count, total and max value by date, currency and asset class."""
    keys = ["fecha", "moneda", "macroactivo"]
    totals_df = positions.groupBy(keys).agg(
        F.count("*").alias("n_positions"),
        total("valor").alias("valor"),
        F.max("valor").alias("max_valor"),
    )

    def write_batch(updates_df: DataFrame, commit: Commit) -> None:
        commit.upsert(SNAPSHOT_TOTALS, updates_df, keys)

    return start(totals_df, output, write_batch, every)


def latest_balances(
    positions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_balances``: each client's two most recent balances per currency.

    The output table also serves as the state, since dates before the latest two are never needed.
    """

    def write_batch(balances_df: DataFrame, commit: Commit) -> None:
        if commit.store.has(LATEST_BALANCES):
            existing_df = commit.store.read(LATEST_BALANCES).join(
                balances_df, list(ACCOUNT_KEY), "left_semi"
            )
            unpivot_expr = "stack(2, fecha, valor, previous_fecha, previous_valor) AS (fecha, valor)"
            unpivoted_df = existing_df.selectExpr(*ACCOUNT_KEY, unpivot_expr).filter(
                "fecha IS NOT NULL"
            )
            balances_df = balances_df.unionByName(unpivoted_df)
        commit.upsert(LATEST_BALANCES, trends.latest_balances(balances_df), ACCOUNT_KEY)

    lots_df = positions.select(*ACCOUNT_KEY, "fecha", "valor")
    return start(
        lots_df, output, _with_preaggregation(trends.balances, write_batch), every
    )


def current_metrics(
    positions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_metrics`` for the latest date seen so far.

    State is stored in ``current_holdings``, one row per client and asset on that date. Rows for the
    same date update only their clients, a newer date replaces both tables, and older rows are
    ignored.
    """
    group_cols = [CLIENT_ID, "fecha"]

    def compute_metrics(holdings_df: DataFrame) -> DataFrame:
        return metrics.finalize_measures(holdings_df, group_cols).selectExpr(
            *group_cols,
            "aum_total",
            "num_activos",
            "pct_mayor_posicion",
            "pct_exposicion_usd"
        )

    def aggregate_holdings(lots_df: DataFrame) -> DataFrame:
        return metrics.merge_partial_aggregates(
            metrics.to_partial_aggregates(lots_df, group_cols), group_cols
        )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        previous_commit = commit.store.latest("fecha")
        stored_date = (
            date.fromisoformat(previous_commit.notes["fecha"])
            if previous_commit
            else None
        )
        batch_date = batch_df.agg(F.max("fecha")).first()[0] or date.min
        commit.notes["fecha"] = max(batch_date, stored_date or date.min).isoformat()
        partials_df = batch_df.filter(F.col("fecha") == date_literal(batch_date))

        if stored_date is None or batch_date > stored_date:
            holdings_df = commit.replace(
                CURRENT_HOLDINGS,
                metrics.merge_partial_aggregates(partials_df, group_cols),
            )
            commit.replace(CURRENT_METRICS, compute_metrics(holdings_df))
        elif batch_date == stored_date:
            changed_clients_df = partials_df.select(CLIENT_ID).distinct()
            existing_df = join_lookup(
                commit.store.read(CURRENT_HOLDINGS),
                changed_clients_df,
                [CLIENT_ID],
                "left_semi",
            )
            holdings_df = metrics.merge_partial_aggregates(
                partials_df.unionByName(existing_df), group_cols
            )
            commit.upsert(CURRENT_HOLDINGS, holdings_df, [CLIENT_ID, "nombre_activo"])
            commit.upsert(
                CURRENT_METRICS,
                compute_metrics(commit.read(CURRENT_HOLDINGS)),
                [CLIENT_ID],
            )

    lots_df = positions.select(*group_cols, "moneda", "nombre_activo", "valor")
    return start(
        lots_df, output, _with_preaggregation(aggregate_holdings, write_batch), every
    )


def _with_preaggregation(
    aggregate: Callable[[DataFrame], DataFrame], write_batch: BatchWriter
) -> BatchWriter:
    """Wrap ``write_batch`` to aggregate and stage each micro-batch, so it is scanned only once."""

    def aggregate_and_write(batch_df: DataFrame, commit: Commit) -> None:
        with staging(batch_df.sparkSession) as stage:
            write_batch(stage(aggregate(batch_df)), commit)

    return aggregate_and_write

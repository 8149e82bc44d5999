"""Tests for views and reports on a synthetic four-client dataset with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from holdings_spark.plans import reports, trends, views
from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CLIENT_ID,
    INTERNATIONAL,
    LOCAL,
    PROFILES,
)
from holdings_spark.sources.store import Store
from tests.support import assert_same_rows, dollar_lot, peso_lot, write_tables

APRIL, MAY = date(2024, 4, 15), date(2024, 5, 15)
PANELS = ["headline", "class_share", "usd_holdings", "top_local_assets"]


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory):
    tables = {
        ASSETS: [("1007", "Fondo A"), ("1004", "Acción B"), ("1001", "Fondo C")],
        PROFILES: [("1467", "Conservador"), ("1468", "Moderado")],
        BANKS: [("PN", "Personas"), ("PR", "Privada")],
        LOCAL: [
            peso_lot(1, MAY, 300),
            peso_lot(1, MAY, 200),
            peso_lot(1, MAY, 100, asset="1004", asset_class="Renta Variable"),
            peso_lot(1, MAY, 999, asset="1004.0"),
            peso_lot(1, APRIL, 1000),
            peso_lot(3, MAY, 0, asset="1001", profile="1468", bank="PR"),
            peso_lot(4, APRIL, 700),
        ],
        INTERNATIONAL: [dollar_lot(1, MAY, 400), dollar_lot(2, MAY, 50)],
    }
    return write_tables(tmp_path_factory.mktemp("book"), tables)


def test_client_metrics_use_latest_date_and_largest_lot(spark, book_dir):
    assert_same_rows(
        views.client_metrics(spark, book_dir),
        [
            (1, 600, 400, 1000, 3, 2, 2, 40, 40, "Conservador", "Personas"),
            (2, 0, 50, 50, 1, 0, 1, 100, 100, None, None),
            (3, 0, 0, 0, 1, 1, 1, None, None, "Moderado", "Privada"),
        ],
    )


def test_percentages_are_per_currency(spark, book_dir):
    assert_same_rows(
        views.composition_pct(spark, book_dir).select(
            CLIENT_ID, "nombre_activo", "pct_portafolio"
        ),
        [
            (1, "Fondo A", Decimal("83.33")),
            (1, "Acción B", Decimal("16.67")),
            (1, "Bond X", 100),
            (2, "Bond X", 100),
            (3, "Fondo C", None),
        ],
    )


def test_report_sums_snapshots_in_date_range(spark, book_dir, tmp_path):
    headline_df = reports.client_report(spark, book_dir, str(tmp_path), [1], APRIL, MAY)
    assert_same_rows(
        headline_df,
        [
            (
                1,
                1600,
                400,
                2000,
                3,
                50,
                20,
                "Conservador",
                "Personas",
                "$ 1,600",
                "$ 400",
            )
        ],
    )
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        store.read("class_share"),
        [(1, "FICs", 1500, 93.75), (1, "Renta Variable", 100, 6.25)],
    )
    assert_same_rows(store.read("usd_holdings"), [(1, 1, "Bond X", 400)])
    assert_same_rows(
        store.read("top_local_assets").select("place", "nombre_activo", "valor_text"),
        [(1, "Fondo A", "$ 1,500.00"), (2, "Acción B", "$ 100.00")],
    )


def test_report_is_empty_for_date_range_without_data(spark, book_dir, tmp_path):
    reports.client_report(spark, book_dir, str(tmp_path), start=date(2030, 1, 1))
    assert all(Store(spark, str(tmp_path)).read(panel).isEmpty() for panel in PANELS)


def test_filters_positions_by_client_date_and_currency(spark, book_dir):
    result_df = reports.client_range_positions(spark, book_dir, 1, MAY, MAY, "USD")
    assert_same_rows(result_df, [(1, MAY, "USD", "Bond X", None, 400)])


def test_value_change_splits_into_price_effect_and_net_flow(spark, tmp_path):
    # Every lot is one unit. The bond goes from 100 to 110, one more is bought, and a fund is sold.
    lots = [dollar_lot(1, APRIL, 100), dollar_lot(1, APRIL, 30, "Fund", "C2", "I2")]
    lots += [dollar_lot(1, MAY, 110)] * 2
    result_df = trends.usd_price_and_flow(
        spark, write_tables(tmp_path, {INTERNATIONAL: lots})
    )
    assert_same_rows(result_df, [(1, 130, 220, 10, 80)])


def test_parameter_binding_prevents_sql_injection(spark, book_dir):
    sql = "SELECT valor FROM vw_composicion_activos WHERE nombre_activo IN (:first, :second)"
    parameters = {"first": "Acción B", "second": "x') OR (true"}
    assert_same_rows(
        views.query_published_views(spark, book_dir, sql, parameters), [(100,)]
    )


def test_republishing_replaces_views(spark, book_dir, empty_dir):
    views.publish_views(spark, book_dir)
    views.publish_views(spark, empty_dir)
    assert all(spark.table(name).isEmpty() for name in views.VIEWS)

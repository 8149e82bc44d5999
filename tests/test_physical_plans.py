"""Tests for the physical plan properties that determine how queries scale on a large cluster."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from holdings_spark.plans import (
    book,
    cleaning,
    ingest,
    merge,
    profiling,
    reports,
    trends,
    views,
)
from holdings_spark.relational.groups import with_row_number
from holdings_spark.schemas import (
    ASSETS,
    CLIENT_ID,
    EXTRACT_LINES,
    INTERNATIONAL,
    LOCAL,
    RAW_LOCAL,
)
from holdings_spark.sources.store import Store
from tests.support import (
    assert_same_rows,
    parse_csv_rows,
    dollar_lot,
    make_df,
    peso_lot,
    get_physical_plan,
    capture_physical_plans,
    write_tables,
)

APRIL, MAY = date(2024, 4, 15), date(2024, 5, 15)


def test_row_repair_scans_once_without_shuffle(spark, small_dir):
    plan = get_physical_plan(cleaning.repair_shifted_values(spark, small_dir))
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_catalog_joins_use_broadcast_without_shuffle(spark, small_dir):
    plan = get_physical_plan(views.portfolio_total(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan


def test_client_date_and_currency_filters_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        reports.client_range_positions(spark, small_dir, 7, APRIL, MAY, "USD")
    )
    assert plan.count("FileScan") == 1
    for predicate in (
        "EqualTo(id_sistema_cliente,7)",
        "GreaterThanOrEqual(fecha,2024-04-15)",
    ):
        assert predicate in plan


def test_scans_prune_unused_columns(spark, small_dir):
    plan = get_physical_plan(views.client_summary(spark, small_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct(.*)", plan)))
    )
    required_columns = (
        "id_sistema_cliente fecha cod_activo activo aba nombre_activo valor_mercado"
    )
    assert scanned_columns == set(required_columns.split())


@pytest.mark.parametrize("query", [reports.top_local_assets, book.top_clients_by_bank])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_dir))
    )


def test_single_date_queries_prune_other_partitions(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit() as commit:
        commit.replace(ASSETS, make_df(spark, ASSETS, [("1007", "Fondo A")]))
        for table, make_lot in ((LOCAL, peso_lot), (INTERNATIONAL, dollar_lot)):
            commit.replace(
                table,
                make_df(spark, table, [make_lot(1, APRIL, 1), make_lot(1, MAY, 2)]),
            )
    # Corrupt the April partition so that any query that reads it fails.
    [file] = tmp_path.glob(f"{LOCAL}/*/fecha={APRIL}/*.parquet")
    file.write_bytes(b"x" * file.stat().st_size)

    summary_df = views.client_summary(spark, str(tmp_path))
    assert_same_rows(summary_df, [(1, "COP", 1, 2), (1, "USD", 1, 2)])
    assert_same_rows(
        reports.class_share(spark, str(tmp_path), MAY, MAY), [(1, "FICs", 2, 100)]
    )


def test_monthly_windows_reuse_aggregation_shuffle(spark, small_dir):
    assert (
        get_physical_plan(trends.monthly_balances(spark, small_dir)).count(
            "hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job, table, scans",
    [
        (reports.client_report, LOCAL, 1),
        (cleaning.clean_local_history, RAW_LOCAL, 1),
        (profiling.sample_rows, RAW_LOCAL, 2),
        # One scan reads only the header lines, using a pushed-down filter.
        (ingest.load_deliveries, EXTRACT_LINES, 2),
        (ingest.read_international_extracts, EXTRACT_LINES, 2),
    ],
)
def test_job_avoids_redundant_scans_of_large_table(spark, small_dir, job, table, scans):
    plans = capture_physical_plans(spark, lambda: job(spark, small_dir).collect())
    assert sum(f"/{table}.parquet" in plan for plan in plans) == scans


def test_with_row_number_shuffles_once(spark):
    df = spark.range(100).selectExpr("id * 7 % 100 AS payload")
    plans = "".join(
        capture_physical_plans(
            spark, lambda: with_row_number(df, [], ["payload"]).collect()
        )
    )
    assert "rangepartitioning(payload" in plans and "row_number" not in plans


def test_date_partitions_are_sorted_by_client_and_merge_skips_unaffected_dates(
    spark, tmp_path
):
    lots = [
        peso_lot(client * 7 % 50, day, 1)
        for client in range(50)
        for day in (APRIL, MAY)
    ]
    with Store(spark, f"{tmp_path}/out").commit() as commit:
        commit.replace(LOCAL, make_df(spark, LOCAL, lots))
    [file] = tmp_path.glob(f"out/{LOCAL}/*/fecha={APRIL}/*.parquet")
    assert pq.read_table(file)[CLIENT_ID].to_pylist() == list(range(50))

    file.write_bytes(
        b"x" * file.stat().st_size
    )  # Corrupt the file so that reading it fails.
    incoming_tables = {
        RAW_LOCAL: parse_csv_rows("2024,5,15,1,FICs,1007,4,1467,PN,2024,5")
    }
    merge.merge_new_extracts(
        spark, write_tables(tmp_path / "data", incoming_tables), f"{tmp_path}/out"
    )
    assert Store(spark, f"{tmp_path}/out").latest().read(LOCAL).count() == 50

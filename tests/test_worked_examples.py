"""Hand-calculated examples on small synthetic datasets, covering ties, nulls and zero totals."""

import math
from datetime import date
from decimal import Decimal

import pytest

from holdings_spark.plans import (
    book,
    cleaning,
    ingest,
    profiling,
    reports,
    segments,
    trends,
)
from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CLIENT_ID,
    EXTRACT_LINES,
    FILE_BY_TABLE,
    INTERNATIONAL,
    LOCAL,
    PROFILES,
    RAW_INTERNATIONAL,
    RAW_LOCAL,
    SEGMENTS,
)
from holdings_spark.sources.store import Store
from holdings_spark.sources.tables import read_table
from holdings_spark.streaming.jobs import follow
from tests.support import (
    assert_same_rows,
    parse_csv_rows,
    dollar_lot,
    peso_lot,
    stopping_before_commit,
    write_tables,
)

MAR = date(2024, 3, 15)
APR = date(2024, 4, 15)
MID = date(2024, 5, 15)
END = date(2024, 5, 31)
DUE = date(2030, 1, 1)
LATER = date(2030, 6, 1)
PAST = date(2020, 1, 1)
BANK_FILE = FILE_BY_TABLE[BANKS]
DOLLAR_FILE = FILE_BY_TABLE[RAW_INTERNATIONAL]

TABLES = {
    ASSETS: [("1007", "A"), ("1008", "B")],
    PROFILES: [("1467", "Low"), ("1468", "High")],
    BANKS: [("PN", "Retail")],
    LOCAL: [
        peso_lot(1, MAR, 10),
        peso_lot(1, MID, 20, profile="1468"),
        peso_lot(1, END, 20),
        peso_lot(1, END, 20, profile="1468"),
        peso_lot(2, APR, 5),
        peso_lot(2, END, 40),
        peso_lot(3, END, 7, "1008", None, "1468", "XX"),
        peso_lot(3, END, -7, "1008", None, "1468", "XX"),
        peso_lot(4, MID, None),
        peso_lot(4, END, 9, "1007.0", profile=None),
    ],
    INTERNATIONAL: [
        dollar_lot(1, APR, 100, "X", "C1", "I1"),
        dollar_lot(1, MID, 100, "X", "C2", "I1", maturity=LATER, coupon=2),
        dollar_lot(1, MID, 300, None, None, "C1", maturity=DUE, coupon=6),
        dollar_lot(1, MID, -50, None, None, None, maturity=PAST, coupon=9),
    ],
    # Only portfolio size varies (mean 20, standard deviation 20), giving z-scores -1, -1, 1 and 1.
    SEGMENTS: [
        (1, 0, math.nan, 1, 0, 0),
        (2, 0, 40, 1, 0, 0),
        (3, 0, None, 1, 0, 0),
        (8, 1, 40, 1, 0, 0),
        (9, None, 999, 1, 0, 0),
    ],
    RAW_LOCAL: parse_csv_rows("""
        2024,5,15,12345649,FICs,1007,300,1467,PN,2024,5
        2024,5,15,12345649,FICs,1007,300.00,1467,PN,2024,5
        2024,5,15,12,345550,FICs,1007,2500.50,1467,PN,2024
        2024,5,15,NA,FICs,1007,300,1467,PN,2024,5
        2024,,30,1.23456E+07,FICs,10007,300,1467,PN,2024,2
        """),
    RAW_INTERNATIONAL: parse_csv_rows("""
        2024,5,15,12345550,b,C,I,N,1,5,,0
        2024,5,15,12345650,a,C,I,N,1,5,,1/02/2030
        2024,5,15,9.99999E+12,NULL,C,I,N,1,junk,,0
        """),
    EXTRACT_LINES: [
        (delivery, file, line_number, line)
        for delivery, file, content in [
            (1, BANK_FILE, b"cod_banca,banca\nPN,a\nPN,\npn,b\nNA,c\nPN,d,extra"),
            (1, DOLLAR_FILE, b'simbol,isin\na,b\n\n"open\nc,d,\n\xff\n"e,f"'),
            (2, DOLLAR_FILE, b"simbol,price\na,b\nc,d"),
        ]
        for line_number, line in enumerate(content.split(b"\n"), start=1)
    ],
}

EXPECTED_RESULTS = {
    trends.monthly_balances: [
        (1, "COP", date(2024, 3, 1), 1, 10, 10, None),
        (1, "COP", date(2024, 5, 1), 2, 30, 40, None),
        (1, "USD", date(2024, 4, 1), 1, 100, 100, None),
        (1, "USD", date(2024, 5, 1), 1, 350, 350, 250),
        (2, "COP", date(2024, 4, 1), 1, 5, 5, None),
        (2, "COP", date(2024, 5, 1), 1, 40, 40, 35),
        (3, "COP", date(2024, 5, 1), 1, 0, 0, None),
        (4, "COP", date(2024, 5, 1), 1, 0, 0, None),
    ],
    trends.position_changes: [
        (1, "COP", "A", 20, 40, 20, "up"),
        (1, "USD", "X", 100, 100, 0, "same"),
        (1, "USD", None, 0, 250, 250, "opened"),
        (2, "COP", "A", 0, 40, 40, "opened"),
        (3, "COP", "B", 0, 0, 0, "opened"),
        (4, "COP", "A", 0, 0, 0, "closed"),
    ],
    trends.lapsed_clients: [
        (1, "USD", MID, 16, 350, True),
        (4, "COP", MID, 16, None, False),
    ],
    trends.risk_profile_periods: [
        (1, MAR, MID, "1467", "Low", 1),
        (1, MID, END, "1468", "High", 1),
        (1, END, None, "1467", "Low", 1),
        (2, APR, None, "1467", "Low", 2),
        (3, END, None, "1468", "High", 1),
        (4, MID, None, "1467", "Low", 1),
    ],
    trends.class_mix_by_profile: [
        (MAR, "Low", "FICs", 1, 10, 100),
        (APR, "Low", "FICs", 1, 5, 100),
        (MID, "High", "FICs", 1, 20, 100),
        (MID, "Low", "FICs", 1, 0, None),
        (END, "Low", "FICs", 2, 60, 100),
        (END, "High", "FICs", 1, 20, 100),
        (END, "High", "Sin clasificar", 1, 0, 0),
    ],
    trends.client_metrics_history: [
        (1, MAR, 10, 0, 10, 1, 100, 0),
        (1, APR, 0, 100, 100, 1, 100, 100),
        (1, MID, 20, 350, 370, 2, 30000 / 370, 35000 / 370),
        (1, END, 40, 0, 40, 1, 50, 0),
        (2, APR, 5, 0, 5, 1, 100, 0),
        (2, END, 40, 0, 40, 1, 100, 0),
        (3, END, 0, 0, 0, 1, None, None),
        (4, MID, None, 0, None, 1, None, None),
    ],
    reports.snapshot_dates: [
        (MAR, 1, MAR, END, 1, 0),
        (APR, 2, MAR, END, 1, 1),
        (MID, 3, MAR, END, 2, 3),
        (END, 4, MAR, END, 5, 0),
    ],
    reports.busiest_client_dashboard: [
        ("cards", 1, "aum_cop_text", None, None, None, None, "$ 70"),
        ("cards", 2, "aum_usd_text", None, None, None, None, "$ 450"),
        ("cards", 3, "n_activos", None, None, None, None, "2"),
        ("cards", 4, "perfil_riesgo", None, None, None, None, "High"),
        ("cards", 5, "banca", None, None, None, None, "Retail"),
        ("classes", 1, None, None, "FICs", 70, 100, None),
        ("top", 1, "A", "1007", "FICs", 70, None, "$ 70.00"),
        ("usd", 1, "X", None, None, 200, None, None),
        ("usd", 2, None, None, None, 250, None, None),
    ],
    book.book_by_bank_and_profile: [
        ("both", "Retail", "High", 1, 40, 0),
        ("both", "Retail", "Low", 1, 40, 0),
        ("both", None, "High", 1, 0, 0),
        ("banca", "Retail", None, 2, 80, 0),
        ("banca", None, None, 1, 0, 0),
        ("perfil", None, "High", 2, 40, 0),
        ("perfil", None, "Low", 1, 40, 0),
        ("total", None, None, 3, 80, 0),
    ],
    book.top_clients_by_bank: [
        ("Retail", "COP", 1, 1, 40, 50),
        ("Retail", "COP", 2, 2, 40, 50),
        (None, "COP", 1, 3, 0, None),
    ],
    book.asset_ownership: [
        ("COP", "A", 2, 80, 1, 50, 100),
        ("COP", "B", 1, 0, 3, None, 0),
    ],
    book.maturity_ladder: [
        (1, 2020, 1, -50, -50, None, PAST),
        (1, 2030, 2, 400, 350, 5, DUE),
    ],
    book.security_identity_groups: [
        ("cusip", "C1", "cusip:C1", 3, 2),
        ("cusip", "C2", "cusip:C1", 3, 2),
        ("isin", "I1", "cusip:C1", 3, 2),
        ("isin", "C1", "isin:C1", 1, 1),
    ],
    segments.segment_asset_recommendations: [
        (1, 1, 0, "COP", "B", 1),
        (2, 1, 0, "COP", "B", 1),
        (3, 1, 0, "COP", "A", 2),
    ],
    segments.segment_migration: [
        ("both", 0, 1, 2, 80),
        ("both", 0, 0, 1, 0),
        ("gone", 1, None, 1, 0),
        ("gone", None, None, 1, 0),
    ],
    segments.segment_outliers: [
        (0, 1, 2, 4 / 3, 1),
        (0, 2, 1, 2 / 3, 0),
        (0, 3, 3, 2 / 3, 0),
        (1, 1, 8, 0, 1),
    ],
    segments.segment_inertia: [
        (0, 3, -1 / 3, 0, 0, 0, 8 / 3, 8 / 3),
        (1, 1, 1, 0, 0, 0, 0, 8 / 3),
    ],
    segments.segment_profile: [(0, 3, 13.33, 1, 0, 0), (1, 1, 40, 1, 0, 0)],
    cleaning.cleaning_reconciliation: [
        (RAW_LOCAL, 5, 1, 1, 1, 2, 1, 1),
        (RAW_INTERNATIONAL, 3, 1, 0, 1, 1, 0, 1),
    ],
    cleaning.repair_outcomes: [("none", 3, 1, 0, 2), ("split_id", 1, 0, 1, 0)],
    cleaning.uncatalogued_rows: [(4, END, "FICs", "1007.0", 9, "1007")],
    cleaning.unmatched_catalog_codes: [
        ("cod_activo", "1007.0", 1, 1, 9, END, END),
        ("cod_perfil", None, 1, 1, 9, END, END),
        ("cod_banca", "XX", 2, 1, 0, END, END),
    ],
    cleaning.rounded_id_candidates: [
        ("1.23456E+07", 1, 2, 12345550, 12345649),
        ("9.99999E+12", 1, 0, None, None),
    ],
    ingest.check_catalog_constraints: [
        (1, BANK_FILE, 2, "repeated_code", "PN"),
        (1, BANK_FILE, 3, "repeated_code", "PN"),
        (1, BANK_FILE, 3, "missing_label", "PN"),
        (1, BANK_FILE, 5, "missing_code", None),
    ],
    ingest.skipped_extract_lines: [
        (1, BANK_FILE, "too_many_fields", 1),
        (1, DOLLAR_FILE, "quotes", 1),
        (1, DOLLAR_FILE, "too_many_fields", 1),
        (1, DOLLAR_FILE, "encoding", 1),
        (2, DOLLAR_FILE, "unknown_column", 2),
    ],
}

# These queries return rows for every source column. Expected results cover only the listed columns.
EXPECTED_RESULTS_BY_COLUMN = {
    (cleaning.repair_audit, "ingestion_month", "cod_activo"): [
        (MID, "ingestion_month", 3, 0, 0, 0),
        (MID, "cod_activo", 3, 1, 0, 0),
        (None, "ingestion_month", 1, 1, 1, 0),
        (None, "cod_activo", 1, 1, 0, 0),
    ],
    (profiling.value_counts, "simbol", "cod_activo"): [
        (RAW_INTERNATIONAL, "simbol", "a", 1, 1),
        (RAW_INTERNATIONAL, "simbol", "b", 1, 2),
        (RAW_LOCAL, "cod_activo", "1007", 3, 1),
        (RAW_LOCAL, "cod_activo", "10007", 1, 2),
        (RAW_LOCAL, "cod_activo", "FICs", 1, 3),
    ],
    (profiling.missing_cells_by_date, CLIENT_ID, "simbol"): [
        (RAW_LOCAL, MID, CLIENT_ID, 4, 1),
        (RAW_LOCAL, None, CLIENT_ID, 1, 0),
        (RAW_INTERNATIONAL, MID, CLIENT_ID, 3, 0),
        (RAW_INTERNATIONAL, MID, "simbol", 3, 1),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_same_rows(query(spark, worked_dir), EXPECTED_RESULTS[query])


@pytest.mark.parametrize(
    "case", EXPECTED_RESULTS_BY_COLUMN, ids=lambda case: case[0].__name__
)
def test_query_returns_expected_rows_for_selected_columns(spark, worked_dir, case):
    query, *columns = case
    result_df = query(spark, worked_dir)
    assert_same_rows(
        result_df.filter(result_df.column_name.isin(columns)),
        EXPECTED_RESULTS_BY_COLUMN[case],
    )


def test_streaming_jobs_return_expected_totals_and_balances(
    spark, worked_dir, tmp_path
):
    for table in (LOCAL, INTERNATIONAL):
        read_table(spark, worked_dir, table).repartition(2).write.parquet(
            f"{tmp_path}/{table}"
        )
    totals_df, balances_df = (
        follow(
            spark,
            name,
            str(tmp_path),
            f"{tmp_path}/{name}",
            worked_dir,
            files_per_batch=1,
        )
        for name in ("snapshot_totals", "latest_balances")
    )
    assert_same_rows(
        totals_df,
        [
            (MAR, "COP", "FICs", 1, 10, 10),
            (APR, "COP", "FICs", 1, 5, 5),
            (APR, "USD", None, 1, 100, 100),
            (MID, "COP", "FICs", 2, 20, 20),
            (MID, "USD", None, 3, 350, 300),
            (END, "COP", "FICs", 3, 80, 40),
            (END, "COP", None, 2, 0, 7),
        ],
    )
    assert_same_rows(
        balances_df,
        [
            (1, "COP", END, 40, MID, 20, 20),
            (1, "USD", MID, 350, APR, 100, 250),
            (2, "COP", END, 40, APR, 5, 35),
            (3, "COP", END, 0, None, None, None),
            (4, "COP", MID, 0, None, None, None),
        ],
    )


def test_price_effect_matches_securities_by_identifier_before_name(spark, tmp_path):
    before_and_after = [
        (("Bond X", "C1", None), (110, "BOND X", "C1", None)),
        (("Old", "C2", "I2"), (240, "New", "C3", "I2", 2)),
        ((None, "C4", None), (1000, None, "C5", None)),
        ((None, None, None), (1000, None, None, None)),
        (("Private note", None, None), (90, "Private note", None, None)),
    ]
    lots = [
        lot
        for client, (before, after) in enumerate(before_and_after)
        for lot in (
            dollar_lot(client, APR, 100, *before),
            dollar_lot(client, MID, *after),
        )
    ]
    result_df = trends.usd_price_and_flow(
        spark, write_tables(tmp_path, {INTERNATIONAL: lots})
    )
    assert_same_rows(
        result_df.select(CLIENT_ID, "price_effect", "net_flow"),
        [(0, 10, 0), (1, 20, 120), (2, 0, 900), (3, 0, 900), (4, -10, 0)],
    )


def test_panels_and_dashboard_filter_by_client(spark, worked_dir):
    assert_same_rows(
        reports.class_share(spark, worked_dir, clients=[2]), [(2, "FICs", 45, 100)]
    )
    assert reports.usd_holdings_sorted(spark, worked_dir, clients=[2]).isEmpty()
    assert (
        reports.top_local_assets(spark, worked_dir, clients=[2]).first().valor_total
        == 45
    )
    for args in [(), (77,), (2, MID, MID)]:
        assert reports.client_dashboard(spark, worked_dir, *args).collect() == []


def test_cleaning_keeps_both_raw_and_repaired_columns(spark, worked_dir, tmp_path):
    typed_df = cleaning.clean_local_history(spark, worked_dir, str(tmp_path))
    assert_same_rows(
        typed_df.select(CLIENT_ID, "aba"),
        [(12345649, 300), (12345550, Decimal("2500.5"))],
    )
    cleaned_df = Store(spark, str(tmp_path)).read("limpio_cop")
    assert_same_rows(
        cleaned_df.select(
            CLIENT_ID, "new_id_sistema", "cod_activo", "new_cod_activo", "new_cod_banca"
        ),
        [
            ("12345649", "12345649", "1007", "1007", "PN"),
            ("12", "12345550", "FICs", "1007.0", "PN"),
            ("1.23456E+07", "1.23456E+07", "10007", "1007", "PN"),
        ],
    )


@pytest.mark.parametrize(
    "job, currency, sizes",
    [
        (cleaning.clean_local_history, "cop", [3, 2, 1]),
        (cleaning.clean_international_history, "usd", [2, 1, 1]),
    ],
)
def test_interrupted_cleaning_preserves_committed_tables(
    spark, worked_dir, empty_dir, tmp_path, job, currency, sizes
):
    store = Store(spark, str(tmp_path))
    job(spark, worked_dir, store.location)
    with stopping_before_commit():
        job(spark, empty_dir, store.location)
    tables = [f"{name}_{currency}" for name in ("limpio", "posiciones", "rechazos")]
    assert [store.read(table).count() for table in tables] == sizes


def test_skipped_and_quarantined_lines_preserve_raw_bytes(spark, worked_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    malformed_lines = [(4, b'"open'), (5, b"c,d,"), (6, b"\xff")]
    parsed_df = ingest.read_international_extracts(spark, worked_dir, store.location)
    assert_same_rows(parsed_df.select("simbol", "isin"), [("a", "b"), ("e,f", None)])
    assert_same_rows(
        store.read("skipped_lines").select("num_linea", "contenido"), malformed_lines
    )
    assert_same_rows(
        store.read("skipped_files"), EXPECTED_RESULTS[ingest.skipped_extract_lines][1:]
    )

    ingest.quarantine_bad_lines(spark, worked_dir, store.location)
    quarantined_df = store.read(ingest.QUARANTINE).select("num_linea", "contenido")
    assert_same_rows(quarantined_df, [*malformed_lines, (6, b"PN,d,extra")])


def test_profiling_writes_and_prints_auxiliary_tables(
    spark, worked_dir, tmp_path, capsys
):
    store = Store(spark, str(tmp_path))
    profile_df = profiling.profile_inputs(spark, worked_dir, store.location)
    assert_same_rows(
        profile_df.filter(
            "column_name IN ('month', 'aba', 'simbol', 'fecha_vencimiento')"
        ),
        [
            (RAW_LOCAL, "month", 5, 11, 5, 0, "integer"),
            (RAW_LOCAL, "aba", 5, 11, 5, 0, "float"),
            (RAW_INTERNATIONAL, "simbol", 3, 12, 2, 1, "text"),
            (RAW_INTERNATIONAL, "fecha_vencimiento", 3, 12, 0, 3, "float"),
        ],
    )
    assert store.read("value_counts").filter("column_name = 'simbol'").count() == 2
    previews_df = store.read("catalog_previews").select("code", "label")
    assert_same_rows(previews_df, TABLES[ASSETS] + TABLES[PROFILES] + TABLES[BANKS])
    sample_counts_df = store.read("history_samples").groupBy("table_name").count()
    assert_same_rows(sample_counts_df, [(RAW_LOCAL, 5), (RAW_INTERNATIONAL, 3)])
    stdout = capsys.readouterr().out
    assert "Retail" in stdout and "junk" in stdout

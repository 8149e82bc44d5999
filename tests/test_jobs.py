"""Tests for batch job outputs, failure recovery and idempotency. All inputs are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from holdings_spark.cli import build_parser, discover_commands, run
from holdings_spark.plans import cleaning, ingest, merge, views
from holdings_spark.plans.refresh import refresh, refresh_from_deliveries
from holdings_spark.schemas import (
    ASSETS,
    BANKS,
    CLIENT_ID,
    INTERNATIONAL,
    LOCAL,
    RAW_LOCAL,
    SEGMENTS,
    get_column_names,
)
from holdings_spark.sources.store import Store
from tests.support import (
    assert_same_rows,
    parse_csv_rows,
    peso_lot,
    collect_sorted_rows,
    stopping_before_commit,
    write_tables,
)

PESO_FILE = "historico_aba_macroactivos.csv"
EXTRACTS = {
    "catalogo_activos.csv": "ACTIVO, cod_activo\nAcción B,1007\n",
    "cat_perfil_riesgo.csv": "cod_perfil_riesgo,perfil_riesgo\n1467,Conservador\n",
    PESO_FILE: f"""{",".join(get_column_names(RAW_LOCAL))}
2024,5,15,1,FICs,1007,300,1467,PN,2024,5
2024,5,15,1,FICs,1007,300.00,1467,PN,2024,5
2024,5,15,1,,10007,200,,PN,2024,5
2024,5,15,1,FICs,9999,77,1467,PN,2024,5
2024,2,30,1,FICs,1007,55,1467,PN,2024,2
""",
    "historico_aba_usd_internacional.csv": f"""\
{CLIENT_ID},nombre_activo,valor_mercado,tasa_cupon,ingestion_year,ingestion_month,ingestion_day
1,"Fund ""Y"",
class A",500,0,2024,5,15
""",
}
METRICS = [(1, 500, 500, 1000, 2, 1, 2, 50, 50, "Conservador", None)]


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_text(content, encoding="utf-8")
    return str(directory)


def test_refresh_resumes_after_failure_and_publishes_all_layers(
    spark, tmp_path, caplog
):
    input_dir = write_files(tmp_path / "in", EXTRACTS)
    output_dir = str(tmp_path / "out")
    caplog.set_level("INFO", "holdings_spark")
    with stopping_before_commit("final"):
        refresh(spark, input_dir, output_dir, database_prefix="t_")
    assert_same_rows(
        refresh(spark, input_dir, output_dir, database_prefix="t_"), METRICS
    )

    assert "catalogo_banca.csv is absent" in caplog.text
    assert "historico_macroactivos has 5 rows" in caplog.text
    for layer in ("raw", "clean", "final", "views"):
        assert len(list(Store(spark, f"{output_dir}/{layer}").commits())) == 1
    new_session = spark.newSession()
    assert new_session.table("t_final.posiciones_cop").count() == 3
    rejects_df = new_session.table("t_final.rechazos_cop").select(
        "failed_column", "failed_text"
    )
    assert_same_rows(rejects_df, [("fecha", "2024-2-30")])
    views.publish_views(spark, f"{output_dir}/final")
    for name in views.VIEWS:
        assert new_session.table(f"t_views.{name}").dtypes == spark.table(name).dtypes
        assert_same_rows(new_session.table(f"t_views.{name}"), spark.table(name))


def test_published_views_reflect_changed_files_and_merges(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = write_files(
        tmp_path / "in", {PESO_FILE: ",".join(get_column_names(RAW_LOCAL))}
    )
    assert refresh(spark, input_dir, output_dir, database_prefix="u_").isEmpty()
    write_files(tmp_path / "in", EXTRACTS)
    assert_same_rows(
        refresh(spark, input_dir, output_dir, database_prefix="u_"), METRICS
    )
    assert_same_rows(spark.table("u_views.vw_metricas_cliente"), METRICS)

    june_tables = {RAW_LOCAL: parse_csv_rows("2024,6,15,2,FICs,1007,40,1467,PN,2024,6")}
    merge.merge_new_extracts(
        spark, write_tables(tmp_path / "june", june_tables), f"{output_dir}/final"
    )
    read_table = spark.newSession().table
    assert_same_rows(
        read_table("u_views.vw_metricas_cliente").select(CLIENT_ID, "aum_cop"),
        [(2, 40)],
    )
    assert read_table("u_views.vw_portafolio_total").count() == 4


def test_refresh_raises_when_no_extracts_are_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh(spark, str(tmp_path / "mistyped"), str(tmp_path / "out"))


def test_deliveries_load_atomically_and_exactly_once(spark, tmp_path, caplog):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    peso_csv = f"ABA,{CLIENT_ID}\n5,1\n6\n7,1,too long\n"
    write_files(landing_dir / "1", {PESO_FILE: peso_csv})
    write_files(
        landing_dir / "2",
        {PESO_FILE: peso_csv, "catalogo_banca.csv": "cod_banca,banca\nPN,\n"},
    )
    store = Store(spark, output_dir)

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(store.read(table).select("id_entrega", *columns))

    with stopping_before_commit():
        ingest.load_delivery_folders(spark, str(landing_dir), output_dir)
    ingest.load_delivery_folders(spark, str(landing_dir), output_dir)
    assert "catalogo_banca.csv is absent in 1 deliveries" in caplog.text
    assert read_rows(RAW_LOCAL, "aba", CLIENT_ID) == [(1, "5", "1"), (1, "6", None)]
    assert read_rows(BANKS) == []
    assert read_rows(ingest.QUARANTINE, "num_linea", "contenido") == [
        (1, 4, b"7,1,too long")
    ]
    assert read_rows(ingest.PENDING_QUARANTINE) == [(2,)]

    write_files(
        landing_dir / "2", {"catalogo_banca.csv": "cod_banca,banca\nPN,Personas\n"}
    )
    report_df = ingest.load_delivery_folders(spark, str(landing_dir), output_dir)
    assert read_rows(RAW_LOCAL, "aba") == [(1, "5"), (1, "6"), (2, "5"), (2, "6")]
    assert read_rows(BANKS, "banca") == [(2, "Personas")]
    assert read_rows(ingest.QUARANTINE) == [(1,), (2,)]
    assert read_rows(ingest.PENDING_QUARANTINE) == []
    assert_same_rows(
        report_df.groupBy("status").count(), [("loaded", 3), ("absent", 7)]
    )


def test_deliveries_update_views_and_segments_exactly_once_after_failure(
    spark, tmp_path
):
    may = date(2024, 5, 15)
    header = ",".join(get_column_names(RAW_LOCAL))
    existing_tables = {
        LOCAL: [peso_lot(1, may, 10), peso_lot(2, may, 900)],
        ASSETS: [("1007", "A")],
        BANKS: [("PN", "Old")],
        SEGMENTS: [(1, 0, 10, 1, 100, 0), (2, 1, 900, 1, 100, 0)],
    }
    csv_line = "2024,6,15,1,FICs,1008,800,1467,PN,2024,6"
    landing_dir = tmp_path / "in"
    for delivery_id, bank_name in [("9", "Ninth"), ("10", "Tenth"), ("11", "")]:
        delivery_files = {
            PESO_FILE: f"{header}\n{csv_line}"
            + "\n2024,7,1,3,FICs,1007,5" * (bank_name == ""),
            "catalogo_activos.csv": "cod_activo,activo\n1008,B",
            "catalogo_banca.csv": f"cod_banca,banca\nPN,{bank_name}",
        }
        write_files(landing_dir / delivery_id, delivery_files)
    job_args = [
        spark,
        write_tables(tmp_path / "data", existing_tables),
        f"{tmp_path}/out",
        str(landing_dir),
        "d_",
    ]

    with stopping_before_commit("views", skip=1):
        refresh_from_deliveries(*job_args)
    expected = [(1, 1, 800, 1, 100, 0, 2, True, None, "Tenth")]
    expected += [(2, 1, 900, 1, 100, 0, 1, False, None, None)]
    assert_same_rows(refresh_from_deliveries(*job_args), expected)
    assert_same_rows(
        spark.newSession().table(f"d_final.{SEGMENTS}"), [r[:6] for r in expected]
    )
    assert (
        spark.table("d_deliveries.load_report").filter("status = 'refused'").count()
        == 1
    )


def test_cleaning_rerun_overwrites_outputs(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    typed_rows = collect_sorted_rows(
        cleaning.clean_international_history(spark, awkward_dir, store.location)
    )
    cleaning.clean_international_history(spark, awkward_dir, store.location)
    assert_same_rows(store.read(INTERNATIONAL), typed_rows)
    assert (
        store.read("limpio_usd").count()
        == len(typed_rows) + store.read("rechazos_usd").count()
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    april = date(2024, 4, 15)
    may = date(2024, 5, 15)
    june = date(2024, 6, 15)
    existing_lots = [
        peso_lot(1, april, 1),
        *[peso_lot(1, may, 2), peso_lot(2, may, 3)] * 2,
    ]
    incoming_csv = (
        "2024,5,15,1,FICs,1007,4,1467,PN,2024,5\n2024,6,15,1,FICs,1007,5,1467,PN,2024,6"
    )
    data_dir = write_tables(
        tmp_path / "data",
        {LOCAL: existing_lots, RAW_LOCAL: parse_csv_rows(incoming_csv)},
    )
    store = Store(spark, str(tmp_path / "out"))
    for june_action in ("added", "replaced"):
        actions_df = merge.merge_new_extracts(spark, data_dir, store.location)
        assert_same_rows(
            actions_df.select(CLIENT_ID, "fecha", "action"),
            [
                (1, april, "kept"),
                (1, may, "replaced"),
                (2, may, "kept"),
                (1, june, june_action),
            ],
        )
        assert_same_rows(
            store.read(LOCAL).select(CLIENT_ID, "fecha", "aba"),
            [(1, april, 1), (1, may, 4), (2, may, 3), (2, may, 3), (1, june, 5)],
        )
    assert store.latest().date_folders(LOCAL) == [
        "fecha=2024-05-15",
        "fecha=2024-06-15",
    ]


def test_cli_exposes_jobs_queries_and_streams():
    assert {
        "refresh",
        "client_metrics",
        "segment_clients",
        "follow",
    } < discover_commands().keys()
    argv = "client_report data --clients 4 5 --start 2024-01-31".split()
    options = build_parser().parse_args(argv)
    assert (options.clients, options.start, options.end) == (
        [4, 5],
        date(2024, 1, 31),
        None,
    )


def test_cli_runs_sql_and_saves_result(spark, awkward_dir, tmp_path):
    sql = "SELECT DISTINCT moneda, :n + 1 AS n FROM vw_portafolio_total WHERE moneda = :currency"
    options = [
        "--sql",
        sql,
        "--parameters",
        "n=1",
        "currency=USD",
        "--save",
        str(tmp_path / "r"),
    ]
    run(
        spark,
        build_parser().parse_args(["query_published_views", awkward_dir, *options]),
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "r")), [("USD", 2)])

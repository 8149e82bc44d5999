"""Cleaning tests with hand-computed results. The clients and malformed rows are synthetic."""

from datetime import date
from decimal import Decimal

from holdings_spark.operators import cleaning
from holdings_spark.operators.impute import impute
from holdings_spark.operators.repair import VALUE_COLUMNS
from holdings_spark.schemas import CLIENT_ID, RAW_INTERNATIONAL, RAW_LOCAL
from tests.support import assert_same_rows, parse_csv_rows, make_df

SHIFTED_ROWS = """
    2024,5,15,10010000001,FICs,1007,2500.5,1467,PN,2024,5
    2024,5,15,10010000002FICs,1007,350000.25,1468,PN,2024,5,
    2024,5,15,100,10000003,Renta Variable,1004,98000.75,1468,PR,2024
    2024,5,10000004,100,FICs,1007,700.0,1467,PN,2024,5
    2024,5,15,10010000005,FICs,10007,800.0,1467,PN,2024,5
    2024,5,15,100,10000006,FICs,10007,45000.25,1467,PN,2024
    2024,5,15,1.00114E+12,FICs,1007,900.0,1467,PN,2024,5
    2024,5,15,,FICs,1007,500.0,1467,PN,2024,5
    2024,,15,10010000009,FICs,1007,600.0,1467,PN,2024,4
    2024,5,15,10010000010,FICs,1007,100.50,1467,PN,2024,5
    2024,5,15,10010000011,FICs,1007,100000,1467,PN,2024,5
    2024,11,15,10010000012Renta Variable,1004,620000.5,1468,PR,2024,11,
    2024,5,15,10010000001,FICs,1007,2500.50,1467,PN,2024,5
"""
REPAIRED_ROWS = """
    5,15,10010000001,FICs,1007,2500.5,1467,PN
    5,15,10010000002,FICs,1007,350000.25,,PN
    5,15,10010000003,Renta Variable,1004.0,98000.75,1468,PR
    5,1,10010000004,FICs,1007,700.0,1467,PN
    5,15,10010000005,FICs,1007,800.0,1467,PN
    5,15,10010000006,FICs,1007,45000.25,1467,PN
    5,15,1.00114E+12,FICs,1007,900.0,1467,PN
    4,15,10010000009,FICs,1007,600.0,1467,PN
    5,15,10010000010,FICs,100.5,100.5,1467,PN
    5,15,10010000011,FICs,1007,100000.0,1467,PN
    11,15,10010000012,Renta Variable,1004,620000.5,1468.0,11
"""
USD_ROWS = """
    2024,5,15,1,AAA,C1,I1,Bond X,10,400.0,06/15/2030,4.5
    2024,5,15,1,AAA,C1,I1,Bond X,10,400.0,06/15/2030,4.5
    2024,5,15,1,AAA,C1,I1,Bond X,10.0,400.0,06/15/2030,4.5
    2024,5,15,2,,C2,I2,Fund Y,2.5,250.0,1/5/2031,0
    2024,5,15,3,BBB,C3,I3,Bond Z,1,90.0,06/15/2030,
    2024,5,15,4,CCC,C4,I4,Note,W,1,80.0,12/31/2030
    2024,5,15,5,,C5,I5,Note V,1,70.0,06/15/2030,3/5/2030
    2024,5,15,5,Desconocido,C5,I5,Note V,1,70.0,06/15/2030,3/5/2030
    2024,,31,6,EEE,C6,I6,Note U,x,60.0,,2.0
"""

IMPUTATION_COLUMNS = [
    "new_id_sistema",
    "new_cod_activo",
    "new_macroactivo",
    "new_cod_perfil",
    "new_cod_banca",
]
IMPUTATION_SCHEMA = ", ".join(f"{column} string" for column in IMPUTATION_COLUMNS)


def test_repair_realigns_shifted_columns(spark):
    repaired_df = cleaning.deduplicate_and_repair_local(
        make_df(spark, RAW_LOCAL, parse_csv_rows(SHIFTED_ROWS))
    )
    actual = repaired_df.select(
        "new_month", "new_ingestion_day", "new_id_sistema", *VALUE_COLUMNS
    )
    assert_same_rows(actual, parse_csv_rows(REPAIRED_ROWS))


def test_imputes_most_frequent_values_per_client(spark):
    majority = ("1", "1007", "FICs", "1467", "PN")
    mostly_missing = ("3", None, "FICs", "1467", "PN")
    cases = [
        (majority, majority),
        (majority, majority),
        (("1", "1007", None, "", None), majority),
        (("1", None, "FICs", "1468", "PN"), majority),
        (("2", "1004", "Bonos", None, "PR"), ("2", "1004", "Bonos", "1466", "PR")),
        (("2", "1004", "Bonos", "", "PR"), ("2", "1004", "Bonos", "", "PR")),
        (mostly_missing, mostly_missing),
        (mostly_missing, mostly_missing),
        (("3", "1007", "FICs", "1467", "PN"), ("3", "1007", "FICs", "1467", "PN")),
        (("4", "1004", "Bonos", "1468", "PR"), ("4", "1004", "Bonos", "1467", "PN")),
        (("4", None, None, "1467", "PN"), ("4", "1004", None, "1467", "PN")),
    ]
    input_rows, expected = zip(*cases)
    assert_same_rows(impute(make_df(spark, IMPUTATION_SCHEMA, input_rows)), expected)


def test_impute_without_overwrite_fills_only_missing_values(spark):
    majority = ("1", "1007", "FICs", "1467", "PN")
    minority = ("1", "1007", "Bonos", "1468", "PR")
    df = make_df(
        spark,
        IMPUTATION_SCHEMA,
        [majority, majority, minority, ("1", "1007", None, "", None)],
    )
    assert_same_rows(
        impute(df, overwrite=False), [majority, majority, minority, majority]
    )


def test_usd_rows_are_dropped_deduplicated_cast_or_rejected(spark):
    raw_df = make_df(spark, RAW_INTERNATIONAL, parse_csv_rows(USD_ROWS))
    cast_result = cleaning.type_international(cleaning.clean_international(raw_df))
    bond = (1, "AAA", Decimal(10), date(2030, 6, 15))
    assert_same_rows(
        cast_result.accepted.select(
            CLIENT_ID, "simbol", "cantidad", "fecha_vencimiento"
        ),
        [bond, bond, (2, "Desconocido", Decimal("2.5"), date(2031, 1, 5))],
    )
    assert_same_rows(
        cast_result.rejects.select(CLIENT_ID, "failed_column", "failed_text"),
        [*[("5", "tasa_cupon", "3/5/2030")] * 2, ("6", "fecha", "2024--31")],
    )
    assert_same_rows(cleaning.find_international_rejects(raw_df), cast_result.rejects)

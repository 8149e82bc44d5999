"""Tests for type conversions, percentages and CSV splitting. All malformed input is synthetic."""

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from holdings_spark.functions import cells, money
from holdings_spark.schemas import MONEY
from tests.support import assert_same_rows, make_df


def apply_conversion(spark, convert, texts) -> dict:
    df = make_df(spark, "cell string", [(text,) for text in texts])
    return dict(df.select("cell", convert(F.col("cell"))).collect())


def test_only_exact_missing_markers_become_null(spark):
    non_markers = [" NA", "none", " ", "NAN", "0"]
    expected = dict.fromkeys(cells.MISSING_MARKERS) | {
        text: text for text in non_markers
    }
    assert (
        apply_conversion(spark, lambda _: cells.null_if_missing("cell"), expected)
        == expected
    )


def test_float_normalization_is_lossless_and_idempotent(spark):
    unchanged_inputs = ["1e3", " 5", "5.", ".50", "+5", "5\n", "1.50\n", "100.5", None]
    expected = {text: text for text in unchanged_inputs} | {
        "7": "7.0",
        "-007": "-007.0",
        "7.00": "7.0",
        "100.50": "100.5",
        "1.0200300": "1.02003",
        "9" * 60 + ".10": "9" * 60 + ".1",
        "0." + "01" * 20_000 + "0": "0." + "01" * 20_000,
    }
    assert apply_conversion(spark, cells.float_spelling, expected) == expected
    renormalized = apply_conversion(spark, cells.float_spelling, expected.values())
    assert all(before == after for before, after in renormalized.items())


def test_to_decimal_rounds_half_up_and_returns_null_on_overflow_or_invalid_input(spark):
    valid_cases = {
        " +12.5 ": "12.5",
        ".5": "0.5",
        "5.": "5",
        "5.e2": "500",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.00004" + "9" * 80: "0",
        "9999999999999999.99994": "9999999999999999.9999",
        "1" + "0" * 70 + "e-70": "1",
        "0E+50": "0",
        "1E-999999999": "0",
        "1e-99999999999999999999": "0",
    }
    invalid_inputs = [
        "9999999999999999.99995",
        "1E+2147483647",
        "1e",
        ".",
        "1,5",
        "\t1",
        "1\n",
        "٣",
        "inf",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert (
        apply_conversion(
            spark, lambda column: cells.to_decimal(column, MONEY), expected
        )
        == expected
    )


def test_parses_integers_in_any_numeric_notation(spark):
    invalid_inputs = [
        "17.5",
        "17." + "0" * 50 + "1",
        "15e-1",
        "1e-400",
        str(2**63),
        "1e19",
        "CL-1",
        "0x",
        "",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "17": 17,
        " 17.000 ": 17,
        "1700e-2": 17,
        "0" * 40 + "17": 17,
        "1.00114E+12": 1_001_140_000_000,
        "-0.0e-5": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert apply_conversion(spark, cells.to_whole_number, expected) == expected


def test_snapshot_dates_must_be_valid_calendar_dates(spark):
    invalid_inputs = [
        "2023|2|29",
        "2024.0|1|1",
        "0000|1|1",
        "2024|5x|1",
        "2024|.5|1",
        "2024|1| 1",
        "2024|1|",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2024|2|29": date(2024, 2, 29),
        "2024|5.0|15.0": date(2024, 5, 15),
        "2024|051|1234": date(2024, 5, 12),
        "0001|1|1": date(1, 1, 1),
        "1582|10|10": date(1582, 10, 10),
    }

    def parse_date(column):
        return cells.parse_snapshot_date(
            *(F.split(column, r"\|")[index] for index in range(3))
        )

    assert apply_conversion(spark, parse_date, expected) == expected


def test_parses_maturity_dates_as_month_day_year(spark):
    invalid_inputs = [
        "31/12/2030",
        "2/30/2030",
        "3/5/30",
        "3/5/2030 ",
        "2030-03-05",
        "1/1/0000",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "3/5/2030": date(2030, 3, 5),
        "12/31/9999": date.max,
    }
    assert apply_conversion(spark, cells.month_first_date, expected) == expected


def test_percentages_avoid_double_rounding(spark):
    rng = random.Random(1)
    unscaled = [
        (123_449_996, 10**9),
        (12_345, 10**5),
        (-12_345, 10**5),
        (10**29, 3),
        (1, -(10**33)),
    ]
    unscaled += [
        (rng.randrange(-(10**24), 10**24), rng.randrange(1, 10**24)) for _ in range(200)
    ]
    with localcontext(prec=80):
        amounts = [
            (Decimal(part).scaleb(-4), Decimal(total).scaleb(-4))
            for part, total in unscaled
        ]
        two_places = Decimal("0.01")
        expected = [
            (a, b, (100 * a / b).quantize(two_places, ROUND_HALF_UP))
            for a, b in amounts
        ]
    expected += [(Decimal(1), Decimal(0), None), (None, Decimal(1), None)]
    df = make_df(
        spark, "a decimal(38,4), b decimal(38,4)", [row[:2] for row in expected]
    )
    assert_same_rows(df.select("*", money.rounded_percent("a", "b")), expected)


def test_format_money_rounds_half_to_even(spark):
    expected = {
        "1234.5": "$ 1,234",
        "1235.5": "$ 1,236",
        "-5": "$ -5",
        "-0.3": "$ -0",
        None: None,
    }
    assert (
        apply_conversion(
            spark, lambda c: money.format_money(c.cast(MONEY), 0), expected
        )
        == expected
    )

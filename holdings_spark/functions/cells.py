"""Parse string cells as missing values, numbers or dates.

Conversions return null for unparseable input, with or without ANSI mode. Patterns are anchored
with ``\\A`` and ``\\z`` because Java's ``$`` also matches before a trailing newline.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Missing-value markers written by spreadsheets and data tools.
MISSING_MARKERS = (
    "",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE]([+-]?[0-9]++)"
_WITHOUT_EXPONENT = rf"\A *{_MANTISSA} *\z"
_ZERO = r"\A *[+-]?[0.]++(?![1-9])"
_MAX_DIGITS = 38

NUMBER = rf"\A *{_MANTISSA}(?:{_EXPONENT})? *\z"
INTEGER = r"\A *[+-]?[0-9]++ *\z"


def null_if_missing(column: str) -> Column:
    """Return the column value, or null if it is a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"IF(`{column}` IN ({markers}), NULL, `{column}`)")


def nullify_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing-value markers with null in the given columns."""
    return df.withColumns({column: null_if_missing(column) for column in columns})


def float_spelling(cell: Column) -> Column:
    """Losslessly normalize a plain numeric string to float format: 7 to 7.0, 1.50 to 1.5."""
    trimmed = F.regexp_replace(cell, r"\A(-?[0-9]++\.[0-9](?:0*+[1-9])*+)0++\z", "$1")
    return (
        F.when(cell.rlike(r"\A-?[0-9]++\z"), F.concat(cell, F.lit(".0")))
        .when(cell.endswith("0"), trimmed)
        .otherwise(cell)
    )


def to_decimal(cell: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero; return null on invalid input or overflow."""
    # An exponent beyond this bound always overflows or rounds to zero, so skip the cast: it would
    # make the JVM compute a power of ten with up to two billion digits.
    exponent = _extract_exponent(cell)
    max_exponent = F.length(cell) + _MAX_DIGITS
    value = cell.try_cast(decimal_type)
    return (
        F.when(cell.rlike(_WITHOUT_EXPONENT), value)
        .when(~cell.rlike(NUMBER), None)
        .when(
            cell.rlike(_ZERO) | (exponent < -max_exponent), F.lit(0).cast(decimal_type)
        )
        .when(exponent <= max_exponent, value)
    )


def to_whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer in any numeric notation, such as 17, 17.0 or 1.7E+1."""
    scale = F.length(F.regexp_extract(cell, r"\.([0-9]*+)", 1))
    digits = F.regexp_replace(cell, r"[eE].*|[^0-9]", "")
    trailing_zeros = F.length(F.regexp_extract(F.reverse(digits), "0*", 0))
    is_integer = cell.rlike(_ZERO) | (scale - trailing_zeros <= _extract_exponent(cell))
    parsed = F.when(
        is_integer, to_decimal(cell, DecimalType(_MAX_DIGITS, 0)).try_cast("long")
    )
    return F.when(cell.rlike(r"\A[0-9]{1,18}\z"), cell.try_cast("long")).otherwise(
        parsed
    )


def parse_snapshot_date(year: Column, month: Column, day: Column) -> Column:
    """Parse a date from its parts, truncating month and day at a dot, then to two characters."""
    parts = [
        F.substring(F.substring_index(part, ".", 1), 1, 2) for part in (month, day)
    ]
    return _try_parse_date(F.concat(year, F.lit("-"), parts[0], F.lit("-"), parts[1]))


def month_first_date(cell: Column) -> Column:
    """Parse a date in month/day/year format, such as 3/5/2030."""
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    return F.when(
        cell.rlike(pattern),
        _try_parse_date(F.regexp_replace(cell, pattern, "$3-$1-$2")),
    )


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit`` fails for years before 1000, which input typos can produce."""
    return F.expr(f"DATE '{day.isoformat()}'")


def _extract_exponent(cell: Column) -> Column:
    exponent_text = F.nullif(F.regexp_extract(cell, _EXPONENT, 1), F.lit(""))
    return F.coalesce(exponent_text.try_cast("double"), F.lit(0.0))


def _try_parse_date(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )

"""Exact sums, percentages and display formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from holdings_spark.schemas import MONEY_TOTAL

_TOTAL_TYPE = MONEY_TOTAL.simpleString()


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if all are null."""
    return F.sum(amount).cast(_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if all are null."""
    return zero_if_null(total(amount))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percent(numerator: str, denominator: str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return (
        F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))
        * 100
    )


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return the percentage rounded to two decimal places, or null if the denominator is 0.

    Rounds half away from zero. Decimal division keeps only six decimal places, so double rounding
    would turn 12.3449996 into 12.35. Subtracting the remainder first truncates the quotient to
    three decimal places, which is enough to round correctly.
    """
    scaled_numerator = F.col(numerator).cast(DecimalType(31, 4)) * 100_000
    divisor = F.col(denominator)
    truncated = F.try_divide(
        scaled_numerator - F.try_mod(scaled_numerator, divisor), divisor * 1000
    )
    return F.round(truncated, 2).cast(DecimalType(38, 2))


def format_money(amount: Column | str, decimals: int) -> Column:
    """Format an amount for display, rounding half to even: ``$ 1,234.50``."""
    return F.concat(F.lit("$ "), F.format_number(amount, decimals))

"""Cast string columns to their target types and reject rows that fail conversion."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from holdings_spark.functions import cells
from holdings_spark.sources.scratch import stage

_TYPED_PREFIX = "_typed_"
_FAILURE_PREDICATE = "_failure.failed_column IS NOT NULL"


class Conversion(NamedTuple):
    """A rule for parsing text into a typed column. Null input is allowed unless ``required``."""

    column: str
    text: Column
    value: Column
    required: bool = False


def whole_number_conversion(column: str, source: str) -> Conversion:
    return Conversion(
        column, F.col(source), cells.to_whole_number(F.col(source)), required=True
    )


def snapshot_date_conversion(
    column: str, year: str, month: str, day: str
) -> Conversion:
    date_parts = [F.col(year), F.col(month), F.col(day)]
    text = F.array_join(F.array(*date_parts), "-", null_replacement="")
    return Conversion(
        column, text, cells.parse_snapshot_date(*date_parts), required=True
    )


def decimal_conversion(
    column: str, source: str, decimal_type: DecimalType
) -> Conversion:
    return Conversion(
        column, F.col(source), cells.to_decimal(F.col(source), decimal_type)
    )


def month_first_date_conversion(column: str, source: str) -> Conversion:
    return Conversion(column, F.col(source), cells.month_first_date(F.col(source)))


class ConversionResult(NamedTuple):
    """The result of applying type conversions to a DataFrame of strings.

    Attributes:
        annotated: all input rows, with typed values and failure details in underscore-prefixed
            columns. Persisting this DataFrame avoids repeating the conversions.
        columns: SQL expressions that select the typed table from converted and passthrough columns.
    """

    annotated: DataFrame
    columns: Sequence[str]

    @property
    def checked(self) -> DataFrame:
        """All input rows, with ``failed_column`` and ``failed_text`` (both null on success)."""
        return self.annotated.select(self._with_reason())

    @property
    def accepted(self) -> DataFrame:
        return _with_typed_values(
            self.annotated.filter(f"NOT ({_FAILURE_PREDICATE})")
        ).selectExpr(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        return self.annotated.filter(_FAILURE_PREDICATE).select(self._with_reason())

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return accepted and rejected rows, computed once and staged with only the output columns."""
        reject_struct = F.when(
            F.expr(_FAILURE_PREDICATE), F.struct(self._with_reason())
        )
        outcomes_df = _with_typed_values(
            self.annotated.withColumn("_reject", reject_struct)
        )
        staged_df = stage(outcomes_df.selectExpr(*self.columns, "_reject"), "zstd")
        is_rejected = F.col("_reject.failed_column").isNotNull()
        accepted_df = staged_df.filter(~is_rejected).drop("_reject")
        return accepted_df, staged_df.filter(is_rejected).select("_reject.*")

    def _with_reason(self) -> list[str]:
        input_cols = [
            column for column in self.annotated.columns if not column.startswith("_")
        ]
        return [*input_cols, "_failure.failed_column", "_failure.failed_text"]


def apply_conversions(df: DataFrame, conversions: Sequence[Conversion]) -> DataFrame:
    """Add typed columns and record each row's first failure, in the order of ``conversions``."""
    typed_cols = {
        conversion.column: _TYPED_PREFIX + conversion.column
        for conversion in conversions
    }
    typed_df = df
    for conversion in conversions:
        # A plain projection would be inlined into downstream filters and parsed again there.
        # One generator per value also keeps each generated method small enough for the JIT.
        typed_df = typed_df.select(
            "*",
            F.explode(F.array(conversion.value)).alias(typed_cols[conversion.column]),
        )

    def build_failure_expr(conversion: Conversion) -> Column:
        has_failed = F.isnull(typed_cols[conversion.column])
        if not conversion.required:
            has_failed &= conversion.text.isNotNull()
        reason = [
            F.lit(conversion.column).alias("failed_column"),
            conversion.text.alias("failed_text"),
        ]
        return F.when(has_failed, F.struct(*reason))

    return typed_df.withColumn(
        "_failure", F.coalesce(*map(build_failure_expr, conversions))
    )


def _with_typed_values(annotated_df: DataFrame) -> DataFrame:
    """Rename typed columns to their target names, replacing any existing columns."""
    renames = {
        c: c.removeprefix(_TYPED_PREFIX)
        for c in annotated_df.columns
        if c.startswith(_TYPED_PREFIX)
    }
    return annotated_df.drop(*renames.values()).withColumnsRenamed(renames)

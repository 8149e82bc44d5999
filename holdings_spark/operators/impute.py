"""Mode imputation of asset class, risk profile, bank and asset code from each client's rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_spark.relational.buckets import BUCKET_KEY, join_bucketed
from holdings_spark.relational.groups import (
    mode_per_group,
    count_values_per_group,
    winner,
)
from holdings_spark.relational.joins import join_lookup
from holdings_spark.sources.scratch import stage

# The risk profile code of a client who was never profiled.
DEFAULT_PROFILE = "1466"

# Represents a missing asset code when computing the mode. Numeric codes take precedence in a tie.
MISSING_CODE_PLACEHOLDER = "NaN"

_CLIENT_KEY = ["new_id_sistema"]
HOLDING_KEY = [*_CLIENT_KEY, "new_cod_activo"]


def impute(repaired_df: DataFrame, overwrite: bool = True) -> DataFrame:
    """Impute repaired rows with each client's most frequent values, choosing the smallest on a tie.

    The mode is computed per client and asset for the asset class, and per client for the rest. Null
    and empty values are ignored, except for missing asset codes: these stay null if missing is the
    client's most frequent value. Existing asset codes are never overwritten.

    Args:
        repaired_df: deduplicated rows, ideally from a stored table since they are read twice. They
            are not shuffled if that table is bucketed by ``HOLDING_KEY``.
        overwrite: also replace a class, profile or bank that differs from the mode, which erases
            real profile changes over time. If false, only missing values are filled.
    """

    def impute_column(column: str, mode_col: str) -> Column:
        preferred_values = [] if overwrite else [_null_if_empty(column)]
        return F.coalesce(*preferred_values, mode_col, column)

    modes_df = stage(_compute_modes(repaired_df))
    if BUCKET_KEY in repaired_df.columns:
        joined_df = join_bucketed(repaired_df, modes_df, HOLDING_KEY)
    else:
        joined_df = join_lookup(repaired_df, modes_df, HOLDING_KEY, row_counts="n_rows")
    asset_code_mode = F.nullif("usual_asset", F.lit(MISSING_CODE_PLACEHOLDER))
    profile = impute_column("new_cod_perfil", "usual_profile")
    return joined_df.withColumns(
        {
            "new_macroactivo": impute_column("new_macroactivo", "usual_class"),
            "new_cod_perfil": F.coalesce(profile, F.lit(DEFAULT_PROFILE)),
            "new_cod_banca": impute_column("new_cod_banca", "usual_bank"),
            "new_cod_activo": F.coalesce("new_cod_activo", asset_code_mode),
        }
    ).selectExpr(*repaired_df.columns)


def _compute_modes(repaired_df: DataFrame) -> DataFrame:
    """Return the modes and row count for each client and asset code.

    Partial aggregation before the shuffle reduces even a heavily skewed client to a few rows.
    Bucketed input is aggregated per bucket, so per-task state does not grow with the table.
    """
    bucket_cols = [BUCKET_KEY] if BUCKET_KEY in repaired_df.columns else []
    value_counts_df = stage(
        repaired_df.groupBy(
            *bucket_cols,
            *HOLDING_KEY,
            _null_if_empty("new_macroactivo").alias("usual_class"),
            _null_if_empty("new_cod_perfil").alias("usual_profile"),
            _null_if_empty("new_cod_banca").alias("usual_bank"),
        )
        .count()
        .drop(BUCKET_KEY),
        "zstd",
    ).withColumn(
        "usual_asset", F.coalesce("new_cod_activo", F.lit(MISSING_CODE_PLACEHOLDER))
    )
    holding_modes_df = (
        count_values_per_group(
            value_counts_df, HOLDING_KEY, ["usual_class"], weight="count"
        )
        .groupBy(HOLDING_KEY)
        .agg(winner("usual_class"), F.sum("votes").alias("n_rows"))
    )
    client_mode_cols = ["usual_profile", "usual_bank", "usual_asset"]
    client_modes_df = mode_per_group(
        value_counts_df, _CLIENT_KEY, client_mode_cols, weight="count"
    )
    return join_lookup(holding_modes_df, client_modes_df, _CLIENT_KEY)


def _null_if_empty(column: str) -> Column:
    return F.nullif(column, F.lit(""))

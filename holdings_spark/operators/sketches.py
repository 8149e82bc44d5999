"""Approximate aggregations that scan every row but shuffle only fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_spark.functions.cells import nullify_missing_values
from holdings_spark.operators.profiling import (
    Tables,
    unpivot_non_missing_cells,
    restore_column_names,
    aggregate_per_column,
    profile_each_table,
)
from holdings_spark.operators.trends import balances
from holdings_spark.schemas import CLIENT_ID

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
HLL_REGISTERS_LOG2 = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Partial sketches are first merged into this many groups so no single task receives them all.
MERGE_GROUPS = 512


def estimate_column_cardinality(tables: Tables) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column."""

    def build_sketch_sql(column: str) -> str:
        return f"count({column}) AS n, hll_sketch_agg({column}, {HLL_REGISTERS_LOG2}) AS sketch"

    def build_table_sketches(df: DataFrame) -> DataFrame:
        normalized = _with_merge_group(nullify_missing_values(df, df.columns))
        sketches = normalized.groupBy("merge_group").agg(
            aggregate_per_column(df.columns, build_sketch_sql)
        )
        # An empty table has no merge groups, so add empty sketches to keep its columns listed.
        empty_sketches = df.limit(0).agg(
            aggregate_per_column(df.columns, build_sketch_sql)
        )
        return (
            sketches.select("columns").union(empty_sketches).select(F.inline("columns"))
        )

    return (
        profile_each_table(tables, build_table_sketches)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("non_null"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def estimate_frequent_values(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Estimate counts of values that make up at least ``min_share`` of a column's non-missing rows.

    Every such value is returned, and none below half that share. A frequent-items sketch with
    m counters has an error of at most 3.5 / m of the total count. The sketch is sized to keep the
    error below a quarter of ``min_share``, and results are filtered at three quarters of it.
    """
    num_counters = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        _with_merge_group(unpivot_non_missing_cells(tables))
        .groupBy("column_number", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(cell_value, {num_counters})").alias(
                "sketch"
            ),
        )
        .groupBy("column_number")
        .agg(
            F.sum("n").alias("non_null"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
    )
    top_values_sql = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (cell_value, n_rows)"
    )
    return (
        restore_column_names(sketches, tables)
        .selectExpr("*", top_values_sql)
        .filter(F.col("n_rows") >= F.col("non_null") * (0.75 * min_share))
        .select("table_name", "column_name", "cell_value", "n_rows", "non_null")
    )


def estimate_active_clients(positions: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct clients per currency."""
    group_keys = ["moneda", "month_start"]
    monthly_sketches = (
        _with_merge_group(
            positions.withColumn("month_start", F.trunc("fecha", "month"))
        )
        .groupBy(*group_keys, "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(CLIENT_ID, HLL_REGISTERS_LOG2).alias("sketch"),
        )
        .groupBy(group_keys)
        .agg(F.sum("n").alias("n_positions"), F.hll_union_agg("sketch").alias("sketch"))
    )
    month_window = Window.partitionBy("moneda").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def estimate_clients_since(month_offset: int) -> Column:
        range_window = month_window.rangeBetween(month_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(range_window))

    return monthly_sketches.select(
        *group_keys,
        "n_positions",
        F.hll_sketch_estimate("sketch").alias("clients_month"),
        estimate_clients_since(-2).alias("clients_3_months"),
        estimate_clients_since(Window.unboundedPreceding).alias("clients_to_date"),
    )


def estimate_balance_percentiles(positions: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of client balances per date and currency.

    The quantile sketch uses doubles, which cannot represent every balance exactly. Each estimate
    is therefore joined back to the balances to recover its full decimal precision.
    """
    snapshot_keys = ["fecha", "moneda"]
    client_balances = balances(positions).filter("valor IS NOT NULL")
    balance_as_double = F.col("valor").cast("double")
    quantiles = F.percentile_approx(
        balance_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    # Small enough to broadcast: one narrow row per date and currency.
    estimates = F.broadcast(
        client_balances.groupBy(snapshot_keys).agg(quantiles.alias("estimates"))
    )
    decimal_quantiles = [
        F.min(
            F.when(balance_as_double == F.col("estimates")[index], F.col("valor"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    by_snapshot = client_balances.join(estimates, snapshot_keys).groupBy(snapshot_keys)
    return by_snapshot.agg(F.count("*").alias("n_clients"), *decimal_quantiles)


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)

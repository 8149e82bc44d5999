"""Tests that estimates and samples stay within their documented error bounds."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from holdings_spark.equivalent_sql import load_sql
from holdings_spark.operators import sketches
from holdings_spark.plans import profiling, trends
from holdings_spark.schemas import CLIENT_ID, RAW_HISTORIES, get_column_names
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir):
    sql = f"""SELECT table_name, column_name, count(cell), count(DISTINCT cell)
              FROM ({load_sql("input_cells")}) GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2:] for row in collect_sorted_rows(run_sql(data_dir, sql))
    }
    actual = collect_sorted_rows(profiling.approx_column_cardinality(spark, data_dir))
    assert len(actual) == 23
    for table, column, non_null, n_distinct in actual:
        exact_non_null, exact_distinct = exact_counts.get((table, column), (0, 0))
        assert (non_null, n_distinct) == (exact_non_null, approx_count(exact_distinct))


def test_frequent_values(spark, data_dir):
    counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(data_dir, load_sql("value_counts")))
    }
    non_null_counts = Counter()
    for key, count in counts.items():
        non_null_counts[key[:2]] += count
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            profiling.approx_frequent_values(spark, data_dir)
        )
    }
    assert actual.keys() >= {
        key for key in counts if counts[key] >= 0.01 * non_null_counts[key[:2]]
    }
    for key, (n_rows, non_null) in actual.items():
        assert non_null == non_null_counts[key[:2]]
        assert counts[key] >= 0.005 * non_null
        assert n_rows == pytest.approx(counts[key], abs=0.005 * non_null)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    tables = {
        "t": spark.range(500_000, numPartitions=20).selectExpr(f"{value_expr} AS c")
    }
    [frequent_row] = collect_sorted_rows(sketches.estimate_frequent_values(tables))
    assert frequent_row == ("t", "c", "often", pytest.approx(5000, abs=1250), 500_000)
    assert collect_sorted_rows(sketches.estimate_column_cardinality(tables)) == [
        ("t", "c", 500_000, approx_count(493_002))
    ]


def test_active_clients(spark, data_dir):
    sql = f"""SELECT moneda, year(fecha) * 12 + month(fecha), {CLIENT_ID}
              FROM ({load_sql("positions")})"""
    positions = collect_sorted_rows(run_sql(data_dir, sql))
    actual = collect_sorted_rows(trends.approx_active_clients(spark, data_dir))
    assert len(actual) == len({row[:2] for row in positions})
    for currency, month_start, n_positions, *estimates in actual:
        month = month_start.year * 12 + month_start.month
        assert n_positions == sum(row[:2] == (currency, month) for row in positions)
        for estimate, window_start in zip(
            estimates, (month, month - 2, 0), strict=True
        ):
            clients = {
                row[2]
                for row in positions
                if row[0] == currency and window_start <= row[1] <= month
            }
            assert estimate == approx_count(len(clients))


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_balance_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT fecha, moneda, list(balance ORDER BY balance)
              FROM ({load_sql("balances")}) WHERE balance IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(trends.approx_balance_percentiles(spark, data_dir))
    for row, (*snapshot_key, balances) in zip(
        actual, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        n = len(balances)
        assert row[:3] == (*snapshot_key, n)
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            ranks = [
                rank for rank, balance in enumerate(balances, 1) if balance == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_percentiles_preserve_decimals_beyond_double_precision(spark):
    day = date(2024, 1, 1)
    amount = Decimal("9007199254740993.0001")
    schema = f"{CLIENT_ID} long, moneda string, fecha date, valor decimal(20,4)"
    actual = sketches.estimate_balance_percentiles(
        make_df(spark, schema, [(1, "COP", day, amount)])
    )
    assert_same_rows(actual, [(day, "COP", 1, amount, amount, amount)])


def test_sampled_rows_are_a_subset_of_the_source_table(spark, data_dir):
    sample = profiling.sample_rows(spark, data_dir).collect()
    for table in RAW_HISTORIES:
        source_counts = Counter(collect_sorted_rows(run_sql(data_dir, f"FROM {table}")))
        sample_counts = Counter(
            tuple(row[name] for name in get_column_names(table))
            for row in sample
            if row[0] == table
        )
        assert sample_counts <= source_counts and sample_counts.total() == min(
            5, source_counts.total()
        )

"""Tests for the generic relational operators, using brute-force references and skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdings_spark.relational import joins
from holdings_spark.relational.components import connected_components
from holdings_spark.relational.groups import (
    mode_per_group,
    with_row_number,
    with_group_total,
)
from holdings_spark.relational.sampling import take_first_rows, sample_rows
from holdings_spark.session import run_concurrently
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    return spark.range(N_ROWS, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, NULL, id % 500) k", "id"
    )


def get_max_partition_size(df) -> int:
    """Return the row count of the largest partition.

    Hashing every column prevents the optimizer from pruning the work being measured.
    """
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.hash(*df.columns))
    )
    return max(row[1] for row in sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, skewed, at_scale, how):
    lookup_df = make_df(
        spark, "k long, v string", [(k, f"v{k}") for k in [None, *range(0, 600, 2)]]
    )
    expected_df = joins.join_null_safe(skewed, lookup_df, ["k"], how)
    assert_same_rows(joins.join_lookup(skewed, lookup_df, ["k"], how), expected_df)


def test_lookup_join_spreads_hot_key_across_partitions(skewed, at_scale):
    lookup_df = skewed.groupBy("k").agg(F.max("id").alias("v"), F.count("*").alias("n"))
    assert (
        get_max_partition_size(joins.join_null_safe(skewed, lookup_df, ["k"], "left"))
        > N_ROWS / 3
    )
    assert (
        get_max_partition_size(joins.join_lookup(skewed, lookup_df, ["k"])) < N_ROWS / 4
    )
    assert (
        get_max_partition_size(
            joins.join_lookup(skewed, lookup_df, ["k"], row_counts="n")
        )
        < N_ROWS / 4
    )


def test_catalog_over_size_limit_is_not_broadcast(spark, skewed, at_scale, monkeypatch):
    catalog_df = make_df(spark, "k long", [(1,)])
    assert "Broadcast" not in get_physical_plan(
        skewed.join(joins.broadcast_if_small(catalog_df), "k")
    )
    monkeypatch.setattr(joins, "MAX_CATALOG_BYTES", 1024)
    assert "Broadcast" in get_physical_plan(
        skewed.join(joins.broadcast_if_small(catalog_df), "k")
    )


def test_with_row_number_matches_window_and_mitigates_skew(skewed, at_scale):
    result_df = with_row_number(skewed, ["k"], [F.desc("id")])
    row_number = F.row_number().over(Window.partitionBy("k").orderBy(F.desc("id")))
    assert_same_rows(result_df, skewed.withColumn("place", row_number))
    assert get_max_partition_size(result_df) < N_ROWS / 3


def test_with_row_number_without_partition_keys(skewed, at_scale):
    assert_same_rows(
        with_row_number(skewed.select("id"), [], ["id"]),
        [(n, n + 1) for n in range(N_ROWS)],
    )


def test_with_group_total_matches_window_and_mitigates_skew(skewed, at_scale):
    result_df = with_group_total(skewed, ["k"], "id", "whole")
    assert_same_rows(
        result_df, skewed.withColumn("whole", F.sum("id").over(Window.partitionBy("k")))
    )
    assert get_max_partition_size(result_df) < N_ROWS / 4


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b", None),
        (1, "a", None),
        (1, None, None),
        (1, None, "z"),
        (2, None, None),
    ]
    df = make_df(spark, "k int, x string, y string", rows)
    assert_same_rows(
        mode_per_group(df, ["k"], ["x", "y"]), [(1, "a", "z"), (2, None, None)]
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(3).sample(range(10**6), 1400)
    chain = nodes[:700]
    star = nodes[700:1200]
    pairs = nodes[1200:]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star)]
    edges += [*zip(pairs[::2], pairs[1::2])] * 2

    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])])
    assert sorted(nodes_by_component.values()) == sorted(expected)


def test_take_first_rows_sorts_nulls_last_and_assigns_unique_row_numbers(spark):
    df = make_df(spark, "x int", [(None,), (2,), (1,), (2,)]).repartition(3)
    assert_same_rows(take_first_rows(df, ["x"], 9), [(1, 1), (2, 2), (3, 2), (4, None)])


def test_sample_of_small_table_returns_all_rows(spark):
    rows = [(None, "a"), ("a", None), ("a", None), (None, None)]
    assert_same_rows(
        sample_rows(make_df(spark, "x string, y string", rows), 5, seed=1), rows
    )
    assert sample_rows(make_df(spark, "x string", []), 5, seed=1).isEmpty()


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    sample = collect_sorted_rows(sample_rows(skewed, 5, seed=1))
    assert len(set(sample)) == 5
    assert collect_sorted_rows(sample_rows(skewed.repartition(3), 5, seed=1)) == sample
    assert collect_sorted_rows(sample_rows(skewed, 5, seed=2)) != sample


def test_sample_is_uniform_across_duplicate_and_unique_rows(spark):
    # Three equal groups: duplicates of a single row, rows repeated ten times, and unique rows.
    value_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 30 ELSE id END AS value"
    df = spark.range(90_000).selectExpr("id % 3 AS kind", value_expr)
    samples = run_concurrently(
        spark, lambda seed: collect_sorted_rows(sample_rows(df, 300, seed)), range(6)
    )
    for sample in samples:
        assert len(sample) == 300
        assert all(
            70 < count < 130 for count in Counter(kind for kind, _ in sample).values()
        )
        assert all(
            count == 1 for (kind, _), count in Counter(sample).items() if kind == 2
        )

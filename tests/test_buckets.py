"""Tests that deduplication and mode imputation keep per-task work small at any table size."""

import re

import pytest

from holdings_spark.operators.cleaning import clean_local
from holdings_spark.relational import buckets
from holdings_spark.schemas import RAW_LOCAL
from tests.support import (
    assert_same_rows,
    parse_csv_rows,
    make_df,
    get_physical_plan,
    capture_physical_plans,
)

MB = 1024 * 1024
MEMORY_PER_PARQUET_BYTE = 60


@pytest.fixture
def tasks_for(spark, monkeypatch):
    def get_task_count(size_bytes: int) -> int:
        monkeypatch.setattr(buckets, "size_in_bytes", lambda _: size_bytes)
        plan = get_physical_plan(
            buckets.distinct_cells(make_df(spark, "cell string", [("a",)]))
        )
        return int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1])

    return get_task_count


@pytest.mark.parametrize("size", [300 * MB, 3000 * MB])
def test_bucket_memory_stays_under_100_mb(tasks_for, size):
    assert size / tasks_for(size) * MEMORY_PER_PARQUET_BYTE < 100 * MB


def test_bucket_count_is_capped_for_huge_tables_and_defaults_for_unknown_size(
    spark, tasks_for
):
    assert tasks_for(300_000 * MB) == int(
        spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    assert tasks_for(2**63 - 1) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_mode_imputation_aggregates_buckets_without_shuffle(spark):
    # Synthetic test data.
    csv_text = """2024,5,15,1,FICs,1007,4,1467,PN,2024,5
        2024,5,15,1,FICs,1007,5,1467,PN,2024,5
        2024,5,15,1,Renta Fija,1007,6,1468,PN,2024,5"""

    def run_cleaning() -> None:
        imputed_df = clean_local(make_df(spark, RAW_LOCAL, parse_csv_rows(csv_text)))
        assert_same_rows(
            imputed_df.select("new_macroactivo", "new_cod_perfil"),
            [("FICs", "1467")] * 3,
        )

    scan_plans = [
        plan
        for plan in capture_physical_plans(spark, run_cleaning)
        if "Bucketed:" in plan
    ]
    assert "Bucketed: true" in scan_plans[0] and "Exchange" not in scan_plans[0]

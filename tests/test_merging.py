"""Tests for the per-snapshot actions reported by a merge."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_spark.operators.merging import (
    replace_snapshots,
    summarize_snapshot_actions,
)
from holdings_spark.schemas import CLIENT_ID
from holdings_spark.sources.scratch import stage
from tests.support import assert_same_rows, make_df

APRIL = date(2024, 4, 15)
MAY = date(2024, 5, 15)
JUNE = date(2024, 6, 15)
LOTS_SCHEMA = f"{CLIENT_ID} bigint, fecha date, aba bigint"


def test_client_ids_are_compared_only_on_overlapping_dates(spark):
    def raise_on_client_read_outside_may(lots_df: DataFrame) -> DataFrame:
        client_id = F.when(F.col("fecha") == MAY, F.col(CLIENT_ID))
        return lots_df.withColumn(
            CLIENT_ID, client_id.otherwise(F.raise_error("compared needlessly"))
        )

    existing_df = stage(
        make_df(
            spark, LOTS_SCHEMA, [(1, APRIL, 1), (1, APRIL, 1), (1, MAY, 2), (2, MAY, 3)]
        )
    )
    incoming_df = stage(
        make_df(spark, LOTS_SCHEMA, [(1, MAY, 4), (3, MAY, None), (1, JUNE, 5)])
    )
    merged_df = replace_snapshots(existing_df, incoming_df)
    assert_same_rows(
        summarize_snapshot_actions(
            raise_on_client_read_outside_may(existing_df),
            raise_on_client_read_outside_may(incoming_df),
            merged_df,
            "aba",
        ),
        [
            (1, APRIL, "kept", 2, 2),
            (1, MAY, "replaced", 1, 4),
            (2, MAY, "kept", 1, 3),
            (3, MAY, "added", 1, None),
            (1, JUNE, "added", 1, 5),
        ],
    )

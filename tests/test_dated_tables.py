"""Tests for the file layout of date-partitioned history tables. All rows are synthetic."""

from datetime import date

import pyarrow.parquet as pq

from holdings_spark.schemas import CLIENT_ID, LOCAL
from holdings_spark.sources import store
from holdings_spark.sources.store import Store
from tests.support import assert_same_rows, make_df, peso_lot

APRIL, MAY = date(2024, 4, 15), date(2024, 5, 15)


def test_skewed_date_and_client_are_split_into_bounded_sorted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "ROWS_PER_SORT", 100, raising=False)
    lots = [peso_lot(i * 7 % 500, MAY, i) for i in range(500)]
    lots += [peso_lot(250, MAY, i) for i in range(500)] + [peso_lot(1, APRIL, 1)] * 2
    with Store(spark, str(tmp_path)).commit() as commit:
        written_df = commit.replace(LOCAL, make_df(spark, LOCAL, lots).coalesce(1))

    assert_same_rows(written_df, lots)
    ids_per_file = [
        pq.read_table(file)[CLIENT_ID].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert max(map(len, ids_per_file)) <= 150 and len(ids_per_file) <= 12
    assert all(client_ids == sorted(client_ids) for client_ids in ids_per_file)


def test_sorted_write_preserves_arbitrary_strings(spark, tmp_path):
    texts = [None, "", " ", "\x1e", "\x1f", "a\x1fb", "Acción\n"]
    lots = [
        peso_lot(1, MAY, 1, asset=asset, bank=bank) for asset in texts for bank in texts
    ]
    lots += [(*[text] * 3, 2, text, text, None, *[text] * 4, MAY) for text in texts]
    with Store(spark, str(tmp_path)).commit() as commit:
        assert_same_rows(commit.replace(LOCAL, make_df(spark, LOCAL, lots)), lots)

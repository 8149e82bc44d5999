"""Tests for output commits, the shared scratch folder and CSV files. All data is synthetic."""

import csv
import io
import itertools
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from holdings_spark.schemas import CLIENT_ID, LOCAL
from holdings_spark.session import run_concurrently
from holdings_spark.sources import scratch, store
from holdings_spark.sources.folders import Folder
from holdings_spark.sources.store import Store
from holdings_spark.sources.tables import read_table
from tests.support import assert_same_rows, make_df, peso_lot, stopping_before_commit


@pytest.fixture
def output(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def test_commit_is_atomic_across_tables(spark, output):
    with output.commit() as commit:
        commit.replace("a", spark.range(1))
        assert not output.has("a")
    with stopping_before_commit(), output.commit() as commit:
        commit.replace_all({"a": spark.range(2), "b": spark.range(2)})
    assert output.read("a").count() == 1
    with pytest.raises(FileNotFoundError):
        output.read("b")

    with output.commit() as commit:
        commit.append("a", spark.range(2))
    assert_same_rows(output.read("a"), [(0,), (0,), (1,)])
    assert output.superseded("a") == [f"{output.location}/a/commit=2"]


def test_upserts_keep_latest_row_and_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    for version in range(6):
        changes = dict.fromkeys([None, version, version // 2], version)
        expected |= changes
        with output.commit() as commit:
            commit.upsert("t", make_df(spark, "k int, v int", changes.items()), ["k"])
        assert_same_rows(output.read("t"), expected.items())
        assert len(output.commits_of("t")) <= 3


def test_replace_dates_preserves_other_partitions(spark, output):
    day1 = date(1, 1, 1)
    day2 = date(2024, 1, 2)
    day3 = date(2024, 1, 3)
    for client, days in enumerate([[day1, day2, day3], [day1, day2], [], [day2]]):
        with output.commit() as commit:
            commit.replace_dates(
                LOCAL, make_df(spark, LOCAL, [peso_lot(client, d, 1) for d in days])
            )
    merged_df = read_table(spark, output.location, LOCAL).select(CLIENT_ID, "fecha")
    assert_same_rows(merged_df, [(1, day1), (3, day2), (0, day3)])


def test_write_mode_sequences_match_in_memory_reference(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    batches = [[(1, 0), (2, 1), (4, 1)], [(2, 2), (3, 1)], [(1, 2)]]

    def check_write_sequence(modes: tuple[str, ...]) -> None:
        name = "_".join(modes)
        output, expected = (
            Store(spark, str(tmp_path / name), database=f"after_{name}"),
            [],
        )
        for step, (mode, batch) in enumerate(zip(modes, batches)):
            new_rows = [(client, days[day], step) for client, day in batch]
            retained_by_mode = {
                "replace": [],
                "append": expected,
                "replace_dates": [
                    row for row in expected if row[1] not in {r[1] for r in new_rows}
                ],
                "upsert": [
                    row for row in expected if row[0] not in {r[0] for r in new_rows}
                ],
            }
            expected, lots_df = retained_by_mode[mode] + new_rows, make_df(
                spark, LOCAL, [peso_lot(*row) for row in new_rows]
            )
            with output.commit() as commit:
                getattr(commit, mode)(
                    LOCAL, lots_df, *[[CLIENT_ID]] * (mode == "upsert")
                )
        for result_df in (output.read(LOCAL), spark.table(f"after_{name}.{LOCAL}")):
            assert_same_rows(result_df.select(CLIENT_ID, "fecha", "aba"), expected)

    mode_permutations = itertools.permutations(
        ["replace", "append", "replace_dates", "upsert"], 3
    )
    repeated_modes = itertools.product(["append", "replace_dates"], repeat=3)
    run_concurrently(
        spark,
        check_write_sequence,
        [*mode_permutations, *repeated_modes, ("upsert", "append", "upsert")],
    )


def test_append_compaction_preserves_rows(spark, output, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_TIER", 3)
    for batch_id in range(13):
        with output.commit(batch=batch_id) as commit:
            commit.append("t", spark.range(batch_id % 2, 2, numPartitions=1))
    assert_same_rows(output.read("t").groupBy("id").count(), [(0, 7), (1, 13)])
    assert len(output.commits_of("t")) == 3 and output.latest("batch").notes == {
        "batch": 12
    }


def test_read_after_1000_commits_opens_one_manifest(spark, output):
    with output.commit() as commit:
        commit.append("t", spark.range(3))
    manifest_dir = Path(output.location.removeprefix("file:")) / "_commits"
    for commit_id in range(2, 1001):
        (manifest_dir / f"{commit_id}.started").touch()
        (manifest_dir / f"{commit_id}.json").write_text(
            (manifest_dir / "1.json").read_text()
        )
    with (
        mock.patch.object(
            Folder, "read_text", autospec=True, side_effect=Folder.read_text
        ) as mock_read,
        mock.patch.object(
            Folder, "names", side_effect=AssertionError("listed a folder")
        ),
    ):
        assert Store(spark, output.location).read("t").count() == 3
    assert [call.args[1] for call in mock_read.call_args_list] == ["1000.json"]


def test_staging_context_removes_only_its_own_tables(spark):
    with scratch.staging(spark) as stage_temporarily:
        temp_df = stage_temporarily(spark.range(3))
        temp_files = temp_df.inputFiles()
        retained_df = scratch.stage(temp_df)
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert retained_df.count() == 3


def test_intermediate_results_are_staged_in_shared_folder(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

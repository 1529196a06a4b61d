"""Tests for partitioned and keyed tables: overwrites, upserts, compaction and crash recovery."""

from __future__ import annotations

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from plantroom.functions.ranges import coalesce_ranges
from plantroom.lake import segmented
from plantroom.lake.keyed import DatePartitionedTable, KeyedTable
from plantroom.lake.layouts import BATCH_ID, LOAD_DATE, with_batch_id
from plantroom.lake.partitioned import PartitionedTable
from plantroom.operators.changes import DELETED, VERSION, VERSION_TYPE
from plantroom.runtime import files
from tests.builders import at, list_data_files, frame, collect_sorted_tuples
from tests.plans import get_physical_plan

KEYED_SCHEMA = "id bigint, timestamp timestamp, value string"
LOAD_DATE_SCHEMA = "value string, load_date string"


def make_load_date_df(spark, *pairs):
    return frame(
        spark,
        LOAD_DATE_SCHEMA,
        [{"load_date": load_date, "value": value} for load_date, value in pairs],
    )


def write(row_id, lsn, day, value="x"):
    version = {"lsn": lsn, "msg_offset": 0, "msg_partition": 0}
    row = {"id": row_id, "timestamp": at(f"2024-01-0{day} 12:00"), "value": value}
    return {**row, VERSION: version, DELETED: False}


def delete(row_id, lsn):
    return {**write(row_id, lsn, 1), "timestamp": None, "value": None, DELETED: True}


def changes(spark, *rows):
    return frame(
        spark, f"{KEYED_SCHEMA}, {VERSION} {VERSION_TYPE}, {DELETED} boolean", rows
    )


def make_keyed_table(spark, folder, table_cls=DatePartitionedTable, **options):
    return table_cls(
        spark, str(folder), StructType.fromDDL(KEYED_SCHEMA), "id", **options
    )


def get_segment_folders(paths):
    return {str(Path(path).parent) for path in paths}


def test_missing_table_reads_as_empty(lake):
    table = lake.table("gold", "missing", "value string")
    assert table.read().columns == ["value", "load_date"]
    assert (
        table.read().isEmpty()
        and lake.read("gold", "missing", "value string").isEmpty()
    )


def test_partition_values_are_read_as_strings(spark, lake):
    table = lake.table("gold", "t", "value string")
    table.overwrite(make_load_date_df(spark, ("00010101", "a")))
    assert collect_sorted_tuples(table.read()) == [("a", "00010101")]


def test_replace_clears_listed_partitions_without_new_rows(spark, lake):
    table = lake.segmented("gold", "t", "value string")
    table.replace(make_load_date_df(spark, ("1", "old"), ("2", "old"), ("3", "old")))
    untouched_files = list_data_files(f"{table.path}/load_date=3")
    table.replace(make_load_date_df(spark, ("1", "new")), ["1", "2"])
    assert collect_sorted_tuples(table.read(), "value", LOAD_DATE) == [
        ("new", "1"),
        ("old", "3"),
    ]
    assert list_data_files(f"{table.path}/load_date=3") == untouched_files


def test_batch_append_is_idempotent(spark, lake):
    table = lake.table("silver", "t", "value string", LOAD_DATE, BATCH_ID)
    for batch_id, value in [(0, "a"), (1, "b"), (1, "b")]:
        table.overwrite(with_batch_id(make_load_date_df(spark, ("1", value)), batch_id))
    assert collect_sorted_tuples(table.read()) == [("a", "1", "0"), ("b", "1", "1")]


def test_sql_view_exposes_only_declared_columns(spark, lake):
    lake.publish("gold", "exposed", make_load_date_df(spark, ("1", "a")))
    lake.expose("gold", "exposed", "value string")
    assert collect_sorted_tuples(spark.sql("SELECT * FROM exposed")) == [("a",)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.create(changes(spark, write(1, 0, 1), write(2, 0, 2), write(3, 0, 3)))
    untouched_files = list_data_files(tmp_path / "load_date=20240102")

    result = table.upsert(
        changes(spark, write(1, 1, 4, "moved"), delete(3, 1), delete(9, 1))
    )

    assert result.partitions == ["20240101", "20240103", "20240104"]
    assert collect_sorted_tuples(table.read(), "id", "value", "load_date") == [
        (1, "moved", "20240104"),
        (2, "x", "20240102"),
    ]
    assert list_data_files(tmp_path / "load_date=20240102") == untouched_files


def test_replay_reports_previous_partition_of_moved_row(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(changes(spark, write(1, 1, 1)))
    move_df = changes(spark, write(1, 2, 2))
    for _ in range(2):
        result = table.upsert(move_df)
        assert result.partitions == ["20240101", "20240102"]
        assert collect_sorted_tuples(result.places, "timestamp") == [
            (at("12:00"),),
            (at("2024-01-02 12:00"),),
        ]


@pytest.mark.parametrize("swapped_in", ["20240101", "20240102"])
def test_replay_completes_partial_cross_partition_move(spark, tmp_path, swapped_in):
    complete_table = make_keyed_table(spark, tmp_path / "finished")
    partial_table = make_keyed_table(spark, tmp_path / "half")
    move_df = changes(spark, write(1, 2, 2, "moved"))
    complete_table.upsert(changes(spark, write(1, 1, 1)))
    if swapped_in == "20240102":
        partial_table.upsert(changes(spark, write(1, 1, 1)))
    complete_table.upsert(move_df)
    partition_folder = f"load_date={swapped_in}"
    shutil.copytree(
        tmp_path / "finished" / partition_folder, tmp_path / "half" / partition_folder
    )

    assert partial_table.upsert(move_df).partitions == ["20240101", "20240102"]
    assert collect_sorted_tuples(partial_table.read()) == collect_sorted_tuples(
        complete_table.read()
    )


@pytest.mark.usefixtures("small_segments")
def test_late_or_updated_row_rewrites_at_most_one_segment(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.create(changes(spark, *(write(row_id, 0, 1) for row_id in range(300))))
    initial_files = list_data_files(tmp_path)
    assert len(get_segment_folders(initial_files)) >= 10

    table.upsert(changes(spark, write(300, 1, 1, "late")))
    assert initial_files <= list_data_files(tmp_path)
    table.upsert(changes(spark, write(7, 1, 1, "corrected")))
    assert len(get_segment_folders(initial_files - list_data_files(tmp_path))) == 1

    expected = {**dict.fromkeys(range(300), "x"), 7: "corrected", 300: "late"}
    assert collect_sorted_tuples(table.read(), "id", "value") == sorted(
        expected.items()
    )


@pytest.mark.usefixtures("small_segments")
def test_updating_entire_segment_leaves_no_stale_versions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.create(changes(spark, *(write(row_id, 0, 1) for row_id in range(90))))
    table.upsert(
        changes(spark, *(write(row_id, 1, 1, "corrected") for row_id in range(90)))
    )
    assert collect_sorted_tuples(table.read(), "id", "value") == [
        (row_id, "corrected") for row_id in range(90)
    ]


@pytest.mark.usefixtures("small_segments")
@pytest.mark.parametrize("kind", [DatePartitionedTable, KeyedTable])
def test_upsert_keeps_latest_version_with_out_of_order_and_duplicate_changes(
    spark, tmp_path, kind
):
    rng = random.Random(5)
    history = {
        row_id: [
            (
                delete(row_id, lsn)
                if rng.random() < 0.3
                else write(row_id, lsn, rng.randint(1, 3), f"v{lsn}")
            )
            for lsn in range(4)
        ]
        for row_id in range(200)
    }
    table = make_keyed_table(spark, tmp_path, kind)
    latest_by_id = {}
    for _ in range(5):
        batch = [
            rng.choice(versions) for versions in history.values() if rng.random() < 0.7
        ]
        table.upsert(changes(spark, *batch))
        for row in batch:
            candidates = [row, latest_by_id.get(row["id"], row)]
            latest_by_id[row["id"]] = max(
                candidates, key=lambda change: change[VERSION]["lsn"]
            )

    active_rows = [row for row in latest_by_id.values() if not row[DELETED]]
    expected = sorted(
        (row["id"], row["timestamp"], row["value"]) for row in active_rows
    )
    assert collect_sorted_tuples(table.read(), "id", "timestamp", "value") == expected


def test_changes_applied_on_create_take_precedence_over_stale_upserts(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    snapshot_df = changes(
        spark, *(write(row_id, 0, 1, "stored") for row_id in range(1, 6))
    )
    table.create(snapshot_df, changes(spark, write(2, 5, 2, "new"), delete(4, 5)))
    table.upsert(changes(spark, write(2, 4, 1, "stale"), write(4, 4, 1, "stale")))
    expected = [(1, "stored"), (2, "new"), (3, "stored"), (5, "stored")]
    assert collect_sorted_tuples(table.read(), "id", "value") == expected
    with pytest.raises(FileExistsError):
        table.create(snapshot_df)


def test_inserts_only_append_files_and_stale_changes_write_nothing(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(changes(spark, write(1, 5, 1), write(2, 5, 1), delete(3, 5)))
    initial_files = list_data_files(tmp_path)
    table.upsert(changes(spark, write(4, 5, 1)))
    files_after_insert = list_data_files(tmp_path)
    assert initial_files < files_after_insert

    assert not table.upsert(
        changes(spark, write(1, 4, 2), delete(2, 4), write(3, 4, 1))
    ).partitions
    table.upsert(changes(spark, write(1, 5, 1), delete(3, 5)))
    assert list_data_files(tmp_path) == files_after_insert


def test_upsert_prunes_partitions_by_key_range(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(
        changes(spark, *(write(row_id, 0, 1 + row_id // 100) for row_id in range(300)))
    )
    for name in list_data_files(tmp_path / "load_date=20240102"):
        (tmp_path / "load_date=20240102" / name).write_text(
            "made unreadable for the test"
        )
    table.upsert(
        changes(spark, write(5, 1, 3, "moved"), write(250, 1, 3), write(900, 1, 3))
    )
    assert collect_sorted_tuples(
        table.read(["20240101", "20240103"]).filter("id = 5"), "value"
    ) == [("moved",)]


def test_corrupt_key_range_index_is_rebuilt(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.upsert(changes(spark, write(1, 0, 1)))
    files.write(spark, str(tmp_path / "_key_ranges.json"), b'{"2024')
    table.upsert(changes(spark, write(1, 1, 2, "moved")))
    assert collect_sorted_tuples(table.read(), "value") == [("moved",)]


def test_many_small_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segmented, "SEGMENT_FILES", 3)
    table = make_keyed_table(spark, tmp_path)
    for row_id in range(7):
        table.upsert(changes(spark, write(row_id, 0, 1)))
        assert len(list_data_files(tmp_path)) <= 3
    assert collect_sorted_tuples(table.read(), "id") == [
        (row_id,) for row_id in range(7)
    ]


@pytest.mark.parametrize("moves_before_crash", [None, 0, 1, 2, 3, 4])
def test_crash_during_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    table = make_keyed_table(spark, tmp_path)
    original_move = files.move
    completed_moves = []
    table.create(
        changes(spark, *(write(row_id, 0, 1 + row_id % 2) for row_id in range(6)))
    )
    rows_before = collect_sorted_tuples(table.read(), "id", "value")
    rows_after = [(0, "fixed"), (1, "moved"), *rows_before[3:], (6, "x")]
    batch_df = changes(
        spark, write(0, 1, 1, "fixed"), write(1, 1, 3, "moved"), delete(2, 1)
    )
    batch_df = batch_df.union(changes(spark, write(6, 1, 1)))

    def delete_segment_and_crash(*_):
        shutil.rmtree(tmp_path / "load_date=20240101" / "segment=0")
        raise InterruptedError

    def move_until_crash(*args):
        if len(completed_moves) == moves_before_crash:
            raise InterruptedError
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_until_crash)
        if moves_before_crash is None:
            patch.setattr(PartitionedTable, "overwrite", delete_segment_and_crash)
        table.upsert(batch_df)

    reopened = make_keyed_table(spark, tmp_path)
    reopened.recover()
    assert collect_sorted_tuples(reopened.read(), "id", "value") == (
        rows_before if moves_before_crash == 0 else rows_after
    )
    assert reopened.upsert(batch_df).partitions == ["20240101", "20240102", "20240103"]
    assert collect_sorted_tuples(reopened.read(), "id", "value") == rows_after


def test_large_segment_is_rewritten_once_using_broadcast_anti_join(
    spark, tmp_path, monkeypatch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = make_keyed_table(spark, tmp_path)
    original_parquet = DataFrameWriter.parquet
    plans = []
    timestamp_expr = "TIMESTAMP '2024-01-01T12:00:00Z' AS timestamp"
    table.create(
        spark.range(40_000).selectExpr(
            "id", timestamp_expr, "sha2(string(id), 256) AS value"
        )
    )

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table.upsert(changes(spark, write(7, 1, 1, "corrected")))

    (rewrite_plan,) = [plan for plan in plans if "FileScan" in plan]
    assert set(re.findall(r"(\w+Join) .*LeftAnti", rewrite_plan)) == {
        "BroadcastHashJoin"
    }
    assert table.read().count() == 40_000
    assert collect_sorted_tuples(table.read().filter("id = 7"), "value") == [
        ("corrected",)
    ]


@pytest.mark.parametrize("moves_before_crash", [1, 2, 3, 4])
def test_crash_during_segment_move_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    monkeypatch.setattr(segmented, "COPIED_BYTES", 0)
    table = make_keyed_table(spark, tmp_path)
    original_move = files.move
    completed_moves = []
    table.create(
        changes(spark, *(write(row_id, 0, 1 + row_id % 2) for row_id in range(4)))
    )

    def move_until_crash(*args):
        if len(completed_moves) == moves_before_crash:
            raise InterruptedError
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_until_crash)
        table.upsert(
            changes(
                spark, write(0, 1, 1, "a"), write(1, 1, 2, "b"), write(4, 1, 1, "c")
            )
        )

    reopened = make_keyed_table(spark, tmp_path)
    reopened.recover()
    assert collect_sorted_tuples(reopened.read(), "id", "value") == list(
        enumerate("abxxc")
    )


def test_coalesce_ranges_covers_inputs_and_preserves_widest_gaps():
    assert coalesce_ranges([(50, 60), (1, 9), (2, 3), (10, 12), (20, 20)], 2) == [
        (1, 20),
        (50, 60),
    ]
    assert coalesce_ranges([]) == []

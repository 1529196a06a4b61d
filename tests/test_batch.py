"""Tests for batch stages, reruns and incremental extraction. Invalid messages are synthetic."""

from __future__ import annotations

import pytest

from plantroom.entities import ASSETS, EVENTS, TELEMETRY
from plantroom.lake.folders import BRONZE, GOLD, QUARANTINE, SILVER
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.plans.batch import BatchLoad
from plantroom.plans.correction import AggregateCorrection
from plantroom.plans.gold import DAILY_FAULTS, HOURLY_ENERGY
from plantroom.plans.incremental import IncrementalExtract
from plantroom.sources.logs import LOG_SCHEMA, ParquetChangeLog
from tests.builders import (
    asset,
    at,
    make_change_message,
    list_data_files,
    event,
    frame,
    make_log_df,
    message,
    reading,
    collect_sorted_tuples,
)


def test_every_distinct_message_reaches_gold_or_quarantine(spark, lake):
    first_payload = make_change_message(1, reading(1, power_consumption=10))
    payloads = [
        first_payload,
        first_payload,
        make_change_message(2, reading(1, power_consumption=5)),
        make_change_message(3, reading(2, humidity=None)),
        make_change_message(4, reading(3, pressure="n/a")),
        make_change_message(5, reading(1), "d"),
        None,
        first_payload[:30],
    ]
    load = BatchLoad(lake, TELEMETRY, "20240108")
    load.run(make_log_df(spark, payloads))

    assert load.read(BRONZE).count() == len(payloads)
    assert collect_sorted_tuples(load.read(SILVER), "id") == [("1",), ("1",), ("3",)]
    quarantine_df = load.read(QUARANTINE)
    assert collect_sorted_tuples(
        quarantine_df.dropna(subset="id"), "id", "bad_fields"
    ) == [("2", "humidity")]
    assert quarantine_df.count() == 2
    assert collect_sorted_tuples(load.malformed.read(), "id", "bad_fields") == [
        ("3", "pressure")
    ]
    assert collect_sorted_tuples(
        HOURLY_ENERGY.read(lake), "total_power_consumption"
    ) == [(15,)]


def test_root_assets_pass_validation_only_when_parent_is_optional(spark, lake):
    load = BatchLoad(lake, ASSETS, "20240108")
    load.run(
        make_log_df(
            spark,
            [
                make_change_message(1, asset(1, "root")),
                make_change_message(2, asset(2, "child", "root")),
            ],
        )
    )
    assert collect_sorted_tuples(load.read(GOLD), "asset_id") == [("child",)]

    load.to_silver(required=ASSETS.required)
    load.to_gold()
    assert collect_sorted_tuples(load.read(GOLD), "asset_id") == [("child",), ("root",)]
    assert load.read(QUARANTINE).isEmpty()


def test_rerun_with_empty_input_overwrites_only_its_own_partition(spark, lake):
    for load_date in ("20240101", "20240102"):
        BatchLoad(lake, EVENTS, load_date).run(
            make_log_df(spark, [make_change_message(1, event(1))])
        )
    later_partition_files = {
        path for path in list_data_files(lake.root) if "20240102" in path
    }

    BatchLoad(lake, EVENTS, "20240101").run(make_log_df(spark, []))

    assert collect_sorted_tuples(
        DAILY_FAULTS.table(lake).read(), "load_date", "fault_count"
    ) == [("20240102", 1)]
    assert {
        path for path in list_data_files(lake.root) if "20240102" in path
    } == later_partition_files


@pytest.mark.parametrize(
    "load_date", ["2024-01-01", "20240231", "2024011", "../20240101", ""]
)
def test_rejects_invalid_load_date(lake, load_date):
    with pytest.raises(ValueError):
        BatchLoad(lake, EVENTS, load_date)


def test_incremental_extract_ingests_each_message_exactly_once(spark, lake, tmp_path):
    source = ParquetChangeLog(str(tmp_path / "logs"))
    extract = IncrementalExtract(lake, source, EVENTS)

    def append_messages(*partition_offsets):
        payload = make_change_message(1, event(1))
        rows = [
            message(offset, payload, msg_partition=partition)
            for partition, offset in partition_offsets
        ]
        source.append(EVENTS, frame(spark, LOG_SCHEMA, rows))

    append_messages((0, 5), (0, 6), (1, 90))
    extract.run("20240101")
    append_messages((0, 9), (2, 0))
    extract.run("20240101")
    extract.run("20240102")
    extract.run("20240103")

    assert collect_sorted_tuples(extract.landed().drop("image_count")) == [
        ("20240101", 0, 5, 6, 2),
        ("20240101", 1, 90, 90, 1),
        ("20240102", 0, 9, 9, 1),
        ("20240102", 2, 0, 0, 1),
    ]
    with pytest.raises(ValueError, match="cannot start"):
        extract.run("20231231")


def test_correction_rewrites_affected_partitions_and_drops_empty_groups(spark, lake):
    history_df = frame(
        spark, TELEMETRY, [reading(day, f"2024-01-0{day} 10:00") for day in (1, 2, 3)]
    )
    HOURLY_ENERGY.rebuild(lake, history_df)
    unaffected_files = list_data_files(
        f"{HOURLY_ENERGY.table(lake).path}/load_date=20240102"
    )
    payloads = [
        make_change_message(1, reading(1, "2024-01-04 10:00")),
        make_change_message(2, reading(3), "d"),
    ]

    correction = AggregateCorrection.prepare(
        HOURLY_ENERGY,
        history_df,
        SOURCE_ORDER.changes(make_log_df(spark, payloads), TELEMETRY),
    )
    correction.apply(lake)

    assert correction.dates == ["20240101", "20240103", "20240104"]
    hours = collect_sorted_tuples(HOURLY_ENERGY.read(lake), "hour")
    assert hours == [(at("2024-01-02 10:00"),), (at("2024-01-04 10:00"),)]
    assert (
        list_data_files(f"{HOURLY_ENERGY.table(lake).path}/load_date=20240102")
        == unaffected_files
    )

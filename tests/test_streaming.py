"""Streaming tests for late data, restarts, replays and failures. Bad messages are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plantroom.entities import ASSETS, EVENTS, SITES, TELEMETRY
from plantroom.lake import keyed
from plantroom.lake.segmented import SegmentedTable
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER
from plantroom.plans.current import DimensionTables, FactTables, SilverTables
from plantroom.plans.gold import (
    DAILY_FAULTS,
    DAILY_UTILIZATION,
    HOURLY_ENERGY,
    Aggregate,
)
from plantroom.queries import shared_sql, streams
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.replay import get_balanced_rows_per_file, create_replay_log
from plantroom.sources.tables import FILE_ROWS, stream_files
from plantroom.streaming.alerts import EnergyAlertTables
from plantroom.streaming.fault_context import FaultContext
from plantroom.streaming.incidents import Incidents
from plantroom.streaming.ingest import (
    QUALITY_METRICS_NAME,
    ingest_available,
    start_ingest,
)
from plantroom.streaming.status import AssetStatus
from tests.builders import (
    asset,
    at,
    make_change_message,
    list_data_files,
    event,
    frame,
    make_log_df,
    reading,
    site,
    collect_sorted_tuples,
)
from tests.comparison import run_sql


@pytest.fixture
def source(tmp_path):
    return ParquetChangeLog(str(tmp_path / "logs"))


def test_replay_splits_log_into_micro_batches(lake, sample_folder):
    source = create_replay_log(lake.spark, sample_folder, SITES)
    query = start_ingest(source, SilverTables(lake, SITES, ARRIVAL_ORDER))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == ParquetChangeLog(sample_folder).read(lake.spark, SITES).count()
    )


def test_observed_metrics_count_rejects_and_deletes(spark, lake, source):
    messages = [
        make_change_message(1, site(1, "S1")),
        make_change_message(2, site(1, "S1"), "d"),
        "{cut",
        "{cut",
    ]
    source.append(SITES, make_log_df(spark, messages))
    query = start_ingest(source, SilverTables(lake, SITES, SOURCE_ORDER))
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics[QUALITY_METRICS_NAME]
    assert metrics.asDict() == {"messages": 4, "rejects": 2, "deletes": 1}


def test_replay_recovers_from_failure_between_silver_and_gold_writes(
    spark, lake, source, monkeypatch
):
    tables = FactTables(lake, EVENTS, ARRIVAL_ORDER, [DAILY_FAULTS])
    inserts = [
        make_change_message(1, event(1)),
        make_change_message(2, event(2, "2024-01-05 10:00")),
    ]
    source.append(EVENTS, make_log_df(spark, inserts))
    ingest_available(source, tables)
    unaffected_files = {
        path for path in list_data_files(lake.root) if "20240105" in path
    }

    source.append(
        EVENTS,
        make_log_df(
            spark,
            [make_change_message(3, event(1, "2024-01-02 10:00")), "{cut"],
            first=2,
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Aggregate, "revise", None)
        ingest_available(source, tables)
    assert (date(2024, 1, 1),) in collect_sorted_tuples(DAILY_FAULTS.read(lake), "day")
    ingest_available(source, tables)

    assert collect_sorted_tuples(DAILY_FAULTS.read(lake), "day") == [
        (date(2024, 1, 2),),
        (date(2024, 1, 5),),
    ]
    assert tables.quarantine.read().count() == 1
    assert {
        path for path in list_data_files(lake.root) if "20240105" in path
    } == unaffected_files


def test_batch_without_valid_rows_writes_only_to_quarantine(spark, lake):
    tables = FactTables(lake, EVENTS, ARRIVAL_ORDER, [DAILY_FAULTS])
    tables.apply_log(make_log_df(spark, [make_change_message(1, event(1))]), "first")
    files_before = list_data_files(lake.root)
    invalid_message = make_change_message(2, event(1, message=None))
    tables.apply_log(
        make_log_df(spark, [invalid_message, invalid_message, None], first=1), "second"
    )
    assert all(
        path.startswith("quarantine/")
        for path in list_data_files(lake.root) ^ files_before
    )
    assert collect_sorted_tuples(tables.quarantine.read(), "id") == [(None,), ("1",)]


@pytest.mark.parametrize(
    ("rule", "names"), [(ARRIVAL_ORDER, ["old", "x"]), (SOURCE_ORDER, ["new"])]
)
def test_ordering_rules_differ_on_stale_redeliveries_and_deletes(
    spark, lake, rule, names
):
    old_message = make_change_message(0, asset(1, "A", "P", asset_name="old"))
    new_message = make_change_message(1, asset(1, "A", "P", asset_name="new"))
    other_asset = asset(2, "B", "P", asset_name="x")
    tables = DimensionTables(lake, ASSETS, rule)
    tables.apply_log(
        make_log_df(
            spark, [old_message, new_message, make_change_message(2, other_asset)]
        ),
        "first",
    )
    tables.apply_log(
        make_log_df(
            spark, [old_message, make_change_message(3, other_asset, "d")], first=3
        ),
        "second",
    )
    assert collect_sorted_tuples(tables.gold(), "asset_name") == [
        (name,) for name in names
    ]


def test_stream_starting_from_latest_keeps_initial_offset_after_restart(
    spark, lake, tmp_path
):
    source = ParquetChangeLog(str(tmp_path / "logs"), starting="latest")
    tables = SilverTables(lake, EVENTS, ARRIVAL_ORDER)
    for offset in (0, 7):
        source.append(
            EVENTS,
            make_log_df(
                spark, [make_change_message(offset, event(offset))], first=offset
            ),
        )
        ingest_available(source, tables)
    assert collect_sorted_tuples(tables.rows(), "id") == [(7,)]


def test_continuous_stream_stays_active_after_processing_available_input(
    spark, lake, source
):
    source.append(SITES, make_log_df(spark, [make_change_message(1, site(1, "S1"))]))
    tables = DimensionTables(lake, SITES, ARRIVAL_ORDER)
    query = start_ingest(source, tables, continuous=True)
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted_tuples(tables.gold(), "site_id") == [
            ("S1",)
        ]
    finally:
        query.stop()


def test_alert_is_retracted_when_reading_is_corrected(spark, lake):
    days = [at("10:00") + timedelta(days=n) for n in range(7)]
    history = [
        reading(n, day, power_consumption=10 if n else 90) for n, day in enumerate(days)
    ]
    tables = EnergyAlertTables(lake, frame(spark, SITES, [site(1, "S1")]))
    tables.backfill(frame(spark, TELEMETRY, history))
    assert collect_sorted_tuples(tables.alerts(), "day", "daily_energy") == [
        (date(2024, 1, 1), 90)
    ]
    tables.apply_log(make_log_df(spark, [make_change_message(1, reading(0, days[0]))]))
    assert tables.alerts().isEmpty()


def test_asset_status_survives_restart_and_ignores_late_and_future_readings(
    spark, lake, tmp_path
):
    assets_df = frame(spark, ASSETS, [asset(n, f"A{n}") for n in (1, 2, 3)])
    next_day = at("2024-01-02 10:00")
    batches = [
        [reading(1, "10:00", operating_mode="idle"), reading(2, "09:59", "A2")],
        [
            reading(3, "09:00", ingested_at=next_day),
            reading(4, "2036-01-01", ingested_at=next_day),
        ],
    ]
    input_dir = str(tmp_path / "readings")
    for rows in batches:
        frame(spark, TELEMETRY, rows).write.mode("append").parquet(input_dir)
        status = AssetStatus(lake, assets_df)
        status.start(
            stream_files(spark, input_dir, TELEMETRY.schema)
        ).awaitTermination()
    assert collect_sorted_tuples(
        status.read(), "asset_id", "last_operating_mode", "is_silent"
    ) == [
        ("A1", "idle", False),
        ("A2", "running", True),
        ("A3", None, True),
    ]


def test_late_event_merges_incidents_across_midnight_idempotently(spark, lake):
    incidents = Incidents(lake)
    initial_events = [
        event(1, "23:40"),
        event(2, "2024-01-02 00:40"),
        event(3, "2024-01-02 01:10:01"),
    ]
    incidents.apply(frame(spark, EVENTS, initial_events), 0)
    assert incidents.read().count() == 3
    for _ in range(2):
        incidents.apply(
            frame(spark, EVENTS, [event(4, "2024-01-02 00:10", event_type="Alarm")]), 1
        )
    assert collect_sorted_tuples(
        incidents.read(), "started_at", "ended_at", "event_count", "fault_count"
    ) == [
        (at("23:40"), at("2024-01-02 00:40"), 3, 2),
        (at("2024-01-02 01:10:01"), at("2024-01-02 01:10:01"), 1, 1),
    ]


def test_fault_context_includes_readings_regardless_of_arrival_order(spark, lake):
    context = FaultContext(lake)
    fault_time = "2024-01-02 00:30"
    late_readings = [
        reading(3, "23:45", temperature=30),
        reading(4, "23:45", temperature=None),
    ]
    batches = [
        (0, [], [reading(1, "23:30", temperature=10), reading(2, "23:29:59.999999")]),
        (1, [event(1, fault_time), event(2, fault_time, "A2")], []),
        (2, [], late_readings),
        (2, [], late_readings),
    ]
    for batch_id, events, readings in batches:
        batch_df = context.arrivals(
            frame(spark, EVENTS, events), frame(spark, TELEMETRY, readings)
        )
        context.apply(batch_df, batch_id)
    actual = collect_sorted_tuples(
        context.read(), "event_id", "reading_count", "avg_temperature"
    )
    assert actual == [("E1", 3, 20), ("E2", 0, None)]


@pytest.mark.parametrize(
    "is_dense", [True, False], ids=["whole dates", "single groups"]
)
def test_aggregates_recompute_by_date_when_dense_and_by_group_when_sparse(
    spark, lake, monkeypatch, is_dense
):
    monkeypatch.setattr(
        SegmentedTable, "replace_groups" if is_dense else "replace", None
    )
    if not is_dense:
        monkeypatch.setattr(keyed, "DENSE_ROWS", 0)
    tables = FactTables(
        lake, TELEMETRY, SOURCE_ORDER, [HOURLY_ENERGY, DAILY_UTILIZATION]
    )
    initial_rows = [
        reading(1),
        reading(2),
        reading(3, asset="A2"),
        reading(4, "2024-01-02 10:00"),
    ]
    tables.apply_log(
        make_log_df(
            spark, [make_change_message(n, row) for n, row in enumerate(initial_rows)]
        ),
        "first",
    )
    changes = [
        make_change_message(5, reading(2, "11:00", power_consumption=1)),
        make_change_message(6, initial_rows[3], "d"),
    ]
    tables.apply_log(make_log_df(spark, changes, first=4), "second")

    assert collect_sorted_tuples(
        HOURLY_ENERGY.read(lake), "asset_id", "hour", "total_power_consumption"
    ) == [
        ("A1", at("10:00"), 10),
        ("A1", at("11:00"), 1),
        ("A2", at("10:00"), 10),
    ]
    daily_counts = collect_sorted_tuples(
        DAILY_UTILIZATION.read(lake), "asset_id", "total_readings"
    )
    assert daily_counts == [("A1", 2), ("A2", 1)]


@pytest.mark.parametrize("is_dense", [True, False], ids=["whole table", "single keys"])
def test_dimension_rebuilds_fully_when_dense_and_by_key_when_sparse(
    spark, lake, monkeypatch, is_dense
):
    monkeypatch.setattr(
        SegmentedTable, "replace_groups" if is_dense else "replace", None
    )
    if not is_dense:
        monkeypatch.setattr(keyed, "DENSE_ROWS", 0)
    tables = DimensionTables(lake, ASSETS, SOURCE_ORDER)
    tables.apply_log(
        make_log_df(
            spark, [make_change_message(n, asset(n, f"A{n}")) for n in range(3)]
        ),
        "first",
    )
    changes = [
        make_change_message(3, asset(0, "A0"), "d"),
        make_change_message(4, asset(1, "B")),
        make_change_message(5, asset(9, "A2")),
    ]
    tables.apply_log(make_log_df(spark, changes, first=3), "second")
    assert collect_sorted_tuples(tables.gold(), "asset_id", "id") == [
        ("A2", 9),
        ("B", 1),
    ]


def get_rewritten_folders(files_before, lake):
    return sorted(
        {str(Path(path).parent) for path in files_before - list_data_files(lake.root)}
    )


@pytest.mark.usefixtures("small_segments")
def test_single_update_rewrites_one_silver_and_one_gold_segment(spark, lake):
    tables = FactTables(lake, TELEMETRY, SOURCE_ORDER, [HOURLY_ENERGY])
    tables.backfill(
        frame(spark, TELEMETRY, [reading(n, asset=f"A{n:03d}") for n in range(300)])
    )
    files_before = list_data_files(lake.root)
    tables.apply_log(
        make_log_df(
            spark,
            [make_change_message(1, reading(7, asset="A008", power_consumption=1))],
        )
    )

    assert [
        path.split("/")[0] for path in get_rewritten_folders(files_before, lake)
    ] == ["gold", "silver"]
    assert (
        len({Path(path).parent for path in files_before if path.startswith("gold")})
        >= 5
    )
    energy_by_asset = dict(
        collect_sorted_tuples(
            HOURLY_ENERGY.read(lake), "asset_id", "total_power_consumption"
        )
    )
    assert (
        len(energy_by_asset),
        energy_by_asset.get("A007"),
        energy_by_asset["A008"],
    ) == (299, None, 11)


@pytest.mark.usefixtures("small_segments")
@pytest.mark.parametrize(
    "rule", [ARRIVAL_ORDER, SOURCE_ORDER], ids=["arrival", "source"]
)
def test_single_key_update_rewrites_only_affected_dimension_segments(spark, lake, rule):
    tables = DimensionTables(lake, ASSETS, rule)
    tables.apply_log(
        make_log_df(
            spark, [make_change_message(n, asset(n, f"A{n}", "P")) for n in range(300)]
        ),
        "first",
    )
    files_before = list_data_files(lake.root)
    rename_message = make_change_message(300, asset(7, "A7", "P", asset_name="new"))
    tables.apply_log(make_log_df(spark, [rename_message], first=300), "second")
    assert (
        len(files_before) >= 20 and len(get_rewritten_folders(files_before, lake)) == 2
    )
    asset_names = dict(collect_sorted_tuples(tables.gold(), "asset_id", "asset_name"))
    assert (tables.gold().count(), asset_names["A7"]) == (300, "new")


@pytest.mark.usefixtures("small_segments")
def test_asset_status_rewrites_only_segment_of_reporting_asset(spark, lake, tmp_path):
    status = AssetStatus(
        lake, frame(spark, ASSETS, [asset(n, f"A{n}") for n in range(300)])
    )
    input_dir = str(tmp_path / "readings")
    for reading_id in (1, 2):
        files_before = list_data_files(lake.root)
        frame(spark, TELEMETRY, [reading(reading_id)]).write.mode("append").parquet(
            input_dir
        )
        status.start(
            stream_files(spark, input_dir, TELEMETRY.schema)
        ).awaitTermination()
    assert len({Path(path).parent for path in files_before}) >= 5
    assert len(get_rewritten_folders(files_before, lake)) == 1


@pytest.mark.parametrize("backlog", [2, 8])
def test_larger_backlog_increases_micro_batch_count_not_size(
    spark, lake, tmp_path, backlog
):
    source = ParquetChangeLog(str(tmp_path / "logs"), batch_messages=2, file_messages=1)
    for n in range(backlog):
        source.append(
            EVENTS,
            make_log_df(spark, [make_change_message(n, event(n))], first=n).coalesce(1),
        )
    query = start_ingest(source, SilverTables(lake, EVENTS, ARRIVAL_ORDER))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2] * (
        backlog // 2
    )


@pytest.mark.parametrize("limit", [11_877, 1_187_687, 7_126_120])
def test_rows_per_file_fills_micro_batch_evenly_across_cores(limit):
    rows_per_file = get_balanced_rows_per_file(limit, cores=8)
    file_count, remainder = divmod(limit, rows_per_file)
    assert rows_per_file <= FILE_ROWS and file_count % 8 == 0 and remainder < file_count


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
def test_rate_limited_stream_processes_every_message_in_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT msg_partition, msg_offset,
               IF(coalesce(nulls, malformed) IS NULL, 'clean', 'rejected')
        FROM {shared_sql.messages(TELEMETRY)} ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    actual = collect_sorted_tuples(streams.limited_backlog(spark, data_dir))
    assert [row[:3] for row in actual] == expected
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    batch_sizes = Counter(row[3] for row in actual)
    assert sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
    assert all(size <= (len(expected) + 5) // 6 for size in batch_sizes.values())

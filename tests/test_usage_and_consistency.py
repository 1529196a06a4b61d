"""Tests for usage metrics and consistency checks, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from plantroom.entities import ASSETS, BUILDINGS, EVENTS, SENSORS, TELEMETRY
from plantroom.operators import consistency, faults, monitoring, usage
from plantroom.sources.logs import LOG_SCHEMA
from tests.builders import (
    asset,
    at,
    event,
    frame,
    message,
    reading,
    collect_sorted_tuples,
)


def test_moved_asset_keeps_primary_building_and_future_timestamps_are_ignored(spark):
    rows = [reading(n, f"0{n}:00") for n in range(3)]
    rows += [reading(3, "04:00", building_id="B2")]
    rows += [reading(4, "2036-01-01", building_id="B3", ingested_at=at("05:00"))]
    result_df = usage.asset_buildings(frame(spark, TELEMETRY, rows))
    assert collect_sorted_tuples(result_df) == [("A1", "B1", 75, "B2", 2)]


def test_idle_energy_excludes_readings_with_null_mode(spark):
    power_by_mode = {"running": 30, "idle": 8, "standby": 2, None: 500}
    rows = [
        reading(1, operating_mode=mode, power_consumption=kw)
        for mode, kw in power_by_mode.items()
    ]
    result_df = usage.idle_energy(
        frame(spark, TELEMETRY, rows), frame(spark, ASSETS, [asset(1, "A1")])
    )
    assert collect_sorted_tuples(
        result_df, "idle_energy", "total_energy", "idle_share_pct"
    ) == [(10, 40, 25)]


def test_start_is_deduplicated_across_sensors_and_counted_on_day_observed(spark):
    mode_by_time = {
        "22:00": "running",
        "23:00": "idle",
        "23:30": None,
        "2024-01-02 00:10": "running",
    }
    rows = [
        reading(n, timestamp, operating_mode=mode, sensor_id=sensor_id)
        for n, (timestamp, mode) in enumerate(mode_by_time.items())
        for sensor_id in ("N1", "N2")
    ]
    result_df = usage.count_daily_starts(frame(spark, TELEMETRY, rows))
    assert collect_sorted_tuples(result_df) == [
        ("A1", date(2024, 1, 1), 0, 1),
        ("A1", date(2024, 1, 2), 1, 0),
    ]


def test_spelling_variants_are_reported_only_for_values_used_in_metrics(spark):
    modes = ["running", "Running", "Running", " running\n", "idle", "IDLE", "", None]
    rows = [reading(n, operating_mode=mode) for n, mode in enumerate(modes)]
    result_df = consistency.find_spelling_variants(
        frame(spark, TELEMETRY, rows), TELEMETRY
    )
    assert collect_sorted_tuples(result_df, "spelling", "row_count") == [
        (" running\n", 1),
        ("Running", 2),
    ]


def test_duplicate_readings_count_all_but_highest_id_as_surplus(spark):
    rows = [reading(n, power_consumption=kw) for n, kw in enumerate([1, 2, None])]
    result_df = consistency.find_duplicate_readings(
        frame(spark, TELEMETRY, [*rows, reading(9, "11:00")])
    )
    assert collect_sorted_tuples(result_df) == [("A1-N", at("10:00"), 3, 2, 3)]


def test_location_conflicts_ignore_keys_missing_from_dimensions(spark):
    rows = [
        reading(1),
        reading(2, site_id="S2"),
        reading(3, asset="unlisted", site_id="S2"),
    ]
    dimensions = {entity: frame(spark, entity, []) for entity in (BUILDINGS, SENSORS)}
    dimensions[ASSETS] = frame(spark, ASSETS, [asset(1, "A1")])
    result_df = consistency.find_location_conflicts(
        frame(spark, TELEMETRY, rows), dimensions
    )
    assert collect_sorted_tuples(result_df) == [
        ("assets", "A1", "S1", "S2", 1, at("10:00"))
    ]


def test_missing_offsets_are_counted_within_each_partition_offset_range(spark):
    rows = [message(offset, None) for offset in (3, 4, 9)] + [
        message(6, None, msg_partition=1)
    ]
    result_df = monitoring.missing_offsets(frame(spark, LOG_SCHEMA, rows))
    assert collect_sorted_tuples(result_df, "msg_partition", "missing_offsets") == [
        (0, 4),
        (1, 0),
    ]


def test_lead_time_uses_latest_warning_or_alarm_within_24_hours(spark):
    warning_events = [
        event(1, "08:00", event_type="Warning"),
        event(2, "09:00", event_type="Alarm"),
    ]
    fault_events = [
        event(3, "07:00"),
        event(4, "09:10"),
        event(5, "2024-01-02 09:00:01"),
    ]
    result_df = faults.compute_warning_lead_times(
        frame(spark, EVENTS, warning_events + fault_events)
    )
    assert collect_sorted_tuples(result_df) == [("A1", 3, 1, 600)]


def test_running_variants_and_unknown_modes_do_not_count_as_starts_or_idle(spark):
    modes = ["running", "Running", "running ", "läuft", "", "RUNNING", "Idle"]
    rows = [reading(n, f"10:0{n}", operating_mode=mode) for n, mode in enumerate(modes)]
    readings_df = frame(spark, TELEMETRY, rows)
    assets_df = frame(spark, ASSETS, [asset(1, "A1")])
    assert collect_sorted_tuples(
        usage.count_daily_starts(readings_df), "starts", "stops"
    ) == [(0, 1)]
    assert collect_sorted_tuples(
        usage.idle_energy(readings_df, assets_df), "idle_energy", "total_energy"
    ) == [(10, 50)]

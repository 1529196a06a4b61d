"""Tests for metrics, reports and rollups on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from plantroom.entities import ASSETS, EVENTS, SITES, TELEMETRY
from plantroom.operators import metrics, reports, rollups
from tests.builders import (
    asset,
    at,
    event,
    frame,
    reading,
    collect_dicts,
    site,
    collect_sorted_tuples,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        reading(1, "10:00:00", temperature=20, power_consumption=10),
        reading(
            2,
            "10:59:59.999999",
            temperature=22,
            power_consumption=5,
            operating_mode="idle",
        ),
        reading(3, "11:00", temperature=24, power_consumption=9),
        reading(
            4, "11:30", temperature=None, power_consumption=-1, operating_mode="Running"
        ),
        reading(5, "2024-01-02 00:00", "A2", temperature=18, power_consumption=4),
        reading(
            6,
            "2024-01-02 00:00",
            "unlisted",
            power_consumption=None,
            operating_mode=None,
        ),
    ]
    return frame(spark, TELEMETRY, rows)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        event(1, "09:00"),
        event(2, "09:00", severity="Low"),
        event(3, "12:00", severity="high"),
        event(4, "13:00", event_type="Alarm"),
        event(5, "14:00", event_type="FAULT"),
        event(6, "2024-01-02 08:00", "A2", severity="Medium"),
    ]
    return frame(spark, EVENTS, rows)


@pytest.fixture(scope="module")
def assets(spark):
    return frame(
        spark, ASSETS, [asset(1, "A1"), asset(2, "A2", "A1"), asset(3, "A3", "A1")]
    )


@pytest.fixture(scope="module")
def sites(spark):
    return frame(spark, SITES, [site(1, "S1"), site(2, "S2")])


def test_hourly_energy_is_unweighted_sum_of_power(readings):
    assert collect_sorted_tuples(
        metrics.hourly_energy(readings), "hour", "total_power_consumption"
    ) == [
        (at("10:00"), 15),
        (at("11:00"), 8),
        (at("2024-01-02 00:00"), 4),
    ]


def test_hourly_means_skip_nulls(readings):
    means = collect_sorted_tuples(
        metrics.hourly_environment(readings), "asset_id", "avg_temperature"
    )
    assert means == [("A1", 21), ("A1", 24), ("A2", 18), ("unlisted", 20)]


def test_utilization_requires_exact_match_on_running_mode(readings):
    assert collect_sorted_tuples(
        metrics.daily_utilization(readings).drop("site_id", "building_id")
    ) == [
        ("A1", FIRST, 2, 4, 50),
        ("A2", SECOND, 1, 1, 100),
        ("unlisted", SECOND, 0, 1, 0),
    ]


def test_unknown_severity_counts_only_toward_total(events):
    expected = [("A1", FIRST, 3, 1, 0, 1), ("A2", SECOND, 1, 0, 1, 0)]
    assert collect_sorted_tuples(metrics.daily_faults(events)) == expected


def test_time_buckets_use_utc_regardless_of_session_timezone(spark, readings):
    def collect_time_buckets():
        hours_df = metrics.hourly_energy(readings).selectExpr("unix_seconds(hour)")
        return collect_sorted_tuples(hours_df), collect_sorted_tuples(
            metrics.daily_utilization(readings)
        )

    utc_buckets = collect_time_buckets()
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        assert collect_time_buckets() == utc_buckets
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_energy_assets_breaks_ties_by_asset_id(spark, assets):
    power_readings = [
        ("A3", 0.1),
        ("A3", 0.2),
        ("A2", 0.3),
        ("A1", 0.299),
        ("unlisted", 99),
    ]
    rows = [
        reading(n, f"0{n}:00", asset_id, power_consumption=power)
        for n, (asset_id, power) in enumerate(power_readings)
    ]
    hourly_df = metrics.hourly_energy(frame(spark, TELEMETRY, rows))
    top_assets = collect_dicts(reports.top_energy_assets(hourly_df, assets, count=2))
    assert [row["asset_id"] for row in top_assets] == ["A2", "A3"]


def test_site_average_excludes_days_and_sites_without_data(readings, sites):
    daily_df = reports.aggregate_site_daily_energy(metrics.hourly_energy(readings))
    assert collect_sorted_tuples(
        reports.site_average_daily_energy(daily_df, sites)
    ) == [("S1", "name of S1", 13.5)]


@pytest.mark.parametrize(
    ("energies", "spikes"),
    [([10] * 5 + [70], [70]), ([10] * 4 + [70], []), ([0.1] * 9, []), ([70], [])],
)
def test_spike_baseline_includes_evaluated_day(spark, sites, energies, spikes):
    rows = [
        {
            "site_id": "S1",
            "day": FIRST + timedelta(days=n),
            "daily_energy": float(energy),
        }
        for n, energy in enumerate(energies)
    ]
    daily_df = frame(spark, "site_id string, day date, daily_energy double", rows)
    actual = collect_dicts(reports.site_energy_spikes(daily_df, sites))
    assert [row["daily_energy"] for row in actual] == spikes


@pytest.mark.parametrize(
    ("today", "threshold", "expected"),
    [
        (date(2024, 1, 31), 2, ["A1"]),
        (date(2024, 1, 31), 3, []),
        (date(2024, 2, 1), 0, ["A2"]),
    ],
)
def test_fault_lookback_window_includes_start_date(
    events, assets, today, threshold, expected
):
    faults_df = metrics.daily_faults(events)
    actual_df = reports.frequent_fault_assets(faults_df, assets, today, 30, threshold)
    assert [row["asset_id"] for row in collect_dicts(actual_df)] == expected


def test_silent_assets_sorts_nulls_first_and_excludes_assets_reporting_at_cutoff(
    readings, assets
):
    actual = collect_dicts(
        reports.silent_assets(readings, assets, at("2024-01-03 00:00"))
    )
    assert [(row["asset_id"], row["last_reported_at"]) for row in actual] == [
        ("A3", None),
        ("A1", at("11:30")),
    ]


def test_building_utilization_aggregates_readings_across_assets(readings):
    actual = collect_dicts(reports.building_hourly_utilization(readings))
    assert [row["utilization_pct"] for row in actual] == [50, 50, 50]


def test_site_peak_is_not_sum_of_asset_peaks(spark):
    rows = [reading(1, "10:00", "A1"), reading(2, "11:00", "A2", building_id="B2")]
    rollup_df = rollups.energy_rollup(frame(spark, TELEMETRY, rows)).filter(
        "rollup_level = 'site'"
    )
    assert collect_sorted_tuples(rollup_df) == [
        ("site", "S1", None, None, FIRST, 20, 2, 10)
    ]


def test_asset_in_two_buildings_is_counted_once_per_site(spark):
    rows = [reading(1), reading(2, building_id="B2", operating_mode="idle")]
    rollup_df = rollups.utilization_rollup(
        metrics.daily_utilization(frame(spark, TELEMETRY, rows))
    )
    assert collect_sorted_tuples(
        rollup_df, "building_id", "utilization_pct", "reporting_assets"
    ) == [
        (None, 50, 1),
        ("B1", 100, 1),
        ("B2", 0, 1),
    ]


@pytest.mark.parametrize(
    ("zone", "zone_used", "midnight"),
    [
        ("Asia/Kathmandu", "Asia/Kathmandu", "2024-03-31 18:15"),
        ("Europe/Berlin", "Europe/Berlin", "2024-03-31 22:00"),
        ("europe/berlin", "UTC", "2024-04-01 00:00"),
        ("Europe/Berlin ", "UTC", "2024-04-01 00:00"),
        ("Etc/GMT-2", "Etc/GMT-2", "2024-03-31 22:00"),
        ("+02:00", "UTC", "2024-04-01 00:00"),
    ],
)
def test_local_day_ends_at_midnight_in_site_timezone(spark, zone, zone_used, midnight):
    rows = [reading(1, at(midnight) - timedelta(microseconds=1)), reading(2, midnight)]
    daily_df = rollups.site_local_day_energy(
        frame(spark, TELEMETRY, rows),
        frame(spark, SITES, [site(1, "S1", timezone=zone)]),
    )
    assert collect_sorted_tuples(
        daily_df, "local_day", "zone_used", "reading_count"
    ) == [
        (date(2024, 3, 31), zone_used, 1),
        (date(2024, 4, 1), zone_used, 1),
    ]

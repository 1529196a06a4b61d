"""End-to-end query tests on small synthetic tables, with hand-computed expected results.

The corrupted messages are also synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from plantroom.entities import ASSETS, BUILDINGS, ENTITIES, EVENTS, SITES, TELEMETRY
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.plans.current import SilverTables
from plantroom.plans.repair import repair_quarantine
from plantroom.queries import faults, models, quality, reports, rollups, upserts
from plantroom.sources.logs import LOG_SCHEMA
from tests.builders import (
    make_arrow_table,
    asset,
    at,
    make_change_message,
    list_data_files,
    event,
    make_log_df,
    message,
    reading,
    site,
    collect_sorted_tuples,
)
from tests.odd_tables import write_table

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)
LOGGED_AT = at("2024-01-03 00:00")


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a helper that runs a query on given rows and log messages and collects its result."""

    def run_query(query, *columns, stored=None, logged=None):
        data_dir = tmp_path_factory.mktemp("example")
        for entity in ENTITIES:
            messages = [
                message(*pair) for pair in enumerate((logged or {}).get(entity, []))
            ]
            table = make_arrow_table(entity.schema, (stored or {}).get(entity, []))
            write_table(data_dir, entity.stored_name, table)
            write_table(
                data_dir, entity.log_name, make_arrow_table(LOG_SCHEMA, messages)
            )
        return collect_sorted_tuples(query(spark, str(data_dir)), *columns)

    return run_query


def make_constant_readings():
    """Build randomly ordered readings for 200 assets, each with a constant temperature."""
    rng = random.Random(3)
    asset_indices = [rng.randrange(200) for _ in range(12_000)]
    return [
        reading(
            n,
            asset=f"F{k}",
            temperature=Decimal(2000 + 7 * k) / 100,
            power_consumption=n % 9,
        )
        for n, k in enumerate(asset_indices, start=1000)
    ]


def test_outlier_readings_flag_spikes_but_not_constant_values(answer):
    rows = [
        reading(n, temperature=0 if n else 16) for n in range(16)
    ] + make_constant_readings()
    columns = "id", "measure", "asset_mean", "asset_stddev", "z_score"
    actual = answer(quality.outlier_readings, *columns, stored={TELEMETRY: rows})
    assert actual == [(0, "temperature", 1, pytest.approx(4), pytest.approx(3.75))]


def test_linear_fit_requires_ten_running_readings_and_two_distinct_temperatures(answer):
    points = [(-40, 19), (-40, 21), (60, 219), (60, 221)] * 3 + [(60.01, 0)]
    rows = [
        reading(n, temperature=x, power_consumption=y)
        for n, (x, y) in enumerate(points)
    ]
    rows += [
        reading(20 + n, asset="few", temperature=n) for n in range(9)
    ] + make_constant_readings()
    (fit,) = answer(models.power_temperature_fit, stored={TELEMETRY: rows})
    assert fit[:2] == ("A1", 12) and fit[2:] == pytest.approx((2, 100, 1))


def test_constant_measure_does_not_mask_multivariate_anomalies(answer):
    rows = [
        {**row, "vibration": row["power_consumption"]}
        for row in make_constant_readings()
    ]
    injected_anomalies = {row["asset_id"]: row for row in rows}.values()
    for row in injected_anomalies:
        row.update(vibration=0, power_consumption=8)
    actual = answer(
        models.joint_reading_anomalies, "is_anomaly", "id", stored={TELEMETRY: rows}
    )
    assert {reading_id for is_anomaly, reading_id in actual if is_anomaly} == {
        row["id"] for row in injected_anomalies
    }


def test_field_quality_distinguishes_null_empty_and_malformed_values(answer):
    rows = [
        event(1, message=None),
        event(2, message=None, uuid=None),
        event(3, timestamp=""),
    ]
    messages = [
        *(make_change_message(1, row) for row in rows),
        make_change_message(2, event(1), "d"),
        None,
    ]
    actual = answer(quality.field_quality_profile, logged={EVENTS: messages})
    assert [row[1:] for row in actual if any(row[3:])] == [
        ("message", 3, 2, 0, 0, 1),
        ("timestamp", 3, 0, 1, 1, 0),
        ("uuid", 3, 1, 0, 0, 0),
    ]


def test_schema_drift_is_case_sensitive_and_treats_null_fields_as_present(answer):
    drifted_message = make_change_message(1, event(1, uuid=None, extra=None)).replace(
        "severity", "Severity"
    )
    messages = [
        drifted_message,
        drifted_message,
        drifted_message[:-1],
        make_change_message(2, event(1), "d"),
    ]
    expected_stats = (2, LOGGED_AT, LOGGED_AT + timedelta(seconds=1))
    assert answer(quality.schema_drift_report, logged={EVENTS: messages}) == [
        ("events", "Severity", "unknown", *expected_stats),
        ("events", "extra", "unknown", *expected_stats),
        ("events", "severity", "missing", *expected_stats),
    ]


def test_ingest_metrics_account_for_all_messages(answer):
    insert = make_change_message(1, event(1), "c", "2024-01-02 23:59:59")
    messages = [
        insert,
        None,
        "{cut",
        insert,
        make_change_message(2, event(1), "d", LOGGED_AT),
    ]
    actual = answer(quality.ingest_metrics, logged={EVENTS: messages})
    assert actual == [("events", LOGGED_AT, 5, 0, 2, 0, 1, 1, 1, 1, 4000)]


def test_timestamp_validation_boundaries(answer):
    valid = ["2024-01-03T00:05:00Z", "2000-01-01T00:00:00Z"]
    invalid = ["2024-01-03T00:05:02.000001Z", "2000-01-01T00:30:00+01:00", "", None]
    messages = [
        make_change_message(1, event(1, timestamp=timestamp))
        for timestamp in valid + invalid
    ]
    actual = answer(
        quality.invalid_timestamps, "msg_offset", "problem", logged={EVENTS: messages}
    )
    assert actual == [(2, "future"), (3, "too_old"), (4, "malformed"), (5, "missing")]


def test_foreign_keys_require_exact_match_and_allow_null_parent(answer):
    stored = {
        SITES: [site(1, "S1")],
        ASSETS: [asset(1, "A1"), asset(2, "A2", "a1", site_id="S1 ")],
        EVENTS: [event(9, asset="a1"), event(8, asset="a1"), event(7)],
    }
    assert answer(quality.unknown_references, stored=stored) == [
        ("asset_events", "asset_id", "a1", 2, 8),
        ("assets", "parent_asset_id", "a1", 1, 2),
        ("assets", "site_id", "S1 ", 1, 2),
    ]


def test_late_arrivals_require_delay_over_one_hour_and_exclude_clock_resets(answer):
    rows = [
        event(1, "10:00", ingested_at=at("11:00")),
        event(2, "23:30", ingested_at=at("2024-01-02 00:30:00.5")),
        event(3, "1999-12-31 23:59", ingested_at=at("11:00")),
    ]
    actual = answer(quality.late_arrivals, stored={EVENTS: rows})
    assert actual == [("events", 2, "A1", DAY_1, 3600, 1)]


def test_batch_stream_reconciliation_flags_original_date_of_moved_reading(answer):
    original = make_change_message(1, reading(1))
    moved = make_change_message(2, reading(1, "2024-01-02 10:00"))
    actual = answer(
        quality.batch_stream_reconciliation,
        logged={TELEMETRY: [original, original, moved]},
    )
    assert actual == [
        ("S1", DAY_1, 1, 0, 10, 0, False),
        ("S1", DAY_2, 1, 1, 10, 10, True),
    ]


def test_site_average_is_weighted_by_reading_not_building(answer):
    samples = [("B1", 10), ("B1", 20), ("B1", None), ("B2", 60)]
    rows = [
        reading(n, building_id=b, temperature=t) for n, (b, t) in enumerate(samples)
    ]
    columns = "building_id", "reading_count", "avg_temperature"
    actual = answer(rollups.environment_rollup, *columns, stored={TELEMETRY: rows})
    assert actual == [(None, 4, 30), ("B1", 3, 15), ("B2", 1, 60)]


def test_site_fault_counts_are_case_sensitive_and_exclude_unknown_assets(answer):
    events = [event(1), event(2, severity="high"), event(3, event_type="FAULT")]
    events.append(event(4, asset="unlisted"))
    assets = [asset(n, f"A{n}") for n in range(4)]
    stored = {SITES: [site(1, "S1")], ASSETS: assets, EVENTS: events}
    actual = answer(rollups.site_daily_faults, stored=stored)
    assert actual == [("S1", "name of S1", DAY_1, 2, 1, 0, 0, 1, 25)]


def test_fault_uses_last_known_building_and_falls_back_to_earliest(answer):
    locations = [
        (2, "B2"),
        (2, "B1"),
        (2, "unlisted"),
        (2, "unlisted"),
        (4, "B3"),
        (4, "B3"),
        (4, "B2"),
    ]
    stored = {
        BUILDINGS: [{"building_id": f"B{n}", "site_id": f"S{n}"} for n in (1, 2, 3)],
        TELEMETRY: [
            reading(n, f"2024-01-0{d}", building_id=b)
            for n, (d, b) in enumerate(locations)
        ],
        EVENTS: [
            *(event(d, f"2024-01-0{d}") for d in (1, 3, 4)),
            event(9, asset="never seen"),
        ],
    }
    actual = answer(
        rollups.building_daily_faults, "day", "building_id", "site_id", stored=stored
    )
    assert [row[1:] for row in actual] == [
        (None, None),
        ("B2", "S2"),
        ("B2", "S2"),
        ("B3", "S3"),
    ]


def test_daily_summary_includes_days_with_only_readings_or_only_faults(answer):
    rows = [
        reading(1),
        reading(2, operating_mode=None, power_consumption=None, temperature=30),
    ]
    stored = {ASSETS: [asset(1, "A1")], TELEMETRY: rows, EVENTS: [event(1, asset="X")]}
    assert answer(rollups.asset_daily_summary, stored=stored) == [
        ("A1", DAY_1, "name of A1", "Pump", "S1", 2, 10, 25, 1, 50, 0, 0),
        ("X", DAY_1, None, None, None, 0, None, None, None, None, 1, 1),
    ]


def test_energy_ranking_breaks_ties_by_id_and_includes_unknown_assets_in_site_total(
    answer,
):
    asset_ids = [f"A{n:02d}" for n in range(20)]
    stored = {
        SITES: [site(1, "S1")],
        ASSETS: [asset(n, asset_id) for n, asset_id in enumerate(asset_ids[1:])],
        TELEMETRY: [reading(n, asset=asset_id) for n, asset_id in enumerate(asset_ids)],
    }
    columns = "energy_rank", "asset_id", "site_share_pct"
    actual = answer(reports.site_top_energy_assets, *columns, stored=stored)
    assert actual == [(rank, asset_ids[rank], 5) for rank in range(1, 11)]


def test_fault_statistics_count_simultaneous_faults_and_consecutive_days(answer):
    events = [event(n, f"2024-01-0{day}") for n, day in enumerate([1, 1, 2, 4])]
    stored = {
        ASSETS: [asset(1, "A1"), asset(2, "A2")],
        EVENTS: [*events, event(9, "1970-01-01")],
    }
    assert answer(faults.asset_fault_statistics, stored=stored) == [
        ("A1", "Pump", 4, 4, at("00:00"), at("2024-01-04"), 24, 2),
        ("A2", "Pump", 0, 0, None, None, None, 0),
    ]


def test_fault_last_reading_uses_24_hour_lookback_and_breaks_ties_by_id(answer):
    fault_times = ["09:59", "10:00", "2024-01-02 10:00", "2024-01-02 10:00:00.000001"]
    stored = {
        TELEMETRY: [reading(1), reading(2)],
        EVENTS: list(map(event, range(4), fault_times)),
    }
    actual = answer(faults.fault_last_reading, "event_id", "reading_id", stored=stored)
    assert actual == [("E0", None), ("E1", 2), ("E2", 2), ("E3", None)]


def test_upstream_cause_prefers_nearest_ancestor_then_latest_fault_within_30_minutes(
    answer,
):
    parents = {
        "top": None,
        "mid": "top",
        "quiet": "mid",
        "low": "quiet",
        "L1": "L2",
        "L2": "L1",
    }
    parents |= {"self": "self", "Q1": "Q2", "Q2": "Q1", "under": "Q1"}
    asset_faults = [
        ("top", "10:20"),
        ("top", "10:20"),
        ("mid", "10:00"),
        ("low", "10:30"),
    ]
    asset_faults += [
        ("low", "10:30:00.5"),
        ("L1", "08:00"),
        ("L2", "08:00"),
        ("L1", "12:00"),
    ]
    asset_faults += [
        ("L1", "12:01"),
        ("self", "10:00"),
        ("self", "10:01"),
        ("under", "10:00"),
    ]
    stored = {
        ASSETS: [asset(n, *edge) for n, edge in enumerate(parents.items())],
        EVENTS: [
            event(n, timestamp, asset_id)
            for n, (asset_id, timestamp) in enumerate(asset_faults)
        ],
    }
    columns = "event_id", "cause_event_id", "hops", "lag_seconds"
    assert answer(faults.fault_upstream_causes, *columns, stored=stored) == [
        ("E3", "E2", 2, 1800),
        ("E4", "E1", 3, 600),
        ("E5", "E6", 1, 0),
        ("E6", "E5", 1, 0),
    ]


def test_upstream_cause_skips_unrelated_faults_in_deep_hierarchy(answer):
    asset_chain = [asset(n, f"A{n}", f"A{n - 1}" if n else None) for n in range(2000)]
    unrelated_faults = [
        event(n, LOGGED_AT + timedelta(hours=n), f"A{n}") for n in range(1, 2000, 99)
    ]
    stored = {
        ASSETS: asset_chain,
        EVENTS: [event(0, asset="A0"), event(-1, asset="A1999"), *unrelated_faults],
    }
    actual = answer(faults.fault_upstream_causes, stored=stored)
    assert actual == [("E-1", "A1999", "E0", "A0", 1999, 0)]


def test_upsert_distinguishes_updates_from_no_op_changes(answer):
    initial_rows = [asset(n, f"A{n}") for n in range(3)]
    messages = [
        make_change_message(5, asset(0, "A0", uuid=None)),
        make_change_message(4, initial_rows[0]),
        make_change_message(6, initial_rows[1]),
    ]
    messages += [
        make_change_message(7, initial_rows[2], "d"),
        make_change_message(8, asset(3, "A3")),
    ]
    inputs = {"stored": {ASSETS: initial_rows}, "logged": {ASSETS: messages}}
    outcomes = [
        row[1] for row in answer(upserts.upserted_assets, "id", "outcome", **inputs)
    ]
    assert outcomes == ["updated", "unchanged", "unchanged", "inserted"]


def test_timestamp_update_affects_old_and_new_dates_and_hours(answer):
    next_day = "2024-01-02 10:00"
    messages = [make_change_message(n, reading(n, next_day)) for n in (1, 2)] + [
        make_change_message(3, reading(3, next_day, "A2"))
    ]
    inputs = {
        "stored": {TELEMETRY: [reading(1), reading(2, next_day)]},
        "logged": {TELEMETRY: messages},
    }
    assert answer(upserts.upserted_telemetry_dates, **inputs) == [
        ("20240101", 0, 0, 0, 1, 0),
        ("20240102", 1, 1, 1, 0, 3),
    ]
    columns = "change_type", "old_total", "new_total"
    actual = answer(upserts.refreshed_hourly_energy, *columns, **inputs)
    assert actual == [("delete", 10, None), ("insert", None, 10), ("update", 10, 20)]


def test_quarantine_repair_is_idempotent_and_preserves_newer_changes(spark, lake):
    def wrap_in_envelope(payload: str) -> str:
        return f'{{"schema":{{"type":"struct"}},"payload":{payload}}}'

    messages = [
        make_change_message(
            1, reading(1, temperature="CGY=", vibration="//////////8=")
        ),
        wrap_in_envelope(make_change_message(2, reading(2, timestamp=1704103200500))),
        wrap_in_envelope(make_change_message(3, reading(3, temperature=1))),
        make_change_message(4, reading(3)),
        make_change_message(5, reading(4)),
        wrap_in_envelope(make_change_message(6, reading(4), "d")),
        make_change_message(7, reading(5, temperature="f///")),
        make_change_message(8, reading(6, humidity="n/a")),
        wrap_in_envelope('"text"'),
    ]
    tables = SilverTables(lake, TELEMETRY, SOURCE_ORDER)
    tables.apply_log(make_log_df(spark, messages))
    outcomes = collect_sorted_tuples(
        repair_quarantine(tables), "msg_offset", "outcome", "id"
    )
    assert outcomes == [
        *[
            (0, "applied", 1),
            (1, "applied", 2),
            (2, "superseded", 3),
            (5, "applied", 4),
        ],
        *[(offset, "unrepaired", None) for offset in (6, 7, 8)],
    ]
    assert collect_sorted_tuples(
        tables.rows(), "id", "timestamp", "temperature", "vibration"
    ) == [
        (1, at("10:00"), Decimal("21.5"), Decimal("-0.001")),
        (2, at("10:00:00.5"), 20, 1),
        (3, at("10:00"), 20, 1),
    ]
    files_before = list_data_files(lake.root)
    assert (
        collect_sorted_tuples(repair_quarantine(tables), "msg_offset", "outcome", "id")
        == outcomes
    )
    assert list_data_files(lake.root) == files_before

"""Tests for operators that split skewed keys into blocks, against plain Python reference results."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from plantroom.entities import ASSETS, EVENTS, TELEMETRY
from plantroom.operators import history, joins, skew, timeseries
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.operators.timeseries import READING_ORDER
from tests.builders import (
    asset,
    at,
    make_change_message,
    event,
    frame,
    sort_nulls_first,
    make_log_df,
    reading,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("few_heavy_keys")


def make_dense_rows(row_factory, count, seed):
    """Generate rows for six assets within 30 minutes, so blocks contain zero, one or many rows."""
    rng = random.Random(seed)
    return [
        row_factory(
            row_id,
            at("23:45") + timedelta(seconds=10 * rng.randrange(180)),
            rng.choice("AAAAAABBCDEF"),
            temperature=rng.choice([1] * 9 + [2, 2, None]),
            power_consumption=rng.randrange(-5, 50),
        )
        for row_id in range(count)
    ]


READINGS = make_dense_rows(reading, 700, seed=1)
PROBES = [
    *make_dense_rows(event, 150, seed=2),
    event(150, "23:00", "A"),
    event(151, "23:50", "none"),
]


def group_by_asset(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row["asset_id"], row["timestamp"], row["id"])
    )
    return [
        list(group) for _, group in groupby(sorted_rows, lambda row: row["asset_id"])
    ]


def get_lookback_readings(probe, lookback):
    asset_readings = (row for row in READINGS if row["asset_id"] == probe["asset_id"])
    return [
        row
        for row in asset_readings
        if timedelta(0) <= probe["timestamp"] - row["timestamp"] <= lookback
    ]


@pytest.fixture(scope="module")
def readings(spark):
    return frame(spark, TELEMETRY, READINGS)


@pytest.fixture(scope="module")
def probes(spark):
    return frame(spark, EVENTS, PROBES).select("event_id", "asset_id", "timestamp")


def test_only_most_frequent_keys_are_split_into_blocks(readings):
    blocks_df = skew.with_range_blocks(readings, ["asset_id"], READING_ORDER).dropna(
        subset=skew.BLOCK
    )
    assert {"A", "B"} < {
        asset_id for (asset_id,) in collect_sorted_tuples(blocks_df, "asset_id")
    }
    assert blocks_df.select("asset_id").distinct().count() == skew.MAX_HEAVY_KEYS


def test_duplicate_timestamps_are_split_into_small_blocks_but_form_one_run(spark):
    duplicates_df = frame(
        spark, TELEMETRY, [reading(row_id, "1970-01-01 00:00") for row_id in range(400)]
    )
    for order_cols in (READING_ORDER, ["timestamp"]):
        block_sizes_df = (
            skew.with_range_blocks(duplicates_df, ["sensor_id"], order_cols)
            .groupBy(skew.BLOCK)
            .count()
        )
        assert max(collect_sorted_tuples(block_sizes_df, "count")) < (40,)
    assert collect_sorted_tuples(
        timeseries.find_stuck_runs(duplicates_df), "first_id", "reading_count"
    ) == [(0, 400)]


def test_lead_columns_match_next_row(readings):
    expected = [
        (
            row["id"],
            next_row and next_row["timestamp"],
            next_row and next_row["power_consumption"],
        )
        for rows in group_by_asset(READINGS)
        for row, next_row in pairwise([*rows, None])
    ]
    columns = ["timestamp", "power_consumption"]
    actual_df = skew.with_lead_columns(readings, ["asset_id"], READING_ORDER, columns)
    assert collect_sorted_tuples(
        actual_df, "id", "next_timestamp", "next_power_consumption"
    ) == sort_nulls_first(expected)


def test_salted_join_does_not_drop_or_duplicate_rows(readings):
    counts_df = readings.groupBy("asset_id").count()
    joined_df = skew.join_group_summary(readings, counts_df, ["asset_id"], "count")
    expected = sorted(
        (row["id"], len(rows)) for rows in group_by_asset(READINGS) for row in rows
    )
    assert collect_sorted_tuples(joined_df, "id", "count") == expected


def test_as_of_join(readings, probes):
    def get_latest_reading_id(probe):
        prior_readings = get_lookback_readings(probe, timedelta.max)
        return max(
            ((row["timestamp"], row["id"]) for row in prior_readings),
            default=(None, None),
        )[1]

    candidates_df = readings.withColumn("last", struct("timestamp", "id"))
    actual_df = joins.join_asof_max(
        probes, candidates_df, "asset_id", "timestamp", "last"
    )
    expected = sorted(
        (probe["event_id"], get_latest_reading_id(probe)) for probe in PROBES
    )
    assert collect_sorted_tuples(actual_df, "event_id", "last.id") == expected


@pytest.mark.parametrize(
    "lookback", [timedelta(minutes=1), timedelta(minutes=12)], ids=str
)
def test_trailing_aggregates(readings, probes, lookback):
    def compute_expected_aggregates(probe):
        power_values = [
            row["power_consumption"] for row in get_lookback_readings(probe, lookback)
        ]
        return (sum(power_values), max(power_values)) if power_values else (None, None)

    power = col("power_consumption")
    aggregations = {"sum": (F.sum, power), "max": (F.max, power)}
    actual_df = joins.join_trailing_aggregates(
        probes, readings, "asset_id", "timestamp", lookback, aggregations
    )
    expected = sorted(
        (probe["event_id"], *compute_expected_aggregates(probe)) for probe in PROBES
    )
    assert collect_sorted_tuples(actual_df, "event_id", "sum", "max") == expected


@pytest.mark.parametrize("min_length", [1, 2, 6])
def test_stuck_runs(readings, min_length):
    asset_groups = group_by_asset(
        row for row in READINGS if row["temperature"] is not None
    )
    runs = [
        list(run)
        for rows in asset_groups
        for _, run in groupby(rows, lambda r: r["temperature"])
    ]
    expected = [(run[0]["id"], run[-1]["timestamp"], len(run)) for run in runs]
    actual_df = timeseries.find_stuck_runs(readings, min_length=min_length)
    assert collect_sorted_tuples(
        actual_df, "first_id", "run_end", "reading_count"
    ) == sorted(run for run in expected if run[2] >= min_length)


def test_reporting_gaps_exceed_threshold_and_ignore_clock_skewed_readings(spark):
    timestamps = [
        "10:00",
        "2024-01-02 10:00",
        "2024-01-03 10:00:00.5",
        "1970-01-01 00:00",
    ]
    future_dated_reading = reading(
        9, "2024-01-02 20:00", ingested_at=at("2024-01-02 19:54:59")
    )
    rows = [*(reading(*pair) for pair in enumerate(timestamps)), future_dated_reading]
    gaps_df = timeseries.find_reporting_gaps(frame(spark, TELEMETRY, rows))
    assert collect_sorted_tuples(gaps_df) == [
        ("A1", at(timestamps[1]), at(timestamps[2]), 86_400)
    ]


def test_time_weighted_usage_splits_at_midnight_and_breaks_ties_by_highest_id(spark):
    rows = [
        reading(1, "20:00", power_consumption=3),
        reading(2, "23:30", power_consumption=100),
        reading(3, "23:30", power_consumption=8, operating_mode=None),
        reading(4, "23:45", power_consumption=None),
    ]
    usage_df = timeseries.compute_time_weighted_usage(frame(spark, TELEMETRY, rows))
    assert collect_sorted_tuples(usage_df.drop("asset_id", "sensor_id")) == [
        (date(2024, 1, 1), 5400, 3600, 7),
        (date(2024, 1, 2), 1800, 0, 4),
    ]


@pytest.fixture(scope="module")
def asset_changes(spark):
    messages = [
        make_change_message(10, asset(1, "A", asset_name="first"), "c", "01:00"),
        make_change_message(10**12, asset(1, "A"), "d", "03:00"),
        make_change_message(11, asset(1, "A", asset_name="second"), "u", "02:00"),
        make_change_message(10, asset(1, "A", asset_name="copy"), "c", "01:00"),
        make_change_message(10**13, asset(2, "A", asset_name="reborn"), "c", "04:00"),
    ]
    return SOURCE_ORDER.changes(make_log_df(spark, messages), ASSETS)


def test_version_is_valid_until_next_update_or_delete(asset_changes):
    assert collect_sorted_tuples(
        history.build_version_history(asset_changes, ["asset_name"])
    ) == [
        (1, 1, "first", at("01:00"), at("02:00"), False),
        (1, 2, "second", at("02:00"), at("03:00"), False),
        (2, 1, "reborn", at("04:00"), None, True),
    ]


def test_events_join_to_version_valid_at_event_time(spark, asset_changes):
    expected_names = {
        "00:59": None,
        "02:00": "second",
        "03:00": None,
        "04:00": "reborn",
    }
    events_df = frame(
        spark,
        EVENTS,
        [event(n, event_time, "A") for n, event_time in enumerate(expected_names)],
    )
    actual_df = history.with_version_at_event_time(
        events_df, asset_changes, "asset_id", ["asset_name"]
    )
    assert collect_sorted_tuples(actual_df, "id", "asset_name") == list(
        enumerate(expected_names.values())
    )

"""Time series analysis of device readings: reporting gaps, stuck values and time-weighted usage.

To avoid skew, readings from high-volume devices are sorted only within blocks, and only the
boundary rows are sorted across blocks; see `plantroom.operators.skew`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from plantroom.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    has_plausible_timestamp,
    to_micros,
    micros_between,
    seconds_between,
    time_bucket,
    utc_day,
)
from plantroom.functions.measures import has_power, is_running, total
from plantroom.operators.skew import BLOCK, with_range_blocks, with_lead_columns

READING_ORDER = ("timestamp", "id")


def find_reporting_gaps(
    readings: DataFrame, gap_threshold: timedelta = DAY
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive readings of an asset.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and
    last readings are needed. Readings with implausible timestamps are ignored.
    """
    previous_end = lag("last").over(Window.partitionBy("asset_id").orderBy("first"))
    return (
        readings.filter(has_plausible_timestamp())
        .groupBy("asset_id", time_bucket("timestamp", gap_threshold))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select(
            "asset_id", previous_end.alias("gap_start"), col("first").alias("gap_end")
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(gap_threshold))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def find_stuck_runs(
    readings: DataFrame, measure: str = "temperature", min_length: int = 6
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings of a sensor with the same value.

    Readings where the measure is null are skipped and do not break a run.
    """
    non_null_df = readings.select("sensor_id", *READING_ORDER, measure).dropna(
        subset=measure
    )
    initial_runs_df = with_range_blocks(
        non_null_df, ["sensor_id"], READING_ORDER
    ).select(
        "sensor_id",
        BLOCK,
        col("id").alias("first_id"),
        col("timestamp").alias("run_start"),
        col("timestamp").alias("run_end"),
        lit(1).alias("reading_count"),
        measure,
    )
    # Runs at a block boundary may span blocks, so move them to one window partition per sensor.
    # Interior runs are final; they stay in their block and are not merged again.
    is_interior = ~col("opens") & ~col("closes")
    block_runs_df = _merge_adjacent_runs(
        initial_runs_df, measure, min_length, may_continue=lit(True)
    ).withColumn(BLOCK, when(is_interior, col(BLOCK)))
    return (
        _merge_adjacent_runs(
            block_runs_df, measure, min_length, may_continue=col("opens")
        )
        .filter(col("reading_count") >= min_length)
        .select(
            "sensor_id", "first_id", "run_start", "run_end", "reading_count", measure
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, measure: str, min_length: int, may_continue: Column
) -> DataFrame:
    """Merge adjacent runs of equal value, keeping those that reach ``min_length`` or a boundary.

    ``opens`` flags the first run in a block and ``closes`` flags the last.
    """
    block_window = Window.partitionBy("sensor_id", BLOCK).orderBy(
        "run_start", "first_id"
    )
    value = col(measure)
    previous_value = lag(measure)
    next_value = lead(measure)
    flagged_df = runs.withColumns(
        {
            "continues": may_continue
            & value.eqNullSafe(previous_value.over(block_window)),
            "goes_on": value.eqNullSafe(next_value.over(block_window)),
            "opens": previous_value.over(block_window).isNull(),
            "closes": next_value.over(block_window).isNull(),
        }
    )
    is_candidate = col("opens") | col("closes") | (col("reading_count") >= min_length)
    run_first_id = last(when(~col("continues"), col("first_id")), ignorenulls=True)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_df.filter(is_candidate | col("continues") | col("goes_on"))
        .withColumn("first_id", run_first_id.over(running_window))
        .groupBy("sensor_id", BLOCK, "first_id", measure)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reading_count").alias("reading_count"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
        .filter(is_candidate)
    )


def compute_time_weighted_usage(
    readings: DataFrame, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute kilowatt-hours, running time and covered time per asset, sensor and day.

    Each reading is carried forward until the sensor's next one, for at most ``max_hold``. Timestamp
    ties are broken by the highest id. Time past midnight is attributed to the next day.
    """
    if not timedelta(0) < max_hold <= DAY:
        raise ValueError(f"a reading can hold for up to one day, not for {max_hold}")
    device_keys = ["asset_id", "sensor_id"]
    samples_df = readings.filter(has_power()).select(
        *device_keys,
        "id",
        "timestamp",
        "power_consumption",
        is_running().alias("running"),
    )
    start = unix_micros("timestamp")
    end = least(unix_micros("next_timestamp"), start + to_micros(max_hold))
    next_midnight = start - pmod(start, lit(to_micros(DAY))) + to_micros(DAY)
    segments = array(
        _day_segment(start, least(end, next_midnight)), _day_segment(next_midnight, end)
    )
    duration = col("held")
    return (
        with_lead_columns(samples_df, device_keys, READING_ORDER, ["timestamp"])
        .select(*device_keys, "power_consumption", "running", inline(segments))
        .filter(duration > 0)
        .groupBy(*device_keys, "day")
        .agg(
            (F.sum(duration) / to_micros(SECOND)).alias("covered_seconds"),
            (
                F.sum(when(col("running"), duration).otherwise(0)) / to_micros(SECOND)
            ).alias("running_seconds"),
            (total(col("power_consumption") * duration) / to_micros(HOUR)).alias(
                "energy_kwh"
            ),
        )
    )


def _day_segment(start: Column, end: Column) -> Column:
    """Return the UTC date and duration in microseconds of an interval within a single day."""
    return struct(
        utc_day(timestamp_micros(start)).alias("day"), (end - start).alias("held")
    )

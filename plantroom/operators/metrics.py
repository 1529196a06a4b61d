"""Gold-layer aggregations shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from plantroom.entities import ENVIRONMENT_MEASURES
from plantroom.functions.clock import utc_day, utc_hour
from plantroom.functions.measures import (
    has_power,
    is_fault,
    is_running,
    mean,
    percent,
    severity_counts,
    total,
)

LOCATION_KEYS = ("site_id", "building_id", "asset_id")


def hourly_energy(readings: DataFrame) -> DataFrame:
    """Sum power samples (unweighted) per asset and hour, ignoring readings with no power value."""
    return (
        readings.filter(has_power())
        .groupBy(*LOCATION_KEYS, utc_hour("timestamp").alias("hour"))
        .agg(total("power_consumption").alias("total_power_consumption"))
    )


def hourly_environment(readings: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each environmental measure per asset and hour."""
    means = [mean(measure).alias(f"avg_{measure}") for measure in ENVIRONMENT_MEASURES]
    return readings.groupBy(*LOCATION_KEYS, utc_hour("timestamp").alias("hour")).agg(
        *means
    )


def daily_utilization(readings: DataFrame) -> DataFrame:
    """Compute the daily percentage of each asset's readings taken while it was running."""
    running_count = count_if(is_running())
    total_count = count("*")
    return readings.groupBy(*LOCATION_KEYS, utc_day("timestamp").alias("day")).agg(
        running_count.alias("running_readings"),
        total_count.alias("total_readings"),
        percent(running_count, total_count).alias("utilization_pct"),
    )


def daily_faults(events: DataFrame) -> DataFrame:
    """Count faults per asset and day by severity. Unknown severities count only in the total."""
    return (
        events.filter(is_fault())
        .groupBy("asset_id", utc_day("timestamp").alias("day"))
        .agg(count("*").alias("fault_count"), *severity_counts())
    )


def site_daily_energy(readings: DataFrame) -> DataFrame:
    """Sum power samples (unweighted) per site and day."""
    return (
        readings.filter(has_power())
        .groupBy("site_id", utc_day("timestamp").alias("day"))
        .agg(total("power_consumption").alias("daily_energy"))
    )

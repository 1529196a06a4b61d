"""Standard reports on energy consumption, faults and non-reporting assets.

Facts are aggregated to one row per key before joining to a dimension, which avoids join skew.
Dimensions must have one row per business key.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    current_timestamp,
    date_sub,
    desc,
    lit,
    row_number,
    stddev_samp,
)

from plantroom.functions.clock import (
    DAY,
    date_partition_value,
    add_duration,
    utc_day,
    utc_hour,
)
from plantroom.functions.measures import (
    energy_to_decimal,
    has_power,
    is_running,
    mean,
    percent,
    total,
)
from plantroom.lake.layouts import LOAD_DATE


def top_energy_assets(
    hourly_energy: DataFrame, assets: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top known assets by all-time energy consumption, breaking ties by asset id."""
    total_energy = total(energy_to_decimal("total_power_consumption")).alias(
        "total_energy_consumption"
    )
    return (
        assets.select("asset_id", "asset_name")
        .join(hourly_energy.groupBy("asset_id").agg(total_energy), "asset_id")
        .orderBy(desc("total_energy_consumption"), "asset_id")
        .limit(count)
    )


def site_top_energy_assets(
    readings: DataFrame, assets: DataFrame, sites: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top known assets by energy for each known site, with their share of its total.

    Spark applies the rank limit within each task before shuffling by site.
    """
    asset_totals = (
        readings.filter(has_power())
        .groupBy("site_id", "asset_id")
        .agg(F.sum("power_consumption").alias("energy"))
    )
    site_totals = asset_totals.groupBy("site_id").agg(
        F.sum("energy").alias("site_energy")
    )
    rank_window = Window.partitionBy("site_id").orderBy(desc("energy"), "asset_id")
    return (
        asset_totals.join(assets.select("asset_id", "asset_name"), "asset_id")
        .withColumn("energy_rank", row_number().over(rank_window))
        .filter(col("energy_rank") <= count)
        .join(site_totals, "site_id")
        .join(sites.select("site_id"), "site_id")
        .select(
            "site_id",
            "energy_rank",
            "asset_id",
            "asset_name",
            col("energy").cast("double").alias("total_energy_consumption"),
            percent(col("energy"), col("site_energy")).alias("site_share_pct"),
        )
    )


def aggregate_site_daily_energy(hourly_energy: DataFrame) -> DataFrame:
    """Roll up hourly energy per asset to ``daily_energy`` per site and day."""
    return hourly_energy.groupBy("site_id", utc_day("hour").alias("day")).agg(
        total(energy_to_decimal("total_power_consumption")).alias("daily_energy")
    )


def site_average_daily_energy(daily_energy: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each known site's mean energy over the days with data, in descending order."""
    avg_energy = mean(energy_to_decimal("daily_energy")).alias(
        "avg_daily_energy_consumption"
    )
    return (
        sites.select("site_id", "site_name")
        .join(daily_energy.groupBy("site_id").agg(avg_energy), "site_id")
        .orderBy(desc("avg_daily_energy_consumption"), "site_id")
    )


def site_energy_spikes(
    daily_energy: DataFrame, sites: DataFrame, sigmas: float = 2.0
) -> DataFrame:
    """Return days when a known site's energy exceeded its mean plus ``sigmas`` standard deviations.

    The baseline covers all of the site's days, including the one being evaluated.
    """
    site_window = Window.partitionBy("site_id")
    baseline = {
        "avg_energy": avg("daily_energy").over(site_window),
        "stddev_energy": stddev_samp("daily_energy").over(site_window),
    }
    stddev = col("stddev_energy")
    is_spike = (stddev > 0) & (
        col("daily_energy") > col("avg_energy") + sigmas * stddev
    )
    return (
        sites.select("site_id", "site_name")
        .join(daily_energy.withColumns(baseline).filter(is_spike), "site_id")
        .orderBy("site_id", "day")
    )


def frequent_fault_assets(
    daily_faults: DataFrame,
    assets: DataFrame,
    today: date | None = None,
    days: int = 30,
    threshold: int = 10,
) -> DataFrame:
    """Return known assets with more than ``threshold`` faults since ``days`` before ``today``.

    ``today`` defaults to the current UTC date. Faults dated after it are included. If the input has
    its event-date partition column, earlier partitions are pruned.
    """
    as_of_date = utc_day(current_timestamp()) if today is None else lit(today)
    count_col = f"total_faults_last_{days}_days"
    start_date = date_sub(as_of_date, days)
    if LOAD_DATE in daily_faults.columns:
        daily_faults = daily_faults.filter(
            col(LOAD_DATE) >= date_partition_value(start_date)
        )
    above_threshold = (
        daily_faults.filter(col("day") >= start_date)
        .groupBy("asset_id")
        .agg(F.sum("fault_count").alias(count_col))
        .filter(col(count_col) > threshold)
    )
    return (
        assets.select("asset_id", "asset_name")
        .join(above_threshold, "asset_id")
        .orderBy(desc(count_col), "asset_id")
    )


def silent_assets(
    readings: DataFrame,
    assets: DataFrame,
    now: datetime | None = None,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Return known assets with no reading since ``now - max_age``, never-reported assets first."""
    as_of_time = current_timestamp() if now is None else lit(now)
    last_seen = readings.groupBy("asset_id").agg(
        F.max("timestamp").alias("last_reported_at")
    )
    last_reported_at = col("last_reported_at")
    return (
        assets.select("asset_id", "asset_name")
        .join(last_seen, "asset_id", "left")
        .filter(
            last_reported_at.isNull()
            | (last_reported_at < add_duration(as_of_time, -max_age))
        )
        .orderBy(last_reported_at.asc_nulls_first(), "asset_id")
    )


def building_hourly_utilization(readings: DataFrame) -> DataFrame:
    """Compute the percentage of running readings per building and hour, pooled across assets."""
    return (
        readings.groupBy("building_id", utc_hour("timestamp").alias("hour"))
        .agg(percent(count_if(is_running()), F.count("*")).alias("utilization_pct"))
        .orderBy("building_id", "hour")
    )

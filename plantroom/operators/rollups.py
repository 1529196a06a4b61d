"""Building-level and site-level metrics, and the per-asset serving table.

Every level is aggregated from sums and counts, never from the means of the level below.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_utc_timestamp,
    grouping,
    lit,
    struct,
    when,
)

from plantroom.entities import ENVIRONMENT_MEASURES
from plantroom.functions.clock import time_bucket_start, utc_day, utc_hour
from plantroom.functions.measures import (
    SEVERITY_COUNTS,
    has_power,
    is_running,
    mean,
    percent,
    total,
)
from plantroom.operators import metrics
from plantroom.operators.rows import move_columns_first

# Since this date, all time zone offsets and transitions have aligned to 15-minute boundaries.
_QUARTER_HOUR_ZONES_SINCE = datetime(2012, 1, 1, tzinfo=timezone.utc)


def _rollup_by_level(
    df: DataFrame, levels: Sequence[str], period_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate per period at each of the nested ``levels``, labeled in ``rollup_level``."""
    keys = [f"{level}_id" for level in levels]
    grouping_sets = [[*keys[: depth + 1], period_col] for depth in range(len(keys))]
    rollup_level = coalesce(
        *(when(grouping(f"{level}_id") == 0, level) for level in reversed(levels))
    )
    aggregated_df = df.groupingSets(grouping_sets, *keys, period_col).agg(
        rollup_level.alias("rollup_level"), *agg_exprs
    )
    return move_columns_first(aggregated_df, "rollup_level")


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Compute daily total and peak hourly energy for each site, building and asset."""
    hourly_df = _rollup_by_level(
        readings.filter(has_power()).withColumn("hour", utc_hour("timestamp")),
        ["site", "building", "asset"],
        "hour",
        F.sum("power_consumption").alias("energy"),
        count("*").alias("readings"),
    )
    return hourly_df.groupBy(
        "rollup_level", *metrics.LOCATION_KEYS, utc_day("hour").alias("day")
    ).agg(
        total("energy").alias("total_power_consumption"),
        F.sum("readings").alias("reading_count"),
        F.max("energy").cast("double").alias("peak_hourly_consumption"),
    )


def environment_rollup(readings: DataFrame) -> DataFrame:
    """Compute hourly environmental means per site and building, weighting readings equally."""
    return _rollup_by_level(
        readings.withColumn("hour", utc_hour("timestamp")),
        ["site", "building"],
        "hour",
        count("*").alias("reading_count"),
        *(mean(measure).alias(f"avg_{measure}") for measure in ENVIRONMENT_MEASURES),
    )


def utilization_rollup(daily_utilization: DataFrame) -> DataFrame:
    """Compute daily utilization and the distinct reporting asset count per site and building."""
    running_readings = F.sum("running_readings")
    total_readings = F.sum("total_readings")
    return _rollup_by_level(
        daily_utilization,
        ["site", "building"],
        "day",
        running_readings.alias("running_readings"),
        total_readings.alias("total_readings"),
        percent(running_readings, total_readings).alias("utilization_pct"),
        count_distinct("asset_id").alias("reporting_assets"),
    )


def site_daily_faults(
    daily_faults: DataFrame, assets: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute daily faults by severity and the percentage of assets affected per known site."""
    count_cols = ("fault_count", *SEVERITY_COUNTS)
    site_faults_df = (
        daily_faults.join(assets.select("asset_id", "site_id"), "asset_id")
        .groupBy("site_id", "day")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("*").alias("faulted_assets"),
        )
    )
    asset_counts_df = assets.groupBy("site_id").agg(count("*").alias("listed_assets"))
    return (
        sites.select("site_id", "site_name")
        .join(site_faults_df, "site_id")
        .join(asset_counts_df, "site_id")
        .withColumn(
            "faulted_assets_pct", percent(col("faulted_assets"), col("listed_assets"))
        )
        .drop("listed_assets")
    )


def building_daily_faults(
    daily_faults: DataFrame, daily_buildings: DataFrame
) -> DataFrame:
    """Aggregate daily faults by the asset's last known building as of each day.

    Earlier faults fall back to the asset's first known building, or to null if it has none. Both
    inputs have at most one row per asset and day, so no asset is a hot key.
    """
    count_cols = ("fault_count", *SEVERITY_COUNTS)
    location = struct("day", "building_id", "site_id").alias("stay")
    locations_df = daily_buildings.select("asset_id", "day", location)
    joined_df = daily_faults.join(locations_df, ["asset_id", "day"], "full")
    asset_window = Window.partitionBy("asset_id")
    filled_location = coalesce(
        F.max("stay").over(asset_window.orderBy("day")),
        F.min("stay").over(asset_window),
    )
    return (
        joined_df.withColumn("place", filled_location)
        .dropna(subset="fault_count")
        .groupBy("place.building_id", "day", "place.site_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("*").alias("faulted_assets"),
        )
    )


def site_local_day_energy(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum energy per known site and local date, using UTC if the site has no valid IANA zone.

    Readings are pre-aggregated into time buckets that never span a local midnight, so time zones
    are looked up once per bucket rather than once per reading.
    """
    is_recent = col("timestamp") >= lit(_QUARTER_HOUR_ZONES_SINCE)
    bucket_start = when(
        is_recent, time_bucket_start("timestamp", timedelta(minutes=15))
    ).otherwise(time_bucket_start("timestamp", timedelta(seconds=1)))
    zone = when(_is_region_name("timezone"), col("timezone")).otherwise("UTC")
    local_day = utc_day(from_utc_timestamp("period", col("zone_used")))
    return (
        readings.filter(has_power())
        .groupBy("site_id", bucket_start.alias("period"))
        .agg(F.sum("power_consumption").alias("energy"), count("*").alias("readings"))
        .join(sites.select("site_id", zone.alias("zone_used")), "site_id")
        .groupBy("site_id", local_day.alias("local_day"), "zone_used")
        .agg(
            total("energy").alias("daily_energy"),
            F.sum("readings").alias("reading_count"),
        )
    )


def _is_region_name(zone_col: str) -> Column:
    """Check for an Area/Location zone ID that Spark supports, excluding non-IANA SystemV IDs."""
    is_supported = (
        concat(lit("2000-01-01 00:00:00 "), zone_col).try_cast("timestamp").isNotNull()
    )
    return col(zone_col).rlike(r"\A(?!SystemV/)[A-Za-z]+(/[\w+-]+)+\z") & is_supported


def asset_daily_summary(
    readings: DataFrame, events: DataFrame, assets: DataFrame
) -> DataFrame:
    """Summarize energy, environment, utilization and faults per asset and day, with master data."""
    usage_df = readings.groupBy("asset_id", utc_day("timestamp").alias("day")).agg(
        count("*").alias("total_readings"),
        total("power_consumption").alias("daily_energy"),
        mean("temperature").alias("avg_temperature"),
        mean("vibration").alias("avg_vibration"),
        percent(count_if(is_running()), count("*")).alias("utilization_pct"),
    )
    fault_count_cols = ["fault_count", "high_severity_count"]
    faults_df = metrics.daily_faults(events).select(
        "asset_id", "day", *fault_count_cols
    )
    daily_df = usage_df.join(faults_df, ["asset_id", "day"], "full").fillna(
        0, ["total_readings", *fault_count_cols]
    )
    master_data_cols = ["asset_name", "asset_type", "site_id"]
    enriched_df = daily_df.join(
        assets.select("asset_id", *master_data_cols), "asset_id", "left"
    )
    return move_columns_first(enriched_df, "asset_id", "day", *master_data_cols)

"""Equipment usage metrics: building assignment, start/stop counts and idle energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from plantroom.functions.clock import has_plausible_timestamp, utc_day
from plantroom.functions.measures import has_power, is_running_mode, percent, total
from plantroom.operators.skew import with_lead_columns
from plantroom.operators.timeseries import READING_ORDER


def asset_buildings(readings: DataFrame) -> DataFrame:
    """Infer each asset's building from its readings, since the master data doesn't include it.

    The home building is the one with the most readings. The latest building may differ if the
    asset has moved. Ties are broken by the highest building id. Readings with implausible
    timestamps are ignored.
    """
    building_stats_df = (
        readings.filter(has_plausible_timestamp())
        .groupBy("asset_id", "building_id")
        .agg(count("*").alias("readings"), F.max("timestamp").alias("last_seen"))
    )
    return building_stats_df.groupBy("asset_id").agg(
        F.max(struct("readings", "building_id"))["building_id"].alias(
            "home_building_id"
        ),
        percent(F.max("readings"), F.sum("readings")).alias("home_share_pct"),
        F.max(struct("last_seen", "building_id"))["building_id"].alias(
            "last_building_id"
        ),
        count("*").alias("building_count"),
    )


def assign_daily_buildings(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return the most frequently reported known building, and its site, per asset and day.

    Ties are broken by the asset's most frequent building overall, then by the lowest id.
    Readings with implausible timestamps are ignored.
    """
    daily_counts_df = (
        readings.filter(has_plausible_timestamp())
        .groupBy("asset_id", "building_id", utc_day("timestamp").alias("day"))
        .count()
        .join(buildings.select("building_id", "site_id"), "building_id")
    )
    overall_count = F.sum("count").over(Window.partitionBy("asset_id", "building_id"))
    sort_key = struct(-col("count"), -col("overall"), "building_id", "site_id")
    return (
        daily_counts_df.withColumn("overall", overall_count)
        .groupBy("asset_id", "day")
        .agg(F.min(sort_key).alias("best"))
        .select("asset_id", "day", "best.building_id", "best.site_id")
    )


def idle_energy(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the amount and share of energy each known asset consumed while not running.

    Readings without power or a known mode are excluded, since they cannot be attributed.
    """
    idle_consumption = total(
        when(is_running_mode(), 0).otherwise(col("power_consumption"))
    )
    total_consumption = total("power_consumption")
    energy_df = (
        readings.filter(has_power() & is_running_mode().isNotNull())
        .groupBy("asset_id")
        .agg(
            idle_consumption.alias("idle_energy"),
            total_consumption.alias("total_energy"),
            percent(idle_consumption, total_consumption).alias("idle_share_pct"),
        )
    )
    return assets.select("asset_id", "asset_type", "site_id").join(
        energy_df, "asset_id"
    )


def count_daily_starts(readings: DataFrame) -> DataFrame:
    """Count starts and stops per asset and day, as an indicator of equipment wear.

    A state transition is dated by the first reading in the new state; days without one are
    omitted. Transitions are counted per sensor, and the asset takes the counts of the sensor with
    the most starts, then the most stops. Readings with an unknown mode or an implausible
    timestamp are skipped.
    """
    device_keys = ["asset_id", "sensor_id"]
    states_df = readings.filter(
        has_plausible_timestamp() & is_running_mode().isNotNull()
    ).select(*device_keys, "id", "timestamp", is_running_mode().alias("running"))
    return (
        with_lead_columns(
            states_df, device_keys, READING_ORDER, ["timestamp", "running"]
        )
        .filter(col("running") != col("next_running"))
        .groupBy(*device_keys, utc_day("next_timestamp").alias("day"))
        .agg(
            count_if("next_running").alias("starts"), count_if("running").alias("stops")
        )
        .groupBy("asset_id", "day")
        .agg(F.max(struct("starts", "stops")).alias("busiest"))
        .select("asset_id", "day", "busiest.*")
    )

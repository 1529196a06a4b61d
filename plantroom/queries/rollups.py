"""Building, site and fleet-level metrics computed from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ASSETS, BUILDINGS, EVENTS, SITES, TELEMETRY
from plantroom.lake.folders import GOLD, Lake
from plantroom.lake.layouts import DatePartitionScheme
from plantroom.operators import metrics, rollups, sketches, timeseries, usage
from plantroom.plans import gold
from plantroom.sources.tables import read_stored_tables, read_stored_table


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of daily energy at asset, building and site level.

    Peak hourly consumption is non-additive, so it is computed separately for each level.
    """
    return _build_aggregate(spark, folder, gold.ENERGY_ROLLUP)


def environment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of hourly environmental averages at building and site level."""
    return _build_aggregate(spark, folder, gold.ENVIRONMENT_ROLLUP)


def utilization_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of daily utilization at building and site level."""
    return _build_aggregate(spark, folder, gold.UTILIZATION_ROLLUP)


def site_daily_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of daily faults per site, with the percentage of assets affected."""
    events, assets, sites = read_stored_tables(spark, folder, EVENTS, ASSETS, SITES)
    faults = rollups.site_daily_faults(metrics.daily_faults(events), assets, sites)
    return Lake.fresh(spark).publish(
        GOLD, "fact_site_daily_faults", faults, DatePartitionScheme()
    )


def building_daily_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of daily faults per building.

    Events have no building ID, so it is inferred from the asset's readings as of the event date.
    """
    events, readings, buildings = read_stored_tables(
        spark, folder, EVENTS, TELEMETRY, BUILDINGS
    )
    daily_buildings = usage.assign_daily_buildings(readings, buildings)
    faults = rollups.building_daily_faults(
        metrics.daily_faults(events), daily_buildings
    )
    return Lake.fresh(spark).publish(
        GOLD, "fact_building_daily_faults", faults, DatePartitionScheme()
    )


def asset_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold summary table with all metrics in one row per asset and day."""
    summary = rollups.asset_daily_summary(
        *read_stored_tables(spark, folder, TELEMETRY, EVENTS, ASSETS)
    )
    return Lake.fresh(spark).publish(
        GOLD, "fact_asset_daily_summary", summary, DatePartitionScheme()
    )


def site_local_day_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily energy per site in the site's local time zone.

    Billing and business days follow local time, whereas the gold tables use UTC.
    """
    return rollups.site_local_day_energy(
        *read_stored_tables(spark, folder, TELEMETRY, SITES)
    )


def time_weighted_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return time-weighted energy (kWh) and running time per sensor and day.

    Unlike a plain sum of samples, the result does not scale with the sampling rate.
    """
    return timeseries.compute_time_weighted_usage(
        read_stored_table(spark, folder, TELEMETRY)
    )


def measure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles describing each measure's normal range per asset type.

    Unlike the mean and standard deviation, percentiles are robust to spikes and error codes.
    """
    return sketches.measure_percentiles(
        *read_stored_tables(spark, folder, TELEMETRY, ASSETS)
    )


def reporting_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's approximate count of distinct reporting sensors per day and trailing week.

    A drop indicates that the site's metrics cover only part of its equipment.
    """
    return sketches.reporting_sensors(read_stored_table(spark, folder, TELEMETRY))


def _build_aggregate(
    spark: SparkSession, folder: str, aggregate: gold.Aggregate
) -> DataFrame:
    lake = Lake.fresh(spark)
    aggregate.rebuild(lake, read_stored_table(spark, folder, TELEMETRY))
    return aggregate.read(lake)

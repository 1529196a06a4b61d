"""Equipment usage and location metrics computed from the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ASSETS, TELEMETRY
from plantroom.operators import usage
from plantroom.sources.tables import read_stored_tables, read_stored_table


def asset_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's most frequently and most recently reported building."""
    return usage.asset_buildings(read_stored_table(spark, folder, TELEMETRY))


def asset_idle_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the energy each asset consumed while not running."""
    return usage.idle_energy(*read_stored_tables(spark, folder, TELEMETRY, ASSETS))


def asset_daily_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily starts and stops per asset to identify short-cycling equipment."""
    return usage.count_daily_starts(read_stored_table(spark, folder, TELEMETRY))

"""Fault analysis queries over the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ASSETS, EVENTS, TELEMETRY
from plantroom.operators import faults
from plantroom.sources.tables import read_stored_tables, read_stored_table


def asset_fault_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's fault count, mean time between faults and longest daily fault streak."""
    return faults.compute_fault_statistics(
        *read_stored_tables(spark, folder, EVENTS, ASSETS)
    )


def fault_last_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fault to its asset's latest reading from the preceding 24 hours.

    This shows a technician the state of the asset when it failed.
    """
    return faults.get_last_reading_before_fault(
        *read_stored_tables(spark, folder, EVENTS, TELEMETRY)
    )


def fault_upstream_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Match faults to their likely cause: an upstream fault in the preceding 30 minutes.

    Repairing the cause may clear all of its downstream faults.
    """
    return faults.find_upstream_causes(
        *read_stored_tables(spark, folder, EVENTS, ASSETS)
    )


def fault_warning_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count each asset's faults preceded by a warning or alarm, and compute the mean lead time.

    If few faults have a prior warning, the asset's warning thresholds are probably too loose.
    """
    return faults.compute_warning_lead_times(read_stored_table(spark, folder, EVENTS))

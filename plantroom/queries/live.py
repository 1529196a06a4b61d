"""Live tables for operations staff, built by replaying stored facts and changes as streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ASSETS, EVENTS, SITES, TELEMETRY
from plantroom.lake.folders import Lake
from plantroom.runtime.concurrency import map_concurrently
from plantroom.sources.replay import create_replay_log, replay_stored
from plantroom.sources.tables import read_stored_table
from plantroom.streaming.alerts import EnergyAlertTables
from plantroom.streaming.fault_context import FaultContext
from plantroom.streaming.incidents import Incidents
from plantroom.streaming.ingest import ingest_available
from plantroom.streaming.status import AssetStatus


def asset_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's latest reading and flag assets that have not reported for 24 hours.

    Inactivity is measured against the latest ingestion time in the stream, not the wall clock.
    """
    status = AssetStatus(Lake.fresh(spark), read_stored_table(spark, folder, ASSETS))
    status.start(replay_stored(spark, folder, TELEMETRY)).awaitTermination()
    return status.read()


def event_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each asset's events into incidents using a 30-minute inactivity gap.

    One problem triggers many warnings, alarms and faults, but should alert staff only once.
    """
    incidents = Incidents(Lake.fresh(spark))
    incidents.start(replay_stored(spark, folder, EVENTS)).awaitTermination()
    return incidents.read()


def fault_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fault with a summary of its asset's readings from the preceding hour.

    A reading that arrives after its fault is still added to the summary.
    """
    context = FaultContext(Lake.fresh(spark))
    streams = map_concurrently(
        spark, [EVENTS, TELEMETRY], partial(replay_stored, spark, folder)
    )
    context.start(*streams).awaitTermination()
    return context.read()


def site_energy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill history, stream the change log and return the remaining daily site energy alerts.

    An alert is retracted when a correction removes the anomaly that triggered it.
    """
    tables = EnergyAlertTables(
        Lake.fresh(spark), read_stored_table(spark, folder, SITES)
    )
    tables.backfill(read_stored_table(spark, folder, TELEMETRY))
    ingest_available(create_replay_log(spark, folder, TELEMETRY), tables)
    return tables.alerts()

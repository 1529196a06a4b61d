"""Registry of live tables, each streaming from an export folder that keeps receiving new files."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from plantroom.entities import ASSETS, EVENTS, SITES, TELEMETRY
from plantroom.lake.folders import Lake
from plantroom.runtime import files
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.tables import read_stored_table, stream_stored_table
from plantroom.streaming.alerts import EnergyAlertTables
from plantroom.streaming.fault_context import FaultContext
from plantroom.streaming.incidents import Incidents
from plantroom.streaming.ingest import start_ingest
from plantroom.streaming.status import AssetStatus


def _start_asset_status(lake: Lake, folder: str, continuous: bool) -> StreamingQuery:
    status = AssetStatus(lake, read_stored_table(lake.spark, folder, ASSETS))
    return status.start(stream_stored_table(lake.spark, folder, TELEMETRY), continuous)


def _start_incidents(lake: Lake, folder: str, continuous: bool) -> StreamingQuery:
    return Incidents(lake).start(
        stream_stored_table(lake.spark, folder, EVENTS), continuous
    )


def _start_fault_context(lake: Lake, folder: str, continuous: bool) -> StreamingQuery:
    events_df, readings_df = (
        stream_stored_table(lake.spark, folder, entity)
        for entity in (EVENTS, TELEMETRY)
    )
    return FaultContext(lake).start(events_df, readings_df, continuous)


def _start_energy_alerts(lake: Lake, folder: str, continuous: bool) -> StreamingQuery:
    tables = EnergyAlertTables(lake, read_stored_table(lake.spark, folder, SITES))
    tables.silver.recover()
    if not tables.silver.exists():
        tables.backfill(read_stored_table(lake.spark, folder, TELEMETRY))
    elif not files.exists(lake.spark, lake.checkpoint(tables.name)):
        # The stream never started, so the backfill may have failed between silver and gold.
        tables.refresh_gold()
    return start_ingest(ParquetChangeLog(folder), tables, continuous)


LIVE_TABLES = {
    "asset_status": _start_asset_status,
    "incidents": _start_incidents,
    "fault_context": _start_fault_context,
    "energy_alerts": _start_energy_alerts,
}

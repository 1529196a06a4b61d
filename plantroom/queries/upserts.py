"""Queries that batch-merge change logs into the stored tables and derive version history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from plantroom.entities import ASSETS, DIMENSIONS, EVENTS, MEASURES, TELEMETRY, Entity
from plantroom.lake.folders import GOLD, SILVER, Lake
from plantroom.lake.keyed import DatePartitionedTable, KeyedTable
from plantroom.lake.layouts import LOAD_DATE, TimestampPartitionScheme
from plantroom.operators import history, reconciliation, reports
from plantroom.operators.changes import (
    SOURCE_ORDER,
    get_latest_upserts,
    get_current_rows,
)
from plantroom.operators.rows import union_dimensions, move_columns_first
from plantroom.plans.correction import AggregateCorrection
from plantroom.plans.current import DimensionTables, FactTables, SilverTables
from plantroom.plans.gold import DAILY_FAULTS, HOURLY_ENERGY
from plantroom.plans.repair import repair_quarantine
from plantroom.runtime.concurrency import map_concurrently, run_concurrently
from plantroom.runtime.scratch import materialize
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.tables import read_stored_table


def upserted_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert assets by business key, ignoring deletes, and return each row with its outcome.

    The outcome distinguishes actual updates from no-op changes.
    """
    table, latest_upserts = _prepare_upsert(spark, folder, ASSETS, KeyedTable)
    table.upsert(latest_upserts)
    merged = move_columns_first(table.read().select(*ASSETS.columns), "asset_id", "id")
    before = read_stored_table(spark, folder, ASSETS)
    return reconciliation.with_upsert_outcome(before, merged, ASSETS.key)


def upserted_telemetry_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late and corrected readings and return change counts per affected date partition.

    This tells consumers which dates to reload and whether rows were inserted, updated or moved.
    """
    partition_scheme = TimestampPartitionScheme("timestamp")
    table, latest_upserts = _prepare_upsert(
        spark, folder, TELEMETRY, DatePartitionedTable
    )
    affected_partitions = table.upsert(latest_upserts).partitions
    before = partition_scheme.assign(read_stored_table(spark, folder, TELEMETRY))
    movements = reconciliation.count_partition_movements(
        before, partition_scheme.assign(latest_upserts), "id", LOAD_DATE
    )
    row_counts = (
        table.read(affected_partitions)
        .groupBy(LOAD_DATE)
        .agg(count("*").alias("rows_after"))
    )
    return movements.join(row_counts, LOAD_DATE, "left").fillna(0)


def current_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored readings with all inserts, updates and deletes from the log applied.

    Changes are applied in source order, so a redelivered message cannot overwrite a newer change.
    """
    tables = SilverTables(Lake.fresh(spark), TELEMETRY, SOURCE_ORDER)
    _backfill_tables(tables, folder)
    return move_columns_first(tables.rows(), "id")


def current_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four dimensions from their logs, casting types, keeping root assets and applying deletes."""
    lake = Lake.fresh(spark)
    source = ParquetChangeLog(folder)
    tables = {entity: SilverTables(lake, entity, SOURCE_ORDER) for entity in DIMENSIONS}
    map_concurrently(
        spark,
        DIMENSIONS,
        lambda entity: tables[entity].apply_log(source.read(spark, entity)),
    )
    return union_dimensions(lambda entity: tables[entity].rows())


def current_frequent_fault_assets(
    spark: SparkSession, folder: str, today: date = date(2024, 4, 8)
) -> DataFrame:
    """Return assets with more than ten recent faults after applying the asset and event logs."""
    lake = Lake.fresh(spark)
    assets = DimensionTables(lake, ASSETS, SOURCE_ORDER)
    events = FactTables(lake, EVENTS, SOURCE_ORDER, [DAILY_FAULTS])
    map_concurrently(
        spark, [assets, events], lambda tables: _backfill_tables(tables, folder)
    )
    return reports.frequent_fault_assets(
        DAILY_FAULTS.table(lake).read(), assets.gold(), today
    )


def refreshed_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the telemetry log and return the hourly energy rows that changed.

    Only affected dates are recomputed. Consumers can use the diff to update their copy incrementally.
    """
    lake = Lake.fresh(spark)
    readings = read_stored_table(spark, folder, TELEMETRY)
    _, correction = run_concurrently(
        spark,
        lambda: HOURLY_ENERGY.rebuild(lake, readings),
        lambda: AggregateCorrection.prepare(
            HOURLY_ENERGY, readings, _read_changes(spark, folder, TELEMETRY)
        ),
    )
    before = materialize(HOURLY_ENERGY.read(lake, correction.dates))
    correction.apply(lake)
    return reconciliation.diff_hourly_energy(
        before, HOURLY_ENERGY.read(lake, correction.dates)
    )


def repaired_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Try to repair quarantined telemetry and merge it into silver, returning each message's outcome.

    Misconfigured connectors wrap envelopes and encode decimals as base64 and timestamps as epoch
    values. A repaired message is ``applied``, or ``superseded`` if the reading has a newer change.
    """
    tables = SilverTables(Lake.fresh(spark), TELEMETRY, SOURCE_ORDER)
    tables.apply_log(ParquetChangeLog(folder).read(spark, TELEMETRY))
    columns = ["id", "timestamp", "asset_id", *MEASURES, "ingested_at"]
    return repair_quarantine(tables).select(
        "msg_partition", "msg_offset", "outcome", *columns
    )


def asset_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 asset history: every captured version with its validity period.

    This shows when an asset was renamed, moved to another site or assigned a new parent.
    """
    tracked_columns = [
        "asset_id",
        "asset_name",
        "asset_type",
        "manufacturer",
        "site_id",
        "parent_asset_id",
    ]
    versions = history.build_version_history(
        _read_changes(spark, folder, ASSETS), tracked_columns
    )
    return Lake.fresh(spark).publish(GOLD, f"{ASSETS.table}_history", versions)


def events_with_asset_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event in the log to its asset's name, type, site and parent as of the event time.

    Joining to current master data would apply later asset changes to historical events.
    """
    events = get_current_rows(_read_changes(spark, folder, EVENTS), "id")
    return history.with_version_at_event_time(
        events.select("id", "asset_id", "timestamp", "event_type"),
        _read_changes(spark, folder, ASSETS),
        ASSETS.key,
        ["asset_name", "asset_type", "site_id", "parent_asset_id"],
    )


def _read_changes(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    return SOURCE_ORDER.changes(ParquetChangeLog(folder).read(spark, entity), entity)


def _backfill_tables(tables: SilverTables, folder: str) -> None:
    spark, entity = tables.lake.spark, tables.entity
    tables.backfill(
        read_stored_table(spark, folder, entity),
        ParquetChangeLog(folder).read(spark, entity),
    )


def _prepare_upsert(
    spark: SparkSession, folder: str, entity: Entity, kind: type[KeyedTable]
) -> tuple[KeyedTable, DataFrame]:
    """Return a new table seeded with the stored rows, and the log's latest insert or update per key."""
    path = Lake.fresh(spark).path(SILVER, entity.table)
    table = kind(spark, path, entity.schema, entity.key)
    _, latest_upserts = run_concurrently(
        spark,
        lambda: table.create(read_stored_table(spark, folder, entity)),
        lambda: materialize(
            get_latest_upserts(_read_changes(spark, folder, entity), entity.key)
        ),
    )
    return table, latest_upserts

"""Queries that replay the stored change logs as streams and return the resulting tables."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantroom.entities import DIMENSIONS, ENTITIES, EVENTS, MEASURES, TELEMETRY, Entity
from plantroom.lake.folders import GOLD, SILVER, Lake
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER
from plantroom.operators.rows import union_dimensions
from plantroom.plans import gold
from plantroom.plans.current import DimensionTables, FactTables, SilverTables
from plantroom.plans.entry import STREAM, Settings, run_step
from plantroom.plans.inventory import count_table_rows
from plantroom.runtime.concurrency import map_concurrently
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.replay import (
    write_log_files,
    get_balanced_rows_per_file,
    create_replay_log,
)
from plantroom.sources.tables import read_stored_table
from plantroom.streaming.ingest import ingest_available


def gold_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current row for each site, building, asset and sensor.

    Keeps the latest complete row image per business key, by arrival order. Deletes are not applied.
    """
    lake = Lake.fresh(spark)
    tables = {
        entity: DimensionTables(lake, entity, ARRIVAL_ORDER) for entity in DIMENSIONS
    }
    map_concurrently(spark, tables.values(), partial(_replay, folder))
    return union_dimensions(
        lambda entity: tables[entity]
        .gold()
        .select(col(entity.key).alias("business_key"), "*"),
    )


def silver_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each reading, partitioned by event date.

    A reading with a corrected timestamp moves to its new partition, so it is never double-counted.
    """
    readings = _run_fact_stream(spark, folder, TELEMETRY).silver.read()
    return readings.withColumns(
        {measure: col(measure).cast("double") for measure in MEASURES}
    )


def silver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each event, partitioned by event date."""
    return _run_fact_stream(spark, folder, EVENTS).silver.read()


def quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct event row images that were incomplete or malformed.

    They are quarantined so the stream can continue, and remain there after a valid version arrives.
    """
    return (
        _run_fact_stream(spark, folder, EVENTS)
        .quarantine.read()
        .select(*EVENTS.columns)
        .distinct()
    )


def gold_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly energy per asset, handling late, duplicate and corrected readings."""
    return _build_streaming_aggregate(spark, folder, TELEMETRY, gold.HOURLY_ENERGY)


def gold_hourly_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly environmental averages per asset, handling late, duplicate and corrected readings."""
    return _build_streaming_aggregate(spark, folder, TELEMETRY, gold.HOURLY_ENVIRONMENT)


def gold_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily utilization per asset, handling late, duplicate and corrected readings."""
    return _build_streaming_aggregate(spark, folder, TELEMETRY, gold.DAILY_UTILIZATION)


def gold_daily_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily fault counts per asset, handling late, duplicate and reclassified events."""
    return _build_streaming_aggregate(spark, folder, EVENTS, gold.DAILY_FAULTS)


def lake_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all six streams into one lake through the entry point and count each table's rows."""
    lake = Lake.fresh(spark)

    def run_stream(entity: Entity) -> None:
        settings = Settings(
            lake, create_replay_log(spark, folder, entity), continuous=False
        )
        run_step(settings, *STREAM, entity.model, entity.name).awaitTermination()

    map_concurrently(spark, ENTITIES, run_stream)
    return count_table_rows(lake, [SILVER, GOLD])


def limited_backlog(
    spark: SparkSession, folder: str, max_batch_size: int | None = None
) -> DataFrame:
    """Return each telemetry message with its outcome and the micro-batch that processed it.

    Micro-batches are capped at ``max_batch_size`` messages (by default, one sixth of the log), so
    a large backlog produces more micro-batches rather than larger ones.
    """
    log = ParquetChangeLog(folder).read(spark, TELEMETRY)
    max_batch_size = max_batch_size or max(math.ceil(log.count() / 6), 1)
    rows_per_file = get_balanced_rows_per_file(
        max_batch_size, spark.sparkContext.defaultParallelism
    )
    backlog = write_log_files(log.orderBy("msg_offset"), TELEMETRY, rows_per_file)
    source = replace(backlog, batch_messages=max_batch_size)
    settings = Settings(Lake.fresh(spark), source, continuous=False, receipts=True)
    run_step(settings, *STREAM, TELEMETRY.model, TELEMETRY.name).awaitTermination()
    receipts = settings.current_tables(TELEMETRY).receipts
    batch_no = (col(receipts.column).cast("int") + 1).alias("batch_no")
    return receipts.read().select(*receipts.schema.names, batch_no)


def backfilled_daily_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily faults after backfilling history and streaming changes into the same tables.

    Use this to bootstrap when the log no longer retains the full history. Deletes are applied.
    """
    tables = FactTables(Lake.fresh(spark), EVENTS, SOURCE_ORDER, [gold.DAILY_FAULTS])
    tables.backfill(read_stored_table(spark, folder, EVENTS))
    _replay(folder, tables)
    return gold.DAILY_FAULTS.read(tables.lake)


def _replay(folder: str, tables: SilverTables) -> None:
    ingest_available(
        create_replay_log(tables.lake.spark, folder, tables.entity), tables
    )


def _run_fact_stream(
    spark: SparkSession, folder: str, entity: Entity, *aggregates: gold.Aggregate
) -> FactTables:
    tables = FactTables(Lake.fresh(spark), entity, ARRIVAL_ORDER, aggregates)
    _replay(folder, tables)
    return tables


def _build_streaming_aggregate(
    spark: SparkSession, folder: str, entity: Entity, aggregate: gold.Aggregate
) -> DataFrame:
    return aggregate.read(_run_fact_stream(spark, folder, entity, aggregate).lake)

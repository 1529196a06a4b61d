"""Batch loads of the stored change logs, returning each stage's output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plantroom.entities import ASSETS, DIMENSIONS, ENTITIES, EVENTS, TELEMETRY, Entity
from plantroom.lake.folders import BRONZE, GOLD, QUARANTINE, SILVER, Lake
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.operators.rows import union_dimensions, union_all
from plantroom.plans import gold
from plantroom.plans.batch import BatchLoad, parse_load_date
from plantroom.plans.current import FactTables, SilverTables
from plantroom.plans.entry import (
    BATCH_GOLD,
    BATCH_SILVER,
    BATCH_STAGES,
    Settings,
    run_step,
)
from plantroom.plans.incremental import IncrementalExtract
from plantroom.plans.inventory import count_table_rows
from plantroom.plans.serving import run_sql
from plantroom.runtime.concurrency import map_concurrently
from plantroom.runtime.scratch import materialize
from plantroom.sources.logs import ParquetChangeLog

RUN_DATE = "20240408"

_ENERGY_BY_ASSET = """
    SELECT asset_id, asset_name,
           double(energy) AS total_energy_consumption, coalesce(totals, 0) AS hourly_rows
    FROM dim_assets LEFT JOIN (
        SELECT asset_id, sum(total_power_consumption::decimal(28, 3)) AS energy, count(*) AS totals
        FROM fact_hourly_energy GROUP BY asset_id
    ) USING (asset_id)
"""


def bronze_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row image of every telemetry message, as written to bronze.

    Nothing is validated or dropped yet, so later stages can be rerun without the log.
    """
    return _load_to_bronze(Lake.fresh(spark), data_dir, TELEMETRY).table(BRONZE).read()


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row image of every event message in bronze, with free text preserved."""
    return _load_to_bronze(Lake.fresh(spark), data_dir, EVENTS).table(BRONZE).read()


def bronze_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row image of every message for the four dimensions, as written to bronze."""
    return _build_dimension_layer(spark, data_dir, BRONZE, _load_to_bronze)


def silver_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, complete readings that pass the quality checks.

    Values are still strings, and each version of a corrected reading is a separate row.
    """
    return _load_to_silver(Lake.fresh(spark), data_dir, TELEMETRY).read(SILVER)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, complete events that pass the quality checks."""
    return _load_to_silver(Lake.fresh(spark), data_dir, EVENTS).read(SILVER)


def quarantined_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct readings quarantined because of a null field.

    They are retained for repair. Deletes and unparseable messages collapse into one all-null row.
    """
    return (
        _load_to_silver(Lake.fresh(spark), data_dir, TELEMETRY)
        .read(QUARANTINE)
        .drop("bad_fields")
    )


def gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dimensions after running all three stages.

    Gold is a copy of silver: every complete version, as strings. Root assets have a null parent
    and are excluded; `upserts.current_dimensions` keeps them.
    """
    return _build_dimension_layer(spark, data_dir, GOLD, _load_to_gold)


def gold_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load telemetry through all three stages and return hourly energy per asset.

    Like the other batch aggregates, it includes every distinct, complete and well-formed version.
    """
    return _build_aggregate(spark, data_dir, TELEMETRY, gold.HOURLY_ENERGY)


def gold_hourly_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load telemetry through all three stages and return hourly environmental means per asset."""
    return _build_aggregate(spark, data_dir, TELEMETRY, gold.HOURLY_ENVIRONMENT)


def gold_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load telemetry through all three stages and return daily utilization per asset."""
    return _build_aggregate(spark, data_dir, TELEMETRY, gold.DAILY_UTILIZATION)


def gold_daily_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events through all three stages and return daily fault counts per asset."""
    return _build_aggregate(spark, data_dir, EVENTS, gold.DAILY_FAULTS)


def lake_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage for every entity via `run_step` and count each table's rows.

    The counts show how much of each log reached gold and how much was quarantined.
    """
    settings = Settings(Lake.fresh(spark), ParquetChangeLog(data_dir))

    def run_stages(entity: Entity) -> None:
        for stage in BATCH_STAGES:
            run_step(settings, *stage, entity.model, entity.name, RUN_DATE)

    map_concurrently(spark, ENTITIES, run_stages)
    return count_table_rows(settings.lake, [BRONZE, SILVER, QUARANTINE, GOLD])


def retried_load(
    spark: SparkSession, data_dir: str, retry_date: str = "20240404"
) -> DataFrame:
    """Load events on two dates, retry the earlier load from bronze, and return all daily faults.

    The retry does not read the log, pick up later messages or modify the later load.
    """
    lake = Lake.fresh(spark)
    log_df = ParquetChangeLog(data_dir).read(spark, EVENTS)
    logs_by_date = {
        retry_date: log_df.filter(col("msg_time") < lit(parse_load_date(retry_date))),
        RUN_DATE: log_df,
    }
    for load_date, messages_df in logs_by_date.items():
        BatchLoad(lake, EVENTS, load_date).run(messages_df)
    for stage in (BATCH_SILVER, BATCH_GOLD):
        run_step(
            Settings(lake), *stage, EVENTS.model, EVENTS.name, load_date=retry_date
        )
    faults_table = gold.DAILY_FAULTS.table(lake)
    return faults_table.read().select(faults_table.column, *faults_table.schema.names)


def incremental_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the output of four successive telemetry extracts; the first two run mid-week.

    Each resumes from the previous run's offsets, so the last finds no new messages.
    """
    extract = IncrementalExtract(
        Lake.fresh(spark), ParquetChangeLog(data_dir), TELEMETRY
    )
    for load_date in ("20240403", "20240406"):
        extract.run(load_date, until=parse_load_date(load_date))
    for load_date in (RUN_DATE, "20240409"):
        extract.run(load_date)
    return extract.landed()


def incremental_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's current name and total energy after each of three incremental loads.

    Readings that a later load redelivers, corrects or deletes are never double-counted.
    """
    lake = Lake.fresh(spark)
    settings = Settings(lake, ParquetChangeLog(data_dir), incremental=True)
    reports = []
    asset_tables = settings.current_tables(ASSETS)
    telemetry_tables = FactTables(lake, TELEMETRY, SOURCE_ORDER, [gold.HOURLY_ENERGY])

    def run_incremental_load(load_date: str, tables: SilverTables) -> None:
        extract = IncrementalExtract(lake, settings.source, tables.entity)
        extract.run(
            load_date,
            until=None if load_date == RUN_DATE else parse_load_date(load_date),
        )
        tables.apply(extract.screened(load_date), load_date)

    for load_date in ("20240403", "20240406", RUN_DATE):
        map_concurrently(
            spark,
            [asset_tables, telemetry_tables],
            partial(run_incremental_load, load_date),
        )
        report_df = run_sql(settings, _ENERGY_BY_ASSET, entities=[ASSETS, TELEMETRY])
        reports.append(
            materialize(report_df.select(lit(load_date).alias("load_date"), "*"))
        )
    return union_all(reports)


def _load_to_bronze(lake: Lake, data_dir: str, entity: Entity) -> BatchLoad:
    load = BatchLoad(lake, entity, RUN_DATE)
    load.to_bronze(ParquetChangeLog(data_dir).read(lake.spark, entity))
    return load


def _load_to_silver(lake: Lake, data_dir: str, entity: Entity) -> BatchLoad:
    load = _load_to_bronze(lake, data_dir, entity)
    load.to_silver()
    return load


def _load_to_gold(lake: Lake, data_dir: str, entity: Entity) -> BatchLoad:
    load = _load_to_silver(lake, data_dir, entity)
    load.to_gold()
    return load


def _build_aggregate(
    spark: SparkSession, data_dir: str, entity: Entity, aggregate: gold.Aggregate
) -> DataFrame:
    lake = Lake.fresh(spark)
    _load_to_silver(lake, data_dir, entity).to_gold([aggregate])
    return aggregate.read(lake)


def _build_dimension_layer(
    spark: SparkSession,
    data_dir: str,
    layer: str,
    load_fn: Callable[[Lake, str, Entity], BatchLoad],
) -> DataFrame:
    lake = Lake.fresh(spark)
    map_concurrently(spark, DIMENSIONS, lambda entity: load_fn(lake, data_dir, entity))
    return union_dimensions(
        lambda entity: BatchLoad(lake, entity, RUN_DATE).read(layer)
    )

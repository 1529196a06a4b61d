"""Data quality reports for the change logs and the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ENTITIES, FACTS, TELEMETRY, Entity
from plantroom.lake.folders import GOLD, QUARANTINE, Lake
from plantroom.operators import (
    consistency,
    monitoring,
    reconciliation,
    timeseries,
    validation,
)
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.operators.quality import get_rejected_rows
from plantroom.operators.rows import union_entities, move_columns_first
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.tables import read_stored_table


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages from all six logs with their rejection reason and raw payload.

    Together with the partition and offset, this is enough to repair and resend a message.
    """
    rejected_df = _union_log_reports(
        spark,
        folder,
        ENTITIES,
        lambda log_df, entity: get_rejected_rows(SOURCE_ORDER.screen(log_df, entity)),
    )
    return _quarantine(rejected_df, "rejected_messages")


def invalid_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine fact messages with a missing, malformed, reset or future device timestamp.

    These facts would be assigned the wrong date or no date, so their devices need attention.
    """
    invalid_df = _union_log_reports(spark, folder, FACTS, validation.invalid_timestamps)
    return _quarantine(invalid_df, "invalid_timestamps")


def field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, empty and malformed values for each field of each log.

    ``sole_null_count`` is the number of row images in which the field is the only null.
    """
    return _union_log_reports(spark, folder, ENTITIES, monitoring.field_quality)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown fields dropped during decoding and declared fields missing from messages.

    Either means that the source schema has changed and `plantroom.entities` needs updating.
    """
    return _union_log_reports(spark, folder, ENTITIES, monitoring.schema_drift)


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each log's hourly volumes, redeliveries and capture delay as a gold table.

    These metrics reveal a stalled or redelivering source before any report does.
    """
    metrics_df = _union_log_reports(spark, folder, ENTITIES, monitoring.ingest_metrics)
    return Lake.fresh(spark).publish(GOLD, "ingest_metrics", metrics_df)


def missing_log_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing offsets in each partition of each log."""
    return _union_log_reports(
        spark, folder, ENTITIES, lambda log_df, _: monitoring.missing_offsets(log_df)
    )


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile totals over all versions of each reading with totals over the latest version only.

    This explains why a batch load and a stream of the same log give different totals.
    """
    return reconciliation.reconcile_batch_and_stream(
        ParquetChangeLog(folder).read(spark, TELEMETRY)
    )


def unknown_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key violations in the stored tables.

    The affected rows are silently dropped from every report that joins a dimension.
    """
    tables = {entity: read_stored_table(spark, folder, entity) for entity in ENTITIES}
    return validation.find_foreign_key_violations(tables)


def location_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find buildings, assets and sensors whose parent site or asset conflicts with their readings."""
    dimensions = {
        entity: read_stored_table(spark, folder, entity)
        for entity in consistency.PARENT_KEYS
    }
    return consistency.find_location_conflicts(
        read_stored_table(spark, folder, TELEMETRY), dimensions
    )


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate readings by sensor and timestamp, with the overcounted power consumption."""
    return consistency.find_duplicate_readings(
        read_stored_table(spark, folder, TELEMETRY)
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find mode, event type and severity spellings that utilization and fault counts miss."""
    return union_entities(
        FACTS,
        lambda fact: consistency.find_spelling_variants(
            read_stored_table(spark, folder, fact), fact
        ),
    )


def outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find measurements more than three standard deviations from their asset's mean."""
    return validation.find_outlier_readings(read_stored_table(spark, folder, TELEMETRY))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings and events that arrived over an hour late, with their lag in calendar days.

    This shows how long daily aggregates keep changing.
    """
    return union_entities(
        FACTS,
        lambda fact: validation.find_late_arrivals(
            read_stored_table(spark, folder, fact)
        ),
    )


def asset_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than 24 hours between an asset's consecutive readings.

    The asset's energy and utilization for those days are incomplete rather than low.
    """
    return timeseries.find_reporting_gaps(read_stored_table(spark, folder, TELEMETRY))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of six or more readings in which a sensor reported the same temperature.

    A stuck value passes validation but skews the hourly averages.
    """
    return timeseries.find_stuck_runs(read_stored_table(spark, folder, TELEMETRY))


def _union_log_reports(
    spark: SparkSession,
    folder: str,
    entities: Sequence[Entity],
    build_report: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    return union_entities(
        entities,
        lambda entity: build_report(
            ParquetChangeLog(folder).read(spark, entity), entity
        ),
    )


def _quarantine(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a quarantine table partitioned by entity, and read them back."""
    lake = Lake.fresh(df.sparkSession)
    table = lake.table(QUARANTINE, name, df.drop("entity").schema, "entity")
    table.overwrite(df)
    return move_columns_first(table.read(), "entity")

"""Reconciliation checks between tables, and diffs between versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    struct,
    when,
)

from plantroom.entities import TELEMETRY
from plantroom.functions.clock import utc_day
from plantroom.functions.measures import weighted_count_if, energy_to_decimal, total
from plantroom.operators import decode
from plantroom.operators.metrics import LOCATION_KEYS
from plantroom.operators.quality import with_typed_fields
from plantroom.operators.rows import get_latest_per_key, move_columns_first
from plantroom.runtime.scratch import materialize


def reconcile_batch_and_stream(telemetry_log: DataFrame) -> DataFrame:
    """Compare batch and streaming reading counts and energy totals per site and day.

    A batch load counts every distinct version of a reading; a stream keeps the last to arrive.
    """
    distinct_images = (
        decode.images(telemetry_log, TELEMETRY, keep=["msg_offset", "msg_partition"])
        .dropna()
        .groupBy(*TELEMETRY.columns)
        .agg(F.max(struct("msg_offset", "msg_partition")).alias("arrival"))
    )
    versions = materialize(
        with_typed_fields(distinct_images, TELEMETRY)
        .filter(col("malformed").isNull())
        .select("typed.*", "arrival")
        .select("id", "site_id", "timestamp", "power_consumption", "arrival")
    )
    latest_versions = get_latest_per_key(versions, ["id"], ["arrival"])
    batch = _aggregate_daily_totals(versions, "site_id", "batch")
    stream = _aggregate_daily_totals(latest_versions, "site_id", "stream")
    joined = batch.join(stream, ["site_id", "day"], "left").fillna(0)
    reconciled = joined.withColumn(
        "agrees", col("batch_readings") == col("stream_readings")
    )
    return move_columns_first(
        reconciled, "site_id", "day", "batch_readings", "stream_readings"
    )


def reconcile_silver_and_gold(
    readings: DataFrame, hourly_energy: DataFrame
) -> DataFrame:
    """Compare energy in the silver readings and the gold hourly table per asset and day."""
    silver = _aggregate_daily_totals(readings, "asset_id", "silver")
    gold = hourly_energy.groupBy("asset_id", utc_day("hour").alias("day")).agg(
        count("*").alias("gold_rows"),
        total(energy_to_decimal("total_power_consumption")).alias("gold_energy"),
    )
    return silver.join(gold, ["asset_id", "day"], "full").fillna(0)


def _aggregate_daily_totals(readings: DataFrame, key: str, prefix: str) -> DataFrame:
    return readings.groupBy(key, utc_day("timestamp").alias("day")).agg(
        count("*").alias(f"{prefix}_readings"),
        total("power_consumption").alias(f"{prefix}_energy"),
    )


def diff_hourly_energy(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the hourly energy table."""
    before = col("old_total")
    after = col("new_total")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    old_totals = old.withColumnRenamed("total_power_consumption", "old_total")
    new_totals = new.withColumnRenamed("total_power_consumption", "new_total")
    return (
        old_totals.join(new_totals, [*LOCATION_KEYS, "hour"], "full")
        .filter(~before.eqNullSafe(after))
        .select(*LOCATION_KEYS, "hour", change_type.alias("change_type"), before, after)
    )


def with_upsert_outcome(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Label each row ``after`` an upsert as ``inserted``, ``updated`` or ``unchanged``."""
    row = struct(*after.columns)
    outcome = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before").eqNullSafe(row), "unchanged")
        .otherwise("updated")
    )
    return after.join(before.select(key, row.alias("_before")), key, "left").select(
        *after.columns, outcome.alias("outcome")
    )


def count_partition_movements(
    existing: DataFrame, incoming: DataFrame, key: str, partition_col: str
) -> DataFrame:
    """Count ``incoming`` rows inserted, updated in place, moved in and moved out per partition."""
    movements = (
        incoming.select(key, col(partition_col).alias("target"))
        .join(existing.select(key, col(partition_col).alias("origin")), key, "left")
        .groupBy("origin", "target")
        .count()
    )
    partition = col(partition_col)
    origin = col("origin")
    target = col("target")
    conditions = {
        "inserted": origin.isNull(),
        "updated": origin == target,
        "moved_in": origin != partition,
        "moved_out": target != partition,
    }
    affected_partitions = array_distinct(array_compact(array(origin, target)))
    return (
        movements.withColumn(partition_col, explode(affected_partitions))
        .groupBy(partition_col)
        .agg(
            *(
                weighted_count_if(condition, "count").alias(name)
                for name, condition in conditions.items()
            )
        )
    )

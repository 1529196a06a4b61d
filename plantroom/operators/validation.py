"""Checks beyond the quality gate: invalid timestamps, late arrivals, foreign keys and outliers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import TimestampType

from plantroom.entities import (
    ASSETS,
    BUILDINGS,
    DIMENSIONS,
    EVENTS,
    MEASURES,
    SENSORS,
    SITES,
    TELEMETRY,
    Entity,
)
from plantroom.functions.clock import (
    CLOCK_SKEW_TOLERANCE,
    MIN_VALID_TIMESTAMP,
    HOUR,
    seconds_between,
    add_duration,
    utc_day,
)
from plantroom.functions.measures import sample_stddev, mean
from plantroom.functions.wire import parse_wire_value
from plantroom.operators import decode
from plantroom.operators.rows import union_all
from plantroom.operators.skew import join_group_summary

# Each entity's foreign key columns, mapped to the dimension whose business key they reference.
FOREIGN_KEYS = {
    BUILDINGS: {"site_id": SITES},
    ASSETS: {"site_id": SITES, "parent_asset_id": ASSETS},
    SENSORS: {"asset_id": ASSETS},
    TELEMETRY: {
        "site_id": SITES,
        "building_id": BUILDINGS,
        "asset_id": ASSETS,
        "sensor_id": SENSORS,
    },
    EVENTS: {"asset_id": ASSETS},
}

BASELINE_COLUMNS = tuple(
    f"{measure}_{stat}" for stat in ("mean", "stddev") for measure in MEASURES
)


def invalid_timestamps(change_log: DataFrame, entity: Entity) -> DataFrame:
    """Find fact messages with a ``missing``, ``malformed``, ``too_old`` or ``future`` timestamp."""
    event_time = parse_wire_value("timestamp", TimestampType())
    failure_reason = (
        when(col("timestamp").isNull(), "missing")
        .when(event_time.isNull(), "malformed")
        .when(event_time < lit(MIN_VALID_TIMESTAMP), "too_old")
        .when(event_time > add_duration("msg_time", CLOCK_SKEW_TOLERANCE), "future")
    )
    return (
        decode.images(
            change_log, entity, keep=["msg_partition", "msg_offset", "msg_time"]
        )
        .filter(decode.has_image(entity))
        .select(
            "msg_partition",
            "msg_offset",
            "asset_id",
            col("timestamp").alias("raw_timestamp"),
            failure_reason.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def find_late_arrivals(facts: DataFrame, allowed_delay: timedelta = HOUR) -> DataFrame:
    """Find facts ingested over ``allowed_delay`` after their event time, excluding clock resets."""
    is_late = col("ingested_at") > add_duration("timestamp", allowed_delay)
    return facts.filter(
        is_late & (col("timestamp") >= lit(MIN_VALID_TIMESTAMP))
    ).select(
        "id",
        "asset_id",
        utc_day("timestamp").alias("event_date"),
        seconds_between("timestamp", "ingested_at").alias("delay_seconds"),
        datediff(utc_day("ingested_at"), utc_day("timestamp")).alias("days_back"),
    )


def find_foreign_key_violations(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find `FOREIGN_KEYS` values with no matching dimension row, given every entity's table.

    Each table is scanned once and reduced to its distinct values before a single anti-join.
    """
    foreign_keys_df = union_all(
        tables[entity]
        .unpivot("id", list(references), "column_name", "value")
        .withColumn("table_name", lit(entity.stored_name))
        for entity, references in FOREIGN_KEYS.items()
    )
    target_dimension = coalesce(
        *(
            when(col("column_name") == column, dimension.name)
            for references in FOREIGN_KEYS.values()
            for column, dimension in references.items()
        )
    )
    dimension_keys_df = union_all(
        tables[dimension].select(
            lit(dimension.name).alias("target"), col(dimension.key).alias("value")
        )
        for dimension in DIMENSIONS
    )
    return (
        foreign_keys_df.filter(col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
        .withColumn("target", target_dimension)
        .join(dimension_keys_df, ["target", "value"], "left_anti")
        .selectExpr(
            "table_name",
            "column_name",
            "value AS unknown_value",
            "row_count",
            "first_id",
        )
    )


def with_asset_baselines(readings: DataFrame) -> DataFrame:
    """Add `BASELINE_COLUMNS`: each measure's mean and standard deviation per asset."""
    baselines_df = readings.groupBy("asset_id").agg(
        count("*").alias("asset_readings"),
        *(mean(measure).alias(f"{measure}_mean") for measure in MEASURES),
        *(sample_stddev(measure).alias(f"{measure}_stddev") for measure in MEASURES),
    )
    return join_group_summary(readings, baselines_df, ["asset_id"], "asset_readings")


def find_outlier_readings(readings: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Find measurements more than ``z_threshold`` standard deviations from their asset's mean."""
    measurements = array(
        *(
            struct(
                lit(measure).alias("measure"),
                col(measure).cast("double").alias("measured_value"),
                col(f"{measure}_mean").alias("asset_mean"),
                col(f"{measure}_stddev").alias("asset_stddev"),
            )
            for measure in MEASURES
        )
    )
    z_score = try_divide(col("measured_value") - col("asset_mean"), "asset_stddev")
    stat_cols = [
        "measured_value",
        "asset_mean",
        "asset_stddev",
        z_score.alias("z_score"),
    ]
    return (
        with_asset_baselines(readings)
        .select("id", "asset_id", "timestamp", inline(measurements))
        .select("id", "measure", "asset_id", "timestamp", *stat_cols)
        .filter(F.abs("z_score") > z_threshold)
    )

"""Consistency checks for valid rows that distort aggregates or conflict with the master data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    regexp_replace,
    when,
)

from plantroom.entities import ASSETS, BUILDINGS, EVENTS, SENSORS, TELEMETRY, Entity
from plantroom.functions.measures import FAULT, RUNNING, SEVERITIES
from plantroom.operators.metrics import LOCATION_KEYS
from plantroom.operators.rows import union_all
from plantroom.runtime.scratch import materialize

# Categorical values that the aggregations match on, by fact entity and column.
EXPECTED_VALUES = {
    TELEMETRY: {"operating_mode": (RUNNING,)},
    EVENTS: {"event_type": (FAULT,), "severity": SEVERITIES},
}

# Foreign key from each dimension to its parent. Readings also contain all of these columns.
PARENT_KEYS = {BUILDINGS: "site_id", ASSETS: "site_id", SENSORS: "asset_id"}


def find_spelling_variants(facts: DataFrame, entity: Entity) -> DataFrame:
    """Find variants of `EXPECTED_VALUES` that aggregations miss due to case or outer whitespace."""
    expected_values = EXPECTED_VALUES[entity]
    normalized = lower(regexp_replace("spelling", r"\A\s+|\s+\z", ""))
    canonical_value = coalesce(
        *(
            when((col("column_name") == column) & (normalized == value.lower()), value)
            for column, values in expected_values.items()
            for value in values
        )
    )
    return (
        facts.unpivot(
            ["id", "asset_id"], list(expected_values), "column_name", "spelling"
        )
        .groupBy("column_name", "spelling", "asset_id")
        .agg(count("*").alias("rows"), F.min("id").alias("id"))
        .groupBy("column_name", "spelling", canonical_value.alias("meant"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("asset_count"),
            F.min("id").alias("first_id"),
        )
        .filter(col("spelling") != col("meant"))
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find duplicate readings by sensor and timestamp, which the energy tables double-count.

    ``surplus_power`` is their total power excluding the reading with the highest id, ``kept_id``.
    """
    power = coalesce("power_consumption", lit(0))
    return (
        readings.groupBy("sensor_id", "timestamp")
        .agg(
            count("*").alias("reading_count"),
            F.max("id").alias("kept_id"),
            (F.sum(power) - max_by(power, "id")).cast("double").alias("surplus_power"),
        )
        .filter(col("reading_count") > 1)
    )


def find_location_conflicts(
    readings: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Find buildings, assets and sensors whose `PARENT_KEYS` differ in readings and master data.

    Energy is attributed using a reading's own ids and faults using the master data, so conflicts
    make site metrics inconsistent. Readings are scanned once; only distinct locations are joined.
    """
    sensor_locations = materialize(
        readings.groupBy(*LOCATION_KEYS, "sensor_id").agg(
            count("*").alias("readings"), F.max("timestamp").alias("last_seen")
        )
    )

    def find_dimension_conflicts(dimension: Entity, parent_key: str) -> DataFrame:
        business_key = col(dimension.key).alias("business_key")
        expected = dimensions[dimension].select(
            business_key, col(parent_key).alias("listed_under")
        )
        reported = sensor_locations.groupBy(
            business_key, col(parent_key).alias("reported_under")
        ).agg(
            F.sum("readings").alias("reading_count"),
            F.max("last_seen").alias("last_seen"),
        )
        conflicts = expected.join(reported, "business_key").filter(
            "listed_under != reported_under"
        )
        return conflicts.select(lit(dimension.name).alias("entity"), "*")

    return union_all(find_dimension_conflicts(*pair) for pair in PARENT_KEYS.items())

"""The six source entities: their fields, types, keys and table names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    """A source table column. ``required`` means it is never null in the source."""

    name: str
    type: DataType = StringType()
    required: bool = False


@dataclass(frozen=True)
class Entity:
    """A source table with its own change data capture (CDC) log.

    ``key`` is the primary key in the lake: the business key of a dimension, or ``id`` for a fact.
    ``stored_name`` and ``log_name`` name the Parquet exports of its typed rows and raw messages.
    """

    name: str
    model: Literal["dim", "fact"]
    key: str
    stored_name: str
    log_name: str
    fields: tuple[Field, ...]

    @property
    def is_fact(self) -> bool:
        return self.model == "fact"

    @property
    def table(self) -> str:
        """The entity's table name, used as its folder name in every lake layer."""
        return f"{self.model}_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        """The columns that are never null in the source."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def schema_of(self, columns: Iterable[str]) -> StructType:
        return StructType([self.schema[name] for name in columns])

    @property
    def text_schema(self) -> StructType:
        """The all-string schema of the message payload, before type casting."""
        return StructType([StructField(name, StringType()) for name in self.columns])


UUID = Field("uuid")
ID = Field("id", LongType(), required=True)
CREATED_AT = Field("created_at", TimestampType(), required=True)
TIMESTAMP = Field("timestamp", TimestampType(), required=True)
INGESTED_AT = Field("ingested_at", TimestampType(), required=True)

SITES = Entity(
    name="sites",
    model="dim",
    key="site_id",
    stored_name="sites",
    log_name="sites_cdc",
    fields=(
        UUID,
        ID,
        Field("site_id", required=True),
        Field("site_name", required=True),
        Field("address"),
        Field("city"),
        Field("country"),
        Field("timezone"),
        CREATED_AT,
    ),
)

BUILDINGS = Entity(
    name="buildings",
    model="dim",
    key="building_id",
    stored_name="buildings",
    log_name="buildings_cdc",
    fields=(
        UUID,
        ID,
        Field("building_id", required=True),
        Field("building_name", required=True),
        Field("site_id", required=True),
        Field("floor_count", IntegerType()),
        Field("building_type"),
        CREATED_AT,
    ),
)

ASSETS = Entity(
    name="assets",
    model="dim",
    key="asset_id",
    stored_name="assets",
    log_name="assets_cdc",
    fields=(
        UUID,
        ID,
        Field("asset_id", required=True),
        Field("asset_name", required=True),
        Field("asset_type", required=True),
        Field("manufacturer"),
        Field("installation_date", DateType()),
        Field("site_id", required=True),
        Field("parent_asset_id"),
        CREATED_AT,
    ),
)

SENSORS = Entity(
    name="sensors",
    model="dim",
    key="sensor_id",
    stored_name="sensors",
    log_name="sensors_cdc",
    fields=(
        UUID,
        ID,
        Field("sensor_id", required=True),
        Field("asset_id", required=True),
        Field("sensor_type"),
        Field("unit"),
        Field("installation_date", DateType()),
        CREATED_AT,
    ),
)

TELEMETRY = Entity(
    name="iot_telemetry",
    model="fact",
    key="id",
    stored_name="iot_telemetry",
    log_name="telemetry_cdc",
    fields=(
        UUID,
        ID,
        TIMESTAMP,
        Field("site_id", required=True),
        Field("building_id", required=True),
        Field("asset_id", required=True),
        Field("sensor_id", required=True),
        Field("temperature", DecimalType(6, 2)),
        Field("humidity", DecimalType(6, 2)),
        Field("pressure", DecimalType(8, 2)),
        Field("vibration", DecimalType(6, 3)),
        Field("power_consumption", DecimalType(10, 3)),
        Field("operating_mode"),
        INGESTED_AT,
    ),
)

EVENTS = Entity(
    name="events",
    model="fact",
    key="id",
    stored_name="asset_events",
    log_name="events_cdc",
    fields=(
        UUID,
        ID,
        Field("event_id", required=True),
        TIMESTAMP,
        Field("asset_id", required=True),
        Field("event_type", required=True),
        Field("severity", required=True),
        Field("message"),
        INGESTED_AT,
    ),
)

DIMENSIONS = (SITES, BUILDINGS, ASSETS, SENSORS)
FACTS = (TELEMETRY, EVENTS)
ENTITIES = DIMENSIONS + FACTS

ENVIRONMENT_MEASURES = ("temperature", "humidity", "pressure", "vibration")
MEASURES = (*ENVIRONMENT_MEASURES, "power_consumption")


def find_entity(model: str, name: str) -> Entity:
    """Look up an entity by the model and name used on the command line."""
    for entity in ENTITIES:
        if (entity.model, entity.name) == (model, name):
            return entity
    choices = ", ".join(f"{entity.model} {entity.name}" for entity in ENTITIES)
    raise ValueError(f"there is no entity '{model} {name}'; choose one of: {choices}")

"""Builders for small test tables and change logs. All names and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from plantroom.entities import Entity
from plantroom.sources.logs import LOG_SCHEMA

Row = dict[str, Any]

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(timestamp: str | datetime) -> datetime:
    """Parse a string as a UTC timestamp. The date defaults to 2024-01-01 if omitted."""
    if isinstance(timestamp, datetime):
        return timestamp
    text = timestamp if "-" in timestamp else f"2024-01-01 {timestamp}"
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def reading(
    number: int, event_time: str | datetime = "10:00", asset: str = "A1", **fields: Any
) -> Row:
    return {
        "uuid": f"u{number}",
        "id": number,
        "timestamp": at(event_time),
        "site_id": "S1",
        "building_id": "B1",
        "asset_id": asset,
        "sensor_id": f"{asset}-N",
        "temperature": 20,
        "humidity": 50,
        "pressure": 1000,
        "vibration": 1,
        "power_consumption": 10,
        "operating_mode": "running",
        "ingested_at": at(event_time),
        **fields,
    }


def event(
    number: int, event_time: str | datetime = "10:00", asset: str = "A1", **fields: Any
) -> Row:
    return {
        "uuid": f"u{number}",
        "id": number,
        "event_id": f"E{number}",
        "timestamp": at(event_time),
        "asset_id": asset,
        "event_type": "Fault",
        "severity": "High",
        "message": "runs hot",
        "ingested_at": at(event_time),
        **fields,
    }


def asset(number: int, key: str, parent: str | None = None, **fields: Any) -> Row:
    return {
        "uuid": f"u{number}",
        "id": number,
        "asset_id": key,
        "asset_name": f"name of {key}",
        "asset_type": "Pump",
        "manufacturer": "maker",
        "installation_date": date(2020, 1, 1),
        "site_id": "S1",
        "parent_asset_id": parent,
        "created_at": at("00:00"),
        **fields,
    }


def site(number: int, key: str, **fields: Any) -> Row:
    return {
        "uuid": f"u{number}",
        "id": number,
        "site_id": key,
        "site_name": f"name of {key}",
        "address": "1 Test Way",
        "city": "Testville",
        "country": "DE",
        "timezone": "Europe/Berlin",
        "created_at": at("00:00"),
        **fields,
    }


def make_arrow_table(schema: StructType, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with a Spark schema, casting decimal fields. Missing fields are null."""
    decimal_columns = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    typed_rows = [
        {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: Entity | StructType | str, rows: Iterable[Row]
) -> DataFrame:
    if isinstance(schema, Entity):
        schema = schema.schema
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


class RawJson(str):
    """Text that is inserted into a JSON message verbatim, without quoting."""


def to_json(value: Any) -> str:
    """Serialize a value in the source system's JSON format."""
    match value:
        case RawJson() | Decimal():
            return str(value)
        case datetime():
            return f'"{value:%Y-%m-%dT%H:%M:%S.%f}Z"'
        case date():
            return str((value - EPOCH.date()).days)
        case Mapping():
            return (
                "{"
                + ",".join(f'"{name}":{to_json(item)}' for name, item in value.items())
                + "}"
            )
    return json.dumps(value, ensure_ascii=False)


def make_change_message(
    lsn: int, row: Row, op: str = "u", change_time: str | datetime = "00:00"
) -> str:
    """Build a CDC message for ``row``. For a delete, the before image contains only the id."""
    before, after = ({"id": row["id"]}, None) if op == "d" else (None, row)
    ts_ms = (at(change_time) - EPOCH) // timedelta(milliseconds=1)
    return to_json(
        {
            "before": before,
            "after": after,
            "source": {"lsn": lsn},
            "op": op,
            "ts_ms": ts_ms,
        }
    )


def message(offset: int, value: str | bytes | None, **fields: Any) -> Row:
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_time": at("2024-01-03 00:00") + timedelta(seconds=offset),
        "msg_value": value.encode() if isinstance(value, str) else value,
        **fields,
    }


def make_log_df(
    spark: SparkSession, values: Iterable[str | bytes | None], first: int = 0
) -> DataFrame:
    """Build a single-partition change log with consecutive offsets starting at ``first``."""
    return frame(
        spark, LOG_SCHEMA, [message(*pair) for pair in enumerate(values, first)]
    )


def collect_dicts(df: DataFrame) -> list[Row]:
    """Collect rows as dicts, preserving their order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    return sort_nulls_first(rows)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(folder: str) -> set[str]:
    """List the Parquet files under a folder. Every write generates new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}

"""Change data capture (CDC) sources: Kafka topics and logs stored as Parquet.

Every source returns the `LOG_SCHEMA` columns, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantroom.entities import Entity
from plantroom.runtime import files
from plantroom.sources import offsets
from plantroom.sources.offsets import Offsets
from plantroom.sources.tables import (
    BATCH_ROWS,
    FILE_ROWS,
    get_export_path,
    stream_files,
)

LOG_SCHEMA = (
    StructType()
    .add("msg_offset", "long")
    .add("msg_partition", "integer")
    .add("msg_time", "timestamp")
    .add("msg_key", "binary")
    .add("msg_value", "binary")
)

StartingPosition = Literal["earliest", "latest"]

# Kafka's sentinel value for the earliest available offset in a partition.
_EARLIEST_OFFSET = -2


class ChangeLog(Protocol):
    """A source of change messages for all entities."""

    def read(
        self, spark: SparkSession, entity: Entity, after: Offsets | None = None
    ) -> DataFrame:
        """Batch-read the available messages, optionally only those ``after`` the given offsets."""

    def stream(self, spark: SparkSession, entity: Entity, checkpoint: str) -> DataFrame:
        """Return a streaming DataFrame of messages for the query that will own ``checkpoint``."""


@dataclass(frozen=True)
class ParquetChangeLog:
    """Change logs stored as Parquet under ``folder``, to which an archiver may keep adding files.

    A stream that starts from ``latest`` skips the messages present at its first start.
    ``batch_messages`` caps the micro-batch size; excess messages are deferred, never dropped.
    Streams read whole files, so ``file_messages`` must be the archiver's message limit per file.
    """

    folder: str
    starting: StartingPosition = "earliest"
    batch_messages: int = BATCH_ROWS
    file_messages: int = FILE_ROWS

    def __post_init__(self) -> None:
        if not 0 < self.file_messages <= self.batch_messages:
            raise ValueError(
                "a micro-batch must have room for the messages of at least one file"
            )

    def path(self, entity: Entity) -> str:
        return get_export_path(self.folder, entity.log_name)

    def read(
        self, spark: SparkSession, entity: Entity, after: Offsets | None = None
    ) -> DataFrame:
        log_df = spark.read.schema(LOG_SCHEMA).parquet(self.path(entity))
        return log_df.filter(offsets.is_after(after or {}))

    def stream(self, spark: SparkSession, entity: Entity, checkpoint: str) -> DataFrame:
        def get_start_offsets() -> Offsets:
            skip_history = self.starting == "latest"
            return (
                offsets.get_max_offsets(self.read(spark, entity))
                if skip_history
                else {}
            )

        start_offsets = files.read_or_create_json(
            spark, f"{checkpoint}/start.json", get_start_offsets
        )
        files_per_batch = self.batch_messages // self.file_messages
        log_df = stream_files(spark, self.path(entity), LOG_SCHEMA, files_per_batch)
        return log_df.filter(offsets.is_after(offsets.parse_offsets(start_offsets)))

    def append(self, entity: Entity, messages_df: DataFrame) -> None:
        """Append messages to an entity's log, as an archiver would."""
        messages_df.select(*LOG_SCHEMA.names).write.mode("append").parquet(
            self.path(entity)
        )


@dataclass(frozen=True)
class KafkaChangeLog:
    """Change logs in topics named ``<topic_prefix>.<entity>``. Requires Spark's Kafka connector.

    Offsets removed by retention do not fail a job. The connector can seek only when given an
    offset for every partition, so set the number of ``partitions`` for incremental extracts;
    otherwise they scan the whole topic. ``batch_messages`` caps the micro-batch size.
    ``options``, such as credentials, are passed through to the connector and take precedence.
    """

    servers: str
    topic_prefix: str
    starting: StartingPosition = "earliest"
    partitions: int | None = None
    batch_messages: int = BATCH_ROWS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def topic(self, entity: Entity) -> str:
        return f"{self.topic_prefix}.{entity.name}"

    def read(
        self, spark: SparkSession, entity: Entity, after: Offsets | None = None
    ) -> DataFrame:
        start_offsets = "earliest"
        if after and self.partitions:
            partition_offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET)
            partition_offsets |= {
                partition: offset + 1 for partition, offset in after.items()
            }
            start_offsets = json.dumps({self.topic(entity): partition_offsets})
        reader = spark.read.format("kafka").options(
            **self._options(entity, start_offsets)
        )
        return _to_log_schema(reader.load()).filter(offsets.is_after(after or {}))

    def stream(self, spark: SparkSession, entity: Entity, checkpoint: str) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": str(self.batch_messages)}
        options = rate_limit | self._options(entity, self.starting)
        return _to_log_schema(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, entity: Entity, start_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic(entity),
            "startingOffsets": start_offsets,
            "failOnDataLoss": "false",
            **self.options,
        }


def _to_log_schema(kafka_df: DataFrame) -> DataFrame:
    selected_df = kafka_df.select("offset", "partition", "timestamp", "key", "value")
    return selected_df.toDF(*LOG_SCHEMA.names)

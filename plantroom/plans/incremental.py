"""Incremental batch extraction of messages not consumed by earlier runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from plantroom.entities import Entity
from plantroom.lake.folders import BRONZE, Lake
from plantroom.lake.layouts import LOAD_DATE
from plantroom.lake.partitioned import PartitionedTable
from plantroom.operators import decode
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.operators.rows import create_empty_df
from plantroom.plans.batch import parse_load_date
from plantroom.runtime import files
from plantroom.sources import offsets
from plantroom.sources.logs import LOG_SCHEMA, ChangeLog
from plantroom.sources.offsets import Offsets


@dataclass(frozen=True)
class IncrementalExtract:
    """Writes each message of an entity's log to bronze under exactly one load date.

    Each run checkpoints its offset range before writing any data. The next load date resumes
    after that range, and a retry always reprocesses the same range.
    """

    lake: Lake
    source: ChangeLog | None
    entity: Entity

    @property
    def bronze(self) -> PartitionedTable:
        schema = SOURCE_ORDER.decoded(
            create_empty_df(self.lake.spark, LOG_SCHEMA), self.entity
        ).schema
        return self.lake.table(BRONZE, self.entity.table, schema)

    def run(self, load_date: str, until: datetime | None = None) -> None:
        """Ingest new messages, up to each partition's last message before ``until`` if given."""
        parse_load_date(load_date)
        spark = self.lake.spark
        offset_range = files.read_or_create_json(
            spark,
            f"{self._claims}/{load_date}.json",
            lambda: self._next_range(load_date, until),
        )
        unread_df = self.source.read(
            spark, self.entity, offsets.parse_offsets(offset_range["after"])
        )
        batch_df = unread_df.filter(
            ~offsets.is_after(offsets.parse_offsets(offset_range["through"]))
        )
        self.bronze.write_partition(
            SOURCE_ORDER.decoded(batch_df, self.entity), load_date
        )

    def screened(self, load_date: str) -> DataFrame:
        """Validate a load date's bronze messages with `SOURCE_ORDER`. No source is required."""
        return SOURCE_ORDER.judge(self.bronze.read_partition(load_date), self.entity)

    def landed(self) -> DataFrame:
        """Summarize bronze offset ranges and counts per load date and log partition."""
        return (
            self.bronze.read()
            .groupBy(LOAD_DATE, "msg_partition")
            .agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count("*").alias("message_count"),
                count_if(decode.has_image(self.entity)).alias("image_count"),
            )
        )

    @property
    def _claims(self) -> str:
        return self.lake.checkpoint(f"{self.entity.table}_extracts")

    def _next_range(self, load_date: str, until: datetime | None) -> dict[str, Offsets]:
        consumed_offsets = self._consumed_before(load_date)
        unread_df = self.source.read(self.lake.spark, self.entity, consumed_offsets)
        if until is not None:
            unread_df = unread_df.filter(col("msg_time") < lit(until))
        return {
            "after": consumed_offsets,
            "through": {**consumed_offsets, **offsets.get_max_offsets(unread_df)},
        }

    def _consumed_before(self, load_date: str) -> Offsets:
        spark = self.lake.spark
        checkpoint_files = files.glob_paths(spark, self._claims, "*.json")
        if not checkpoint_files:
            return {}
        last_date = checkpoint_files[-1].removesuffix(".json")
        if last_date > load_date:
            raise ValueError(
                f"cannot start load date {load_date} after {last_date} was extracted"
            )
        last_range = files.read_json(spark, f"{self._claims}/{checkpoint_files[-1]}")
        return offsets.parse_offsets(last_range["through"])

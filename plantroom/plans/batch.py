"""Batch job that loads a dated snapshot of a full change log through bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plantroom.entities import Entity
from plantroom.lake.folders import BRONZE, GOLD, QUARANTINE, SILVER, Lake
from plantroom.lake.partitioned import PartitionedTable
from plantroom.operators import decode, quality
from plantroom.operators.changes import VERSION, VERSION_TYPE, versioned_images
from plantroom.plans.gold import Aggregate, get_standard_aggregates
from plantroom.runtime.concurrency import run_concurrently
from plantroom.runtime.scratch import cached

LOAD_DATE_FORMAT = "%Y%m%d"


def parse_load_date(load_date: str) -> datetime:
    """Parse a ``yyyyMMdd`` load date as midnight UTC, raising ``ValueError`` if it is invalid."""
    if not (len(load_date) == 8 and load_date.isascii() and load_date.isdigit()):
        raise ValueError(f"a load date is written as yyyyMMdd, not as {load_date!r}")
    return datetime.strptime(load_date, LOAD_DATE_FORMAT).replace(tzinfo=timezone.utc)


def get_batch_table(lake: Lake, layer: str, entity: Entity) -> PartitionedTable:
    """Return an entity's bronze, silver or gold table, covering all load dates."""
    version_fields = (
        [] if entity.is_fact else StructType.fromDDL(f"{VERSION} {VERSION_TYPE}")
    )
    return lake.table(
        layer, entity.table, StructType([*entity.text_schema, *version_fields])
    )


@dataclass(frozen=True)
class BatchLoad:
    """A batch load of one entity for one load date.

    Each stage reads the previous stage's output and overwrites only its own load date partition,
    so any stage can be run alone or retried later. A load keeps every distinct version of a row
    and does not apply deletes; for one current row per key, see `plantroom.plans.current`.
    Dimension rows also keep their change log position so readers can identify the latest version.
    """

    lake: Lake
    entity: Entity
    load_date: str

    def __post_init__(self) -> None:
        parse_load_date(self.load_date)

    def table(self, layer: str) -> PartitionedTable:
        """Return the entity's table in a layer, covering all load dates."""
        if layer == QUARANTINE:
            return self._quarantine(self.entity.table)
        return get_batch_table(self.lake, layer, self.entity)

    def read(self, layer: str) -> DataFrame:
        """Read this load's partition from a layer."""
        return self.table(layer).read_partition(self.load_date).drop(VERSION)

    @property
    def malformed(self) -> PartitionedTable:
        """The quarantine table for complete facts that failed type validation in the gold stage."""
        return self._quarantine(f"{self.entity.table}_malformed")

    def run(
        self, change_log: DataFrame, aggregates: Sequence[Aggregate] | None = None
    ) -> None:
        """Run the bronze, silver and gold stages."""
        self.to_bronze(change_log)
        self.to_silver()
        self.to_gold(aggregates)

    def to_bronze(self, change_log: DataFrame) -> None:
        """Write each message's row image to bronze as unvalidated strings."""
        extract_images = decode.images if self.entity.is_fact else versioned_images
        self._write((self.table(BRONZE), extract_images(change_log, self.entity)))

    def to_silver(self, required: Sequence[str] | None = None) -> None:
        """Drop exact duplicates and quarantine rows missing any required field (default: all)."""
        bronze_df = self.table(BRONZE).read_partition(self.load_date)
        version_cols = [] if self.entity.is_fact else [VERSION]
        complete_df, incomplete_df = quality.split_by_completeness(
            bronze_df, required, version_cols
        )
        self._write(
            (self.table(SILVER), complete_df), (self.table(QUARANTINE), incomplete_df)
        )

    def to_gold(self, aggregates: Sequence[Aggregate] | None = None) -> None:
        """Copy a dimension to gold, or cast facts and write their aggregates (default: all)."""
        if not self.entity.is_fact:
            self._write(
                (self.table(GOLD), self.table(SILVER).read_partition(self.load_date))
            )
            return
        selected_aggregates = (
            get_standard_aggregates(self.entity) if aggregates is None else aggregates
        )
        input_cols = sorted(
            {name for aggregate in selected_aggregates for name in aggregate.inputs}
        )
        # Type casting costs far more than caching the few columns that the aggregates read.
        with cached(
            quality.validate_types(self.read(SILVER), self.entity, input_cols)
        ) as validated_df:
            facts_df = quality.get_valid_rows(validated_df)
            outputs = [
                (
                    aggregate.table(self.lake),
                    aggregate.compute(facts_df).sortWithinPartitions(*aggregate.order),
                )
                for aggregate in selected_aggregates
            ]
            outputs.append((self.malformed, quality.get_rejected_rows(validated_df)))
            self._write(*outputs)

    def _write(self, *outputs: tuple[PartitionedTable, DataFrame]) -> None:
        """Overwrite this load's partition in each output table, running the writes concurrently."""
        writes = [
            partial(table.write_partition, df, self.load_date) for table, df in outputs
        ]
        run_concurrently(self.lake.spark, *writes)

    def _quarantine(self, name: str) -> PartitionedTable:
        schema = self.entity.text_schema.add("bad_fields", "string")
        return self.lake.table(QUARANTINE, name, schema)

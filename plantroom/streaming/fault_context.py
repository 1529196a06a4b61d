"""Compute the conditions before each fault from the event and telemetry streams."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from plantroom.entities import TELEMETRY
from plantroom.functions.clock import HOUR, has_plausible_timestamp, time_bucket
from plantroom.functions.measures import is_fault
from plantroom.functions.ranges import in_hours
from plantroom.lake.folders import GOLD, SILVER, Lake
from plantroom.lake.keyed import DatePartitionedTable
from plantroom.lake.layouts import TimestampPartitionScheme
from plantroom.lake.segmented import SegmentedTable
from plantroom.operators.changes import as_inserts
from plantroom.operators.faults import with_pre_fault_conditions
from plantroom.operators.rows import union_all
from plantroom.runtime.concurrency import run_concurrently
from plantroom.runtime.scratch import cached
from plantroom.streaming.ingest import start_stream

TABLE = "fact_fault_context"
_LAYOUT = TimestampPartitionScheme("timestamp")
_FAULT_COLUMNS = ("id", "event_id", "asset_id", "timestamp")
_READING_COLUMNS = (
    "id",
    "asset_id",
    "timestamp",
    "temperature",
    "vibration",
    "power_consumption",
)
_SCHEMA = (
    "id bigint, event_id string, asset_id string, timestamp timestamp, reading_count bigint,"
    " avg_temperature double, max_vibration double, avg_power_consumption double"
)


class FaultContext:
    """Enrich each fault with aggregates of its asset's readings over the ``lookback`` window.

    A stream-stream join would need watermarks, which drop late rows, and would pair every fault
    with every reading. Instead, both sides are stored in date-partitioned tables, and each
    micro-batch recomputes its own faults and the stored faults affected by its readings. Results
    are independent of arrival order, and replays are idempotent. Only the hours relevant to a
    micro-batch are read, and both tables compact their small files incrementally.
    """

    def __init__(self, lake: Lake, lookback: timedelta = HOUR) -> None:
        self.lake = lake
        self.lookback = lookback
        self.table = lake.segmented(GOLD, TABLE, _SCHEMA, ["timestamp"])
        path = lake.path(SILVER, f"{TABLE}_readings")
        self.readings = DatePartitionedTable(
            lake.spark, path, TELEMETRY.schema_of(_READING_COLUMNS), "id"
        )

    def start(
        self, events_df: DataFrame, readings_df: DataFrame, continuous: bool = False
    ) -> StreamingQuery:
        """Process both streams in one query, so that the tables have a single writer."""
        input_df = self.arrivals(events_df, readings_df)
        return start_stream(
            input_df, self.apply, self.lake.checkpoint(TABLE), continuous
        )

    def read(self) -> DataFrame:
        df = self.table.read().select(*self.table.schema.names)
        return df.drop("id").withColumnRenamed("timestamp", "fault_time")

    @staticmethod
    def arrivals(events_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        """Union the faults and readings with plausible timestamps into one input for `apply`."""
        faults_df = events_df.filter(is_fault() & has_plausible_timestamp()).select(
            *_FAULT_COLUMNS
        )
        valid_readings_df = readings_df.filter(has_plausible_timestamp()).select(
            *_READING_COLUMNS
        )
        return union_all([faults_df, valid_readings_df]).withColumn(
            "is_fault", col("event_id").isNotNull()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the `arrivals` stream."""
        self.table.recover()
        with cached(batch_df):
            readings_df = batch_df.filter(~col("is_fault"))
            batch_hours, _ = run_concurrently(
                self.lake.spark,
                batch_df.select(time_bucket("timestamp", HOUR)).distinct().collect,
                lambda: self.readings.upsert(as_inserts(readings_df)),
            )
            hour_offsets = range(math.ceil(self.lookback / HOUR) + 1)
            fault_hours = {
                hour + offset for (hour,) in batch_hours for offset in hour_offsets
            }
            reading_hours = {
                hour - offset for hour in fault_hours for offset in hour_offsets
            }
            stored_faults_df = self._reached_by(
                readings_df, _read_hours(self.table, fault_hours)
            )
            new_faults_df = batch_df.filter("is_fault").select(*_FAULT_COLUMNS)
            with cached(
                stored_faults_df.select(*_FAULT_COLUMNS).union(new_faults_df).distinct()
            ) as affected_df:
                lookback_df = _read_hours(self.readings, reading_hours)
                context_df = _LAYOUT.assign(
                    with_pre_fault_conditions(affected_df, lookback_df, self.lookback)
                )
                keys_df = _LAYOUT.assign(affected_df.select("id", "timestamp"))
                self.table.replace_groups(
                    keys_df, context_df, _get_partition_dates(fault_hours)
                )

    def _reached_by(self, readings_df: DataFrame, faults_df: DataFrame) -> DataFrame:
        """Return the faults whose asset has a reading in the same or the previous time bucket."""
        period = time_bucket("timestamp", self.lookback)
        periods_df = readings_df.select(
            "asset_id", explode(array(period, period + 1)).alias("period")
        )
        return faults_df.withColumn("period", period).join(
            periods_df.distinct(), ["asset_id", "period"], "left_semi"
        )


def _get_partition_dates(hours: Iterable[int]) -> set[str]:
    return {f"{date(1970, 1, 1) + timedelta(days=hour // 24):%Y%m%d}" for hour in hours}


def _read_hours(
    table: SegmentedTable | DatePartitionedTable, hours: set[int]
) -> DataFrame:
    return table.read(_get_partition_dates(hours)).filter(in_hours("timestamp", hours))

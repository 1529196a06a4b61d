"""Sessionize an event stream into an incidents table, including arbitrarily late events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from plantroom.functions.clock import date_partition_value, add_duration, utc_day
from plantroom.lake.folders import GOLD, SILVER, Lake
from plantroom.lake.layouts import BATCH_ID, TimestampPartitionScheme
from plantroom.operators.incidents import (
    SESSION_GAP,
    aggregate_event_buckets,
    merge_incidents,
)
from plantroom.runtime.scratch import cached
from plantroom.streaming.ingest import start_stream

TABLE = "fact_incidents"
_LAYOUT = TimestampPartitionScheme("ended_at")
_SCHEMA = (
    "asset_id string, started_at timestamp, ended_at timestamp, event_count bigint,"
    " fault_count bigint, high_severity_count bigint"
)


class Incidents:
    """An incidents table partitioned by end date, and its change feed, `revisions`.

    Spark's session windows would need a watermark, which drops late events. Instead, the table
    holds the state, and a micro-batch reads only the date partitions that its events can affect.
    Revisions are persisted before they are applied, so a replay reapplies the same revisions
    rather than double-counting events.
    """

    def __init__(self, lake: Lake, gap: timedelta = SESSION_GAP) -> None:
        self.lake = lake
        self.gap = gap
        self.table = lake.segmented(GOLD, TABLE, _SCHEMA, ["asset_id", "ended_at"])
        self.revisions = lake.table(
            SILVER,
            f"{TABLE}_revisions",
            f"{_SCHEMA}, replaces array<timestamp>",
            BATCH_ID,
        )

    def start(self, events_df: DataFrame, continuous: bool = False) -> StreamingQuery:
        input_df = events_df.select(
            "asset_id", "timestamp", "event_type", "severity", "ingested_at"
        )
        return start_stream(
            input_df, self.apply, self.lake.checkpoint(TABLE), continuous
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.table.schema.names)

    def apply(self, events_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of events into the incidents table."""
        batch_partition = str(batch_id)
        if not self.revisions.partitions(among=[batch_partition]):
            self._store_revisions(events_df, batch_partition)
        revisions_df = self.revisions.read([batch_partition]).drop(BATCH_ID)
        end_times = explode(array_append("replaces", col("ended_at"))).alias("ended_at")
        keys_df = _LAYOUT.assign(revisions_df.select("asset_id", end_times))
        if dates := self.table.partitions_of(keys_df):
            self.table.replace_groups(
                keys_df, _LAYOUT.assign(revisions_df.drop("replaces")), dates
            )

    def _store_revisions(self, events_df: DataFrame, batch_partition: str) -> None:
        with cached(aggregate_event_buckets(events_df, self.gap)) as new_df:
            lower_bound = add_duration(F.min("started_at"), -self.gap)
            min_date = new_df.agg(date_partition_value(utc_day(lower_bound))).first()[0]
            if min_date is None:
                return
            stored_df = self.table.read(
                date for date in self.table.partitions() if date >= min_date
            )
            revisions_df = merge_incidents(
                stored_df.select(*self.table.schema.names), new_df, self.gap
            )
            self.revisions.overwrite(
                revisions_df.withColumn(BATCH_ID, lit(batch_partition))
            )

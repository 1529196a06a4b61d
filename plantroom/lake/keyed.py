"""Keyed upserts on plain Parquet, whose cost scales with change volume rather than table size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, log1p
from pyspark.sql.types import StructType

from plantroom.functions.clock import HOUR, time_bucket
from plantroom.functions.ranges import Range, in_hours, in_ranges
from plantroom.lake.layouts import (
    LOAD_DATE,
    TimestampPartitionScheme,
    PartitionScheme,
    SinglePartitionScheme,
)
from plantroom.lake.segmented import SEGMENT, SegmentedTable
from plantroom.operators.changes import DELETED, VERSION, VERSION_TYPE, merge_changes
from plantroom.operators.rows import union_all
from plantroom.runtime import files
from plantroom.runtime.scratch import cached

UNDATED = "undated"
# Changes are dense if the affected partitions contain at most this many rows per change.
DENSE_ROWS = 50
# Broadcast up to this many keys to avoid shuffling the stored rows in a join.
BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class ChangeScope:
    """The ``partitions`` and, for facts, the epoch ``hours`` affected by a set of changes.

    ``places`` holds the partition and tracked columns of each changed row, before and after the
    change. It is evaluated lazily from the changes. ``is_dense`` means there are so many changes
    that recomputing from whole partitions is cheaper than looking up each change.
    """

    partitions: list[str]
    hours: list[int]
    places: DataFrame
    is_dense: bool


class KeyedTable:
    """A table with one current row per key.

    Each row stores the version of the change that wrote it, and the highest version wins. Upserts
    are therefore idempotent and independent of ordering and batching. Inserts only append files,
    an update rewrites one segment, and a stale or already applied change writes nothing.

    Deleting a row or updating one of its ``tracked`` columns leaves a tombstone with the row's key
    and tracked columns, the winning version and ``_deleted`` set to true. `read` filters out
    tombstones. They stop older changes from restoring a row, and let a replay find the row's
    previous partition and tracked values.

    As with SQL's ``MERGE``, the changes in each call must be unique by key. They are read several
    times, so cache them if they are expensive to compute.
    """

    layout: PartitionScheme = SinglePartitionScheme()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        tracked: Sequence[str] = (),
    ) -> None:
        metadata_schema = StructType.fromDDL(
            f"{VERSION} {VERSION_TYPE}, {DELETED} boolean"
        )
        storage_schema = StructType([*schema, *metadata_schema])
        self.key = key
        self.columns = schema.names
        self._place = [self.layout.column, *dict.fromkeys([key, *tracked])]
        self.store = SegmentedTable(
            spark, path, storage_schema, [key], self.layout.column
        )

    def exists(self) -> bool:
        return bool(self.store.partitions())

    def recover(self) -> None:
        """Complete an upsert interrupted by a crash. Also runs at the start of every upsert."""
        self.store.recover()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows with their partition column, optionally from given partitions."""
        current_df = self.store.read(partitions).filter(f"NOT {DELETED}")
        return current_df.drop(VERSION, DELETED, SEGMENT)

    def versions_of(self, keys: DataFrame) -> DataFrame:
        """Return the current version of each given key, including deleted keys."""
        matched_df = self._candidates(keys).join(keys, self.key, "left_semi")
        return matched_df.select(self.key, VERSION).distinct()

    def create(self, df: DataFrame, changes: DataFrame | None = None) -> None:
        """Create the table from rows that are unique by key. Any change supersedes these rows.

        ``changes`` are merged in before the initial write to avoid writing their partitions twice.
        """
        self.recover()
        if self.exists():
            raise FileExistsError(f"{self.store.path} already holds a table")
        initial_df = df.selectExpr(
            *self.columns,
            f"CAST(NULL AS {VERSION_TYPE}) AS {VERSION}",
            f"false AS {DELETED}",
        )
        if changes is not None:
            initial_df = merge_changes(initial_df, changes, self.key)
        self.store.load(self._labelled(initial_df))

    def upsert(self, changes: DataFrame) -> ChangeScope:
        """Apply changes, creating the table if needed. A replay returns the same ``places``."""
        self.recover()
        incoming = self._labelled(changes)
        partition_col = self.layout.column
        with cached(
            self._clashes(self._candidates(changes), incoming)
        ) as cached_matches:
            matches = (
                broadcast(cached_matches)
                if cached_matches.count() <= BROADCAST_KEYS
                else cached_matches
            )
            change_stats = self._outcome(incoming, matches)
            if write_stats := [row for row in change_stats if row.is_written]:
                self._announce(write_stats)
                segments = {
                    (row[partition_col], row[SEGMENT])
                    for row in write_stats
                    if row[SEGMENT]
                }
                retained_df = self._kept(self.store.read_segments(segments), matches)
                upserts_df = self._placed(incoming, matches)
                self.store.write(
                    upserts_df,
                    {row[partition_col] for row in write_stats},
                    segments,
                    retained_df,
                )
        partitions = sorted({row[partition_col] for row in change_stats} - {UNDATED})
        hours = sorted({row.hour for row in change_stats} - {None})
        affected_df = self._read_around(partitions, hours).join(
            changes, self.key, "left_semi"
        )
        change_count = sum(
            row.changed for row in change_stats if row[partition_col] != UNDATED
        )
        is_dense = self.store.read(partitions).count() <= change_count * DENSE_ROWS
        return ChangeScope(
            partitions, hours, affected_df.select(*self._place), is_dense
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        partition_value = coalesce(self.layout.label(), lit(UNDATED)).alias(
            self.layout.column
        )
        return df.select(*self.store.schema.names, partition_value)

    def _candidates(self, changes: DataFrame) -> DataFrame:
        """Read the stored rows and tombstones that may match a changed key."""
        return self.store.read()

    def _read_around(self, partitions: list[str], hours: list[int]) -> DataFrame:
        return self.store.read(partitions)

    def _hour(self) -> Column:
        return lit(None).cast("long")

    def _announce(self, write_stats: list[Row]) -> None:
        """Hook for recording the key ranges about to be written to each partition."""

    def _clashes(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Join incoming changes to stored rows by key and compare their versions and locations."""
        location_sql = f"struct({', '.join(self._place)})"
        existing_df = stored.selectExpr(
            *self._place, SEGMENT, f"{VERSION} AS held_version"
        )
        changes_df = incoming.selectExpr(
            self.key, VERSION, DELETED, f"{location_sql} AS target"
        )
        return existing_df.join(changes_df, self.key).selectExpr(
            "* EXCEPT (held_version, target)",
            f"({VERSION} < held_version) IS TRUE AS is_stale",
            f"({VERSION} > held_version) IS NOT FALSE AS is_newer",
            f"{DELETED} OR target != {location_sql} AS leaves",
        )

    def _winners(self, incoming: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the changes to write. A delete is included, as a tombstone, only if unmatched."""
        skipped_df = matches.filter(
            f"is_stale OR {DELETED} OR NOT (is_newer OR leaves)"
        )
        return incoming.join(skipped_df, self.key, "left_anti")

    def _outcome(self, incoming: DataFrame, matches: DataFrame) -> list[Row]:
        """Collect hourly change stats for each affected segment and each partition's new rows."""
        old_locations = matches.filter("NOT is_stale").selectExpr(
            *self._place, SEGMENT, "is_newer"
        )
        new_locations = self._winners(incoming, matches).selectExpr(
            *self._place, "true AS is_newer"
        )
        return (
            union_all([old_locations, new_locations])
            .groupBy(self.layout.column, SEGMENT, self._hour().alias("hour"))
            .agg(
                F.max("is_newer").alias("is_written"),
                F.count("*").alias("changed"),
                F.min(self.key).alias("low"),
                F.max(self.key).alias("high"),
            )
            .collect()
        )

    def _kept(self, stored: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the unchanged ``stored`` rows, plus tombstones for deleted or moved rows."""
        replaced_df = matches.filter("is_newer")
        tombstones = replaced_df.filter("leaves").selectExpr(
            *self._place, SEGMENT, VERSION, f"true AS {DELETED}"
        )
        return union_all([stored.join(replaced_df, self.key, "left_anti"), tombstones])

    def _placed(self, incoming: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the changes to write, with the existing segment set for in-place updates."""
        in_place_updates = matches.filter("is_newer AND NOT leaves").select(
            self.key, SEGMENT
        )
        return self._winners(incoming, matches).join(in_place_updates, self.key, "left")


class DatePartitionedTable(KeyedTable):
    """A fact table with an integer key, partitioned by the UTC date of ``timestamp``.

    An index stores the min and max key of each partition. Since keys increase over time, an upsert
    scans only a few partitions for an updated fact, and none for a new one. The index is only an
    optimization: its ranges are widened before each write, and rebuilt if missing or unreadable.

    Deleting a row that was never stored writes a tombstone to the `UNDATED` partition.
    """

    layout = TimestampPartitionScheme("timestamp")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        tracked: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, key, ["timestamp", *tracked])
        self._note = f"{path}/_key_ranges.json"

    def create(self, df: DataFrame, changes: DataFrame | None = None) -> None:
        # A failed first upsert may have left a stale key range index that doesn't cover these rows.
        self._write_note({})
        super().create(df, changes)

    def _candidates(self, changes: DataFrame) -> DataFrame:
        partition_ranges = self._key_ranges()
        if not partition_ranges:
            return self.store.read([])
        # Bucket keys on a log scale, with wider buckets for older keys, to limit the bucket count.
        key = col(self.key)
        max_key = max(high for _, high in partition_ranges.values())
        bucket = floor(log1p(float(max_key) - key) * 32)
        lookup_keys = changes.filter(key <= max_key).select(key)
        bucket_stats = (
            lookup_keys.groupBy(bucket)
            .agg(F.min(key), F.max(key), F.count("*"))
            .collect()
        )
        lookup_ranges = [(low, high) for _, low, high, _ in bucket_stats]
        dates = [
            date
            for date, (partition_min, partition_max) in partition_ranges.items()
            if any(
                low <= partition_max and partition_min <= high
                for low, high in lookup_ranges
            )
        ]
        candidates_df = self.store.read(dates).filter(
            in_ranges(self.key, lookup_ranges)
        )
        can_broadcast = sum(count for *_, count in bucket_stats) <= BROADCAST_KEYS
        return (
            candidates_df.join(broadcast(lookup_keys), self.key, "left_semi")
            if can_broadcast
            else candidates_df
        )

    def _read_around(self, partitions: list[str], hours: list[int]) -> DataFrame:
        return self.store.read(partitions).filter(in_hours("timestamp", hours))

    def _hour(self) -> Column:
        return time_bucket("timestamp", HOUR)

    def _announce(self, write_stats: list[Row]) -> None:
        ranges = self._key_ranges()
        for row in write_stats:
            low, high = ranges.get(row[LOAD_DATE], (row.low, row.high))
            ranges[row[LOAD_DATE]] = min(low, row.low), max(high, row.high)
        self._write_note(ranges)

    def _key_ranges(self) -> dict[str, Range]:
        try:
            ranges = files.read_json(self.store.spark, self._note)
        except (Py4JJavaError, json.JSONDecodeError):
            ranges = {}
        if unindexed_partitions := set(self.store.partitions()).difference(ranges):
            by_date = self.store.read(unindexed_partitions).groupBy(LOAD_DATE)
            key_stats = by_date.agg(F.min(self.key), F.max(self.key)).collect()
            ranges |= {date: (low, high) for date, low, high in key_stats}
            self._write_note(ranges)
        return ranges

    def _write_note(self, ranges: dict[str, Range]) -> None:
        files.write(self.store.spark, self._note, json.dumps(ranges).encode())

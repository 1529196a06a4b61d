"""A crash-safe Parquet table in which small updates rewrite only a few files.

Each partition is split into size-bounded segments of sorted files. Inserts append new files, and
a segment is rewritten only when one of its rows is updated or deleted.

Spark overwrites a directory by deleting it and then renaming its replacement, so a crash between
the two steps would lose data. Every write is therefore fully staged first. Once its commit plan
is saved, the write is completed from the staged files, by the next writer if necessary.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, collect_set, explode
from pyspark.sql.types import StructType

from plantroom.lake.layouts import LOAD_DATE
from plantroom.lake.partitioned import (
    WRITE_OPTIONS,
    PartitionedTable,
    rebalance_for_write,
)
from plantroom.operators.rows import union_all
from plantroom.runtime import files
from plantroom.runtime.concurrency import map_concurrently
from plantroom.runtime.scratch import cached

SEGMENT = "segment"
# A segment accepts new files until it reaches SEGMENT_BYTES, and is compacted at SEGMENT_FILES.
SEGMENT_BYTES = 128 << 20
SEGMENT_FILES = 32
FILE_ROWS = 4_000_000
# Staged segments up to this size are copied into place in a single job. Larger ones are moved.
COPIED_BYTES = 1 << 20

_NEW = "new"
# The commit plan lists the directories to rewrite. Its file name records the next commit step.
_TO_REWRITE = "_to_rewrite.json"
_TO_ADD = "_to_add.json"
_DONE = "_done.json"
# Lists the rewritten segments whose files are moved rather than copied.
_TO_MOVE = "_to_move.json"

# Identifies a segment as (partition value, segment number).
Segment = tuple[str, str]


class SegmentedTable:
    """A single-writer table stored in ``<column>=<value>/segment=<number>`` directories.

    After a crash, readers may see a partially applied write until `recover` runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        column: str = LOAD_DATE,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order
        self.column = column
        self._folders = PartitionedTable(spark, path, schema, column, SEGMENT)
        self._staging = f"{path}/_staging"

    def partitions(self) -> list[str]:
        return self._folders.partitions()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, collecting one row per partition."""
        return sorted(row[0] for row in df.select(self.column).distinct().collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read rows with partition and segment columns, listing only the requested partitions."""
        return self._folders.read(partitions)

    def read_segments(self, segments: Collection[Segment]) -> DataFrame:
        return self._folders.read_folders(list(map(self._folder, segments)))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        ranged: bool = True,
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``.

        If ``ranged``, range partitioning keeps the sorted files from overlapping, at the cost of
        a second pass over the data.
        """
        self.recover()
        replaced_folders = files.glob_paths(
            self.spark, self.path, self._folders.pattern(partitions)
        )
        new_df = self._labelled(df.drop(SEGMENT))
        self._commit(
            (
                self._in_ranges(new_df)
                if ranged
                else rebalance_for_write(new_df, [self.column])
            ),
            replaced_folders,
        )

    def load(self, df: DataFrame) -> None:
        """Append rows that are already roughly sorted, skipping the range partitioning pass."""
        self.recover()
        self._commit(rebalance_for_write(self._labelled(df), [self.column]), [])

    def replace_groups(
        self, groups_df: DataFrame, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Idempotently replace the stored rows of the given groups with ``df``.

        ``groups_df`` holds the partition column and the other group keys. It must cover every
        group in ``df`` and fall within ``partitions``. It is evaluated several times.
        """
        self.recover()
        join_keys = groups_df.columns
        matched_df = self.read(partitions).join(groups_df, join_keys, "left_semi")
        with cached(
            matched_df.groupBy(*join_keys).agg(collect_set(SEGMENT).alias("homes"))
        ) as locations_df:
            segments_df = locations_df.select(self.column, explode("homes")).distinct()
            segments = set(map(tuple, segments_df.collect()))
            unchanged_df = self.read_segments(segments).join(
                locations_df, join_keys, "left_anti"
            )
            updates_df = df.join(locations_df, join_keys, "left").withColumn(
                SEGMENT, array_min("homes")
            )
            self.write(updates_df, partitions, segments, unchanged_df)

    def write(
        self,
        df: DataFrame,
        partitions: Collection[str],
        segments_to_rewrite: Collection[Segment],
        unchanged_df: DataFrame,
    ) -> None:
        """Append rows with a null `SEGMENT` and rewrite the given segments.

        The rewritten segments receive the remaining rows of ``df`` plus ``unchanged_df``. Both
        DataFrames may be derived from this table. Segments in ``partitions`` with too many small
        files are also compacted. Only appended rows are range partitioned, since that requires
        an extra pass.
        """
        counts = self._file_counts(partitions)
        to_compact = {seg for seg in counts if counts[seg] >= SEGMENT_FILES}.difference(
            segments_to_rewrite
        )
        folders = sorted(map(self._folder, to_compact.union(segments_to_rewrite)))
        output_df = self._in_ranges(df.filter(f"{SEGMENT} IS NULL"))
        if folders:
            assigned_dfs = [
                df.filter(f"{SEGMENT} IS NOT NULL"),
                unchanged_df,
                self.read_segments(to_compact),
            ]
            rewritten_df = rebalance_for_write(
                self._labelled(union_all(assigned_dfs)), [self.column, SEGMENT]
            )
            output_df = union_all([rewritten_df, output_df])
        self._commit(output_df, folders)

    def recover(self) -> None:
        """Complete any write interrupted by a crash. Only the writer may call this."""
        for plan_path in files.glob_paths(
            self.spark, self._staging, f"*/{{{_TO_REWRITE},{_TO_ADD}}}"
        ):
            self._publish(f"{self._staging}/{plan_path.partition('/')[0]}")

    def _labelled(self, df: DataFrame) -> DataFrame:
        segment_expr = (
            f"coalesce({SEGMENT if SEGMENT in df.columns else 'NULL'}, '{_NEW}')"
        )
        return df.selectExpr(
            *self.schema.names, self.column, f"{segment_expr} AS {SEGMENT}"
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return self._labelled(df).repartitionByRange(self.column, SEGMENT, *self.order)

    def _commit(self, df: DataFrame, folders_to_rewrite: list[str]) -> None:
        staging_dir = files.OwnedFolder(self.spark, self._staging)
        partition_cols = [self.column, SEGMENT]
        (
            df.sortWithinPartitions(*partition_cols, *self.order)
            .write.options(maxRecordsPerFile=FILE_ROWS, **WRITE_OPTIONS)
            .parquet(staging_dir.path, mode="append", partitionBy=partition_cols)
        )
        plan = json.dumps(folders_to_rewrite).encode()
        files.write_atomically(
            self.spark,
            f"{staging_dir.path}/{_TO_REWRITE if folders_to_rewrite else _TO_ADD}",
            plan,
        )
        self._publish(staging_dir.path)
        staging_dir.remove()

    def _publish(self, staging_dir: str) -> None:
        """Apply a staged write. Each step is safe to retry until the plan file is renamed."""
        if files.exists(self.spark, f"{staging_dir}/{_TO_REWRITE}"):
            self._rewrite(
                staging_dir, files.read_json(self.spark, f"{staging_dir}/{_TO_REWRITE}")
            )
            files.move(
                self.spark, f"{staging_dir}/{_TO_REWRITE}", f"{staging_dir}/{_TO_ADD}"
            )
        if files.exists(self.spark, f"{staging_dir}/{_TO_MOVE}"):
            for folder in files.read_json(self.spark, f"{staging_dir}/{_TO_MOVE}"):
                for path in files.glob_paths(
                    self.spark, staging_dir, f"{folder}/*.parquet"
                ):
                    files.move(
                        self.spark, f"{staging_dir}/{path}", f"{self.path}/{path}"
                    )
        new_files = files.glob_paths(
            self.spark, staging_dir, f"*/{SEGMENT}={_NEW}/*.parquet"
        )
        self._add_new_files(staging_dir, new_files)
        files.move(self.spark, f"{staging_dir}/{_TO_ADD}", f"{staging_dir}/{_DONE}")

    def _rewrite(self, staging_dir: str, folders: list[str]) -> None:
        """Overwrite small segments with their staged rows and truncate the other ``folders``."""
        staged_folders = set(
            files.glob_paths(self.spark, staging_dir, "*/*")
        ).intersection(folders)
        to_copy = {
            folder
            for folder in staged_folders
            if files.size(self.spark, f"{staging_dir}/{folder}") <= COPIED_BYTES
        }
        if to_move := sorted(staged_folders - to_copy):
            files.write(
                self.spark, f"{staging_dir}/{_TO_MOVE}", json.dumps(to_move).encode()
            )
        if to_copy:
            source = PartitionedTable(
                self.spark, staging_dir, self.schema, self.column, SEGMENT
            )
            self._folders.overwrite(source.read_folders(sorted(to_copy)), self.order)
        map_concurrently(self.spark, set(folders) - to_copy, self._folders.empty_folder)

    def _add_new_files(self, staging_dir: str, new_files: list[str]) -> None:
        """Move each file into its partition's last segment, rolling over when that is full."""
        last_segments: dict[str, int] = {}
        for partition, segment_id in self._file_counts(
            {_labels(path)[0] for path in new_files}
        ):
            last_segments[partition] = max(
                last_segments.get(partition, 0), int(segment_id)
            )
        for partition, paths in groupby(new_files, lambda path: _labels(path)[0]):
            segment_id = last_segments.get(partition, 0)
            size = 0
            if partition in last_segments:
                size = files.size(
                    self.spark, f"{self.path}/{self._folder((partition, segment_id))}"
                )
            for path in paths:
                if size >= SEGMENT_BYTES:
                    segment_id, size = segment_id + 1, 0
                size += files.size(self.spark, f"{staging_dir}/{path}")
                target = (
                    f"{self._folder((partition, segment_id))}/{path.rpartition('/')[2]}"
                )
                files.move(self.spark, f"{staging_dir}/{path}", f"{self.path}/{target}")

    def _file_counts(self, partitions: Collection[str]) -> Counter[Segment]:
        pattern = f"{self._folders.pattern(partitions)}/{SEGMENT}=*/*.parquet"
        return Counter(map(_labels, files.glob_paths(self.spark, self.path, pattern)))

    def _folder(self, segment: Sequence[str | int]) -> str:
        return f"{self.column}={segment[0]}/{SEGMENT}={segment[1]}"


def _labels(path: str) -> Segment:
    partition, segment, _ = path.split("/")
    return partition.partition("=")[2], segment.partition("=")[2]

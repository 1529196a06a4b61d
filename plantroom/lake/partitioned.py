"""A Parquet table whose partitions are read and overwritten independently."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from plantroom.lake.layouts import LOAD_DATE
from plantroom.operators.rows import create_empty_df
from plantroom.runtime import files

# Number of shuffle partitions per write, high enough that output directories rarely share one.
# Adaptive query execution then coalesces small partitions and splits large ones to balance tasks.
_SLOTS = 512

# Disable dictionary encoding for these columns, since their values are almost all unique.
WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("uuid", "id", "event_id", "timestamp", "ingested_at")
}


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance so small partitions get one task and large ones are split by input range."""
    return df.hint("rebalance", _SLOTS, *partition_cols)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with one ``<column>=<value>`` directory per partition.

    ``subcolumn`` adds a second partition level. ``schema`` excludes the partition columns.
    Partition values must be alphanumeric. A table that was never written reads as empty.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str = LOAD_DATE
    subcolumn: str | None = None

    def partitions(self, among: Iterable[str] | None = None) -> list[str]:
        """List the existing partition values, optionally restricted to those in ``among``."""
        return self._labels(
            files.glob_paths(self.spark, self.path, self.pattern(among))
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read rows with their partition columns, listing only the requested partitions' files."""
        return self.read_folders(
            files.glob_paths(self.spark, self.path, self.pattern(partitions))
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read existing directories, relative to the table root, including partition columns."""
        partition_fields = [StructField(name, StringType()) for name in self._levels]
        schema = StructType([*self.schema, *partition_fields])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )

    def read_partition(self, partition: str) -> DataFrame:
        """Read one partition without the partition column. Fails if it does not exist."""
        return self.spark.read.schema(self.schema).parquet(self._folder(partition))

    def write_partition(self, df: DataFrame, partition: str) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty."""
        writer = df.selectExpr(*self.schema.names).write.options(**WRITE_OPTIONS)
        writer.parquet(self._folder(partition), mode="overwrite")

    def empty_folder(self, folder: str) -> None:
        """Truncate a partition directory at any level; `overwrite` skips those with no new rows."""
        subpartition_cols = self._levels[folder.count("/") + 1 :]
        empty_df = self.read_folders([]).select(*self.schema.names, *subpartition_cols)
        empty_df.write.parquet(
            f"{self.path}/{folder}", mode="overwrite", partitionBy=subpartition_cols
        )

    def overwrite(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Dynamically overwrite only the leaf partitions present in ``df``.

        A crash can delete a partition's old rows before the new ones are committed, so ``df``
        must be recomputable without them. Files are sorted by ``order``.
        """
        (
            rebalance_for_write(
                df.selectExpr(*self.schema.names, *self._levels), self._levels
            )
            .sortWithinPartitions(*self._levels, *order)
            .write.options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS)
            .parquet(self.path, mode="overwrite", partitionBy=self._levels)
        )

    def pattern(self, partitions: Iterable[str] | None) -> str:
        """Return a glob matching the given partitions' directories, or all of them if None."""
        return f"{self.column}=" + (
            "*" if partitions is None else f"{{{','.join(partitions)}}}"
        )

    @property
    def _levels(self) -> list[str]:
        return [self.column, self.subcolumn] if self.subcolumn else [self.column]

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.column}={partition}"

    def _labels(self, paths: Iterable[str]) -> list[str]:
        return sorted(
            {path.partition("/")[0].removeprefix(f"{self.column}=") for path in paths}
        )

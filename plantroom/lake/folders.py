"""Data lake directory layout: ``<root>/<layer>/<table>/<partition>``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantroom.lake.layouts import LOAD_DATE, PartitionScheme
from plantroom.lake.partitioned import PartitionedTable
from plantroom.lake.segmented import SEGMENT, SegmentedTable
from plantroom.operators.rows import create_empty_df
from plantroom.runtime import files
from plantroom.runtime.scratch import get_checkpoint_folder
from plantroom.runtime.session import apply_runtime_settings

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
RECEIPTS = "receipts"


@dataclass(frozen=True)
class Lake:
    """A data lake rooted on any file system accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Return an empty, uniquely named lake in the cluster's shared storage.

        Also configures the session with `apply_runtime_settings`.
        """
        return cls(
            apply_runtime_settings(spark),
            f"{get_checkpoint_folder(spark)}/lake-{uuid.uuid4().hex}",
        )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the job that writes the named table."""
        return self.path("checkpoints", name)

    def table(
        self, layer: str, name: str, schema: StructType | str, *partition_cols: str
    ) -> PartitionedTable:
        """Return a table partitioned by ``partition_cols``, which default to the load date."""
        return PartitionedTable(
            self.spark, self.path(layer, name), _as_struct(schema), *partition_cols
        )

    def segmented(
        self,
        layer: str,
        name: str,
        schema: StructType | str,
        sort_cols: Sequence[str] = (),
        column: str = LOAD_DATE,
    ) -> SegmentedTable:
        """Return a table that supports in-place updates, with files sorted by ``sort_cols``."""
        return SegmentedTable(
            self.spark, self.path(layer, name), _as_struct(schema), sort_cols, column
        )

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        layout: PartitionScheme | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage.

        With a layout, the table is partitioned and its old rows stay readable while the new ones
        are computed.
        """
        if layout is None:
            df.write.mode("overwrite").parquet(self.path(layer, name))
            return self.read(layer, name, df.schema)
        table = self.segmented(layer, name, df.schema, column=layout.column)
        table.replace(layout.assign(df))
        return table.read().drop(layout.column, SEGMENT)

    def read(self, layer: str, name: str, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema``, which may be a subset. A missing table reads as empty."""
        read_schema = _as_struct(schema)
        path = self.path(layer, name)
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, read_schema)
        return (
            self.spark.read.schema(read_schema).parquet(path).select(*read_schema.names)
        )

    def expose(self, layer: str, name: str, schema: StructType | str) -> None:
        """Register the columns in ``schema`` as a temporary view named after the table."""
        self.read(layer, name, schema).createOrReplaceTempView(name)


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema

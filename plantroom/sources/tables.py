"""Batch and streaming readers for Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantroom.entities import Entity

# Streaming defaults: the maximum rows per micro-batch
# and the maximum rows expected per file.
BATCH_ROWS = 20_000_000
FILE_ROWS = 100_000


def get_export_path(folder: str, name: str) -> str:
    """Return the path of the export ``<name>.parquet``, either a single file or a folder."""
    return f"{folder}/{name}.parquet"


def read_stored_table(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's stored table with its declared schema."""
    return spark.read.schema(entity.schema).parquet(
        get_export_path(folder, entity.stored_name)
    )


def read_stored_tables(
    spark: SparkSession, folder: str, *entities: Entity
) -> list[DataFrame]:
    return [read_stored_table(spark, folder, entity) for entity in entities]


def stream_stored_table(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Stream a stored fact table, including files that are added later."""
    return stream_files(
        spark, get_export_path(folder, entity.stored_name), entity.schema
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = BATCH_ROWS // FILE_ROWS,
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, including those that are added later."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if its path is a glob pattern.
    parent, _, name = path.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")

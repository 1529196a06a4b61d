"""Split a static export into small files so that it can be replayed as a stream.

A file stream reads whole files, so an unsplit export may not produce multiple micro-batches.
Splitting runs as a separate job that copies all rows once, regardless of size. Production streams
do not need this step: they read the archiver's files in place.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import Entity
from plantroom.runtime import files
from plantroom.runtime.scratch import make_scratch_folder
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.tables import (
    BATCH_ROWS,
    FILE_ROWS,
    read_stored_table,
    stream_files,
)

REPLAY_BATCHES = 3
# Smaller files do not justify the overhead of a task.
_MIN_FILE_ROWS = 3_000


def write_log_files(
    messages_df: DataFrame, entity: Entity, rows_per_file: int
) -> ParquetChangeLog:
    """Write messages to a new change log whose files stream in the input order."""
    log = ParquetChangeLog(
        make_scratch_folder(messages_df.sparkSession), file_messages=rows_per_file
    )
    _write_ordered_files(messages_df, log.path(entity), rows_per_file)
    return log


def get_balanced_rows_per_file(rows_per_batch: int, cores: int) -> int:
    """Return the rows per file that split a micro-batch into the same number of files per core."""
    files_per_core = math.ceil(rows_per_batch / (cores * FILE_ROWS))
    return max(rows_per_batch // (cores * files_per_core), 1)


def create_replay_log(
    spark: SparkSession, folder: str, entity: Entity
) -> ParquetChangeLog:
    """Copy a stored log so that it streams in `REPLAY_BATCHES` micro-batches, or more if large."""
    log_df = ParquetChangeLog(folder).read(spark, entity)
    rows_per_file, rows_per_batch = _sizes(log_df)
    return replace(
        write_log_files(log_df, entity, rows_per_file), batch_messages=rows_per_batch
    )


def replay_stored(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Stream a copy of a stored fact table in `REPLAY_BATCHES` micro-batches, or more if large."""
    df = read_stored_table(spark, folder, entity)
    replay_folder = make_scratch_folder(spark)
    rows_per_file, rows_per_batch = _sizes(df)
    _write_ordered_files(df, replay_folder, rows_per_file)
    return stream_files(
        spark, replay_folder, entity.schema, rows_per_batch // rows_per_file
    )


def _sizes(df: DataFrame) -> tuple[int, int]:
    """Return rows per file and per micro-batch, with enough files to keep the cores busy."""
    rows_per_batch = min(max(math.ceil(df.count() / REPLAY_BATCHES), 1), BATCH_ROWS)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(math.ceil(rows_per_batch / _MIN_FILE_ROWS), cores)
    rows_per_file = min(math.ceil(rows_per_batch / num_tasks), FILE_ROWS)
    return rows_per_file, math.ceil(rows_per_batch / rows_per_file) * rows_per_file


def _write_ordered_files(df: DataFrame, folder: str, rows_per_file: int) -> None:
    writer = df.write.options(
        maxRecordsPerFile=rows_per_file, **{"parquet.enable.dictionary": False}
    )
    writer.parquet(folder, mode="append")
    files.set_mtimes_in_name_order(df.sparkSession, folder)

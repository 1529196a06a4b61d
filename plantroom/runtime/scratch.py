"""Fault-tolerant storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plantroom.runtime import files
from plantroom.runtime.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint folder, which is shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantroom-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder for this application under the shared checkpoint folder."""
    return files.make_temporary_folder(spark, get_checkpoint_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a shared scratch folder and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so a join broadcasts
    the table only if it is under the session's threshold. Otherwise both sides are shuffled,
    and AQE can split a skewed partition, which it cannot do directly after an aggregation.
    """
    spark = df.sparkSession
    folder = make_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

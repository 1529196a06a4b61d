"""Helpers for running vectorized code on the executors over size-bounded blocks of rows."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import plantroom
from plantroom.llm.support.arrays import lengths_to_offsets, run_starts
from plantroom.runtime import files
from plantroom.runtime.scratch import make_scratch_folder

BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 512
# Spark's default text batches span many blocks and are buffered in both the JVM and Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
# One array or list per output column.
Columns = Sequence[Any]
Built = TypeVar("Built")

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_kept: dict[Hashable, Any] = {}
_requested_cache_keys: set[Hashable] = set()


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitized_text())


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, plus one terminator byte per text."""
    return docs.agg(F.sum(octet_length(sanitized_text()) + 1)).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing columns that match ``schema``."""
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(
        partial(_run_task, func, to_arrow_schema(spark_schema)), spark_schema
    )


def split_text_blocks(batches: Batches, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches into blocks of up to ``block_bytes`` of ``text``, plus at most one more row."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )[:-1]
        yield from split_runs(batch, starts // block_bytes)


def split_runs(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with the same label."""
    for start, end in pairwise([*run_starts(labels), len(labels)]):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block produced by `split_text_blocks`."""
    return map_batches(
        df, lambda batches: map(func, split_text_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[[int, Batches], Iterable[Columns]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Group by an integer ``key`` and stream each group through ``func``, sorted by ``order_by``.

    Unlike ``applyInArrow``, this sorts within groups and sends small groups to Python together.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        runs = (
            run for batch in batches for run in split_runs(batch, batch[key].to_numpy())
        )
        for key_value, group in groupby(runs, lambda run: run[key][0].as_py()):
            yield from func(key_value, group)

    partitioned = (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )
    return map_batches(
        partitioned.sortWithinPartitions(key, *order_by), process_partition, schema
    )


def get_worker_cached(key: Hashable, factory: Callable[[], Built]) -> Built:
    """Cache an expensive object across a Python worker's tasks, until a task does not use it."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = factory()
    _requested_cache_keys.add(key)
    return _kept[key]


def _run_task(
    func: Callable[[Batches], Iterable[Columns]], schema: pa.Schema, batches: Batches
) -> Batches:
    """Process one partition, then release unused memory because the worker is reused."""
    _requested_cache_keys.clear()
    for columns in func(batches):
        if not _requested_cache_keys:
            _kept.clear()
        yield pa.record_batch(list(columns), schema=schema)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, so that it need not be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(plantroom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_scratch_folder(spark)}/{package.name}-modules.zip"
    files.write_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)

"""File system utilities that the DataFrame API lacks, for any file system that Spark can read."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable
from functools import lru_cache
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@lru_cache(maxsize=32)
def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme and host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob ``pattern``. Both are relative to ``folder``."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch the paths from the JVM as one string to avoid a Py4J round trip per path.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    lines = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    depth = pattern.count("/") + 1
    return sorted("/".join(line.split("/")[-depth:]) for line in lines.split("\n"))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent folders as needed. Fails if ``target`` already exists."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set modification times so that a file stream reads numbered Parquet files in order."""
    names = glob_paths(spark, folder, "*.parquet")
    names.sort(key=lambda name: [int(digits) for digits in re.findall(r"\d+", name)])
    fs, hadoop_path = _locate(spark, folder)
    for mtime_seconds, name in enumerate(names, start=int(time.time()) - len(names)):
        fs.setTimes(hadoop_path.suffix(f"/{name}"), mtime_seconds * 1000, -1)


class OwnedFolder:
    """A new, uniquely named folder in ``parent``. Only the object that created it can remove it."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file. Not atomic: a failure may leave it truncated."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see partial data."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write(spark, temp_path, content)
    move(spark, temp_path, path)


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read the small JSON file at ``path``, creating it from ``default_factory()`` if missing."""
    if not exists(spark, path):
        write_atomically(spark, path, json.dumps(default_factory()).encode())
    return read_json(spark, path)

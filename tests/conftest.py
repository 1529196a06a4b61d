"""Shared fixtures: the Spark session, sample tables and an empty data lake."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plantroom.lake.folders import Lake
from plantroom.runtime.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.small_limits import patch_skewed_key_limit, patch_segment_size


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("plantroom tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample tables and change logs for about 100 assets."""
    return _sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    """Return the path to the 10x sample, which is large enough for model evaluation."""
    return _sample("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def few_heavy_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    patch_skewed_key_limit(monkeypatch)


@pytest.fixture
def small_segments(monkeypatch: pytest.MonkeyPatch) -> None:
    patch_segment_size(monkeypatch)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))

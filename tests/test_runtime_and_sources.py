"""Tests for session settings, the shared folder and the Kafka source (with a dummy broker address)."""

from __future__ import annotations

import json
from unittest.mock import MagicMock

import pytest

from plantroom.entities import EVENTS
from plantroom.runtime.concurrency import run_concurrently
from plantroom.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_checkpoint_folder,
)
from plantroom.runtime.session import RUNTIME_SETTINGS, apply_runtime_settings
from plantroom.sources.logs import LOG_SCHEMA, KafkaChangeLog
from tests.builders import frame, collect_sorted_tuples

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_runtime_settings_preserve_user_overrides(spark):
    session = spark.newSession()
    overridden_key, *other_keys = RUNTIME_SETTINGS
    session.conf.set(overridden_key, "false")
    assert apply_runtime_settings(session).conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == RUNTIME_SETTINGS[key] for key in other_keys)


def test_materialize_writes_files_to_shared_folder(spark):
    paths = materialize(spark.range(5)).inputFiles()
    assert paths and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in paths
    )


def test_checkpoint_folder_must_be_configured_on_cluster():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_folder(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_kafka_batch_read_starts_after_given_offsets(spark):
    session = MagicMock()
    mock_options = session.read.format.return_value.options
    records = [{"partition": 0, "offset": 7}, {"partition": 0, "offset": 8}]
    mock_options.return_value.load.return_value = frame(
        spark, KAFKA_RECORD_SCHEMA, records
    )

    messages_df = KafkaChangeLog("broker.test:9092", "plant", partitions=2).read(
        session, EVENTS, {0: 7}
    )

    reader_options = mock_options.call_args.kwargs
    assert reader_options["subscribe"] == "plant.events"
    assert json.loads(reader_options["startingOffsets"]) == {
        "plant.events": {"0": 8, "1": -2}
    }
    assert messages_df.schema == LOG_SCHEMA and collect_sorted_tuples(
        messages_df, "msg_offset"
    ) == [(8,)]


def test_kafka_stream_forwards_starting_offsets_and_custom_options():
    session = MagicMock()
    source = KafkaChangeLog(
        "broker.test:9092", "plant", "latest", options={"failOnDataLoss": "true"}
    )
    source.stream(session, EVENTS, "unused")
    reader_options = session.readStream.format.return_value.options.call_args.kwargs
    assert (reader_options["startingOffsets"], reader_options["failOnDataLoss"]) == (
        "latest",
        "true",
    )

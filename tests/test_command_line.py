"""End-to-end CLI tests that load small synthetic logs and tables into a lake and query it."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from plantroom import cli
from plantroom.entities import ASSETS, SITES, TELEMETRY
from plantroom.lake.folders import GOLD, Lake
from plantroom.operators.changes import SOURCE_ORDER
from plantroom.plans import entry, serving
from plantroom.plans.entry import BATCH_STAGES, STREAM, Settings
from plantroom.queries import live_sql
from plantroom.queries.catalog import all_queries
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.tables import get_export_path
from plantroom.streaming.live import LIVE_TABLES
from tests.builders import (
    asset,
    at,
    make_change_message,
    frame,
    make_log_df,
    reading,
    site,
    collect_sorted_tuples,
)
from tests.comparison import run_sql


def run(step, entity, folder, *extra_flags):
    flag_names = ("action", "operation", "layer", "model", "entity")
    flags = [
        f"--{name}={value}"
        for name, value in zip(flag_names, (*step, entity.model, entity.name))
    ]
    cli.main(
        ["run", *flags, f"--lake={folder}/lake", f"--log-folder={folder}", *extra_flags]
    )


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Return a folder whose lake was backfilled with two readings, then updated by three streams."""
    folder = str(tmp_path_factory.mktemp("streamed"))
    history = [reading(1, power_consumption=1), reading(2, power_consumption=2)]
    frame(spark, TELEMETRY, history).write.parquet(
        get_export_path(folder, TELEMETRY.stored_name)
    )
    target_flags = [
        "--model=fact",
        "--entity=iot_telemetry",
        f"--lake={folder}/lake",
        "--order=source",
    ]
    cli.main(["backfill", *target_flags, f"--tables={folder}"])
    cli.main(["refresh", *target_flags, "--rollups"])
    assert spark.read.parquet(f"{folder}/lake/{GOLD}/fact_energy_rollup").count() == 3
    payloads_by_entity = {
        SITES: [make_change_message(1, site(1, "S1"))],
        ASSETS: [
            make_change_message(1, asset(1, "A1")),
            make_change_message(2, asset(2, "A2", "A1")),
        ],
        TELEMETRY: [
            make_change_message(1, reading(1), "d"),
            make_change_message(2, reading(3, asset="A2")),
        ],
    }
    for entity, payloads in payloads_by_entity.items():
        ParquetChangeLog(folder).append(entity, make_log_df(spark, payloads))
        run(STREAM, entity, folder, "--order=source", "--rollups", "--until-caught-up")
    return folder


def test_writes_report_from_streamed_lake(spark, streamed, tmp_path):
    output_path = str(tmp_path / "answer")
    flags = [f"--lake={streamed}/lake", "--order=source", f"--output={output_path}"]
    cli.main(["report", "top_energy_assets", *flags])
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        ("A1", "name of A1", 2),
        ("A2", "name of A2", 10),
    ]


def test_every_report_resolves_its_input_tables(spark, streamed):
    tables = serving.open_tables(
        Settings(Lake(spark, f"{streamed}/lake"), rule=SOURCE_ORDER)
    )
    assert {name: serving.report(name, tables).count() for name in serving.REPORTS} == {
        "top_energy_assets": 2,
        "site_average_daily_energy": 1,
        "site_energy_spikes": 0,
        "frequent_fault_assets": 0,
        "silent_assets": 2,
        "building_hourly_utilization": 1,
        "asset_parent_child": 2,
    }


def test_stream_updates_rollups(spark, streamed):
    settings = Settings(
        Lake(spark, f"{streamed}/lake"), rollups=True, rule=SOURCE_ORDER
    )
    rollup_df = serving.open_tables(settings)["fact_energy_rollup"]
    expected = [("asset", 2), ("asset", 10), ("building", 12), ("site", 12)]
    assert (
        collect_sorted_tuples(rollup_df, "rollup_level", "total_power_consumption")
        == expected
    )


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        ("asset_status", "asset_status", live_sql.ASSET_STATUS),
        ("incidents", "fact_incidents", live_sql.EVENT_INCIDENTS),
        ("fault_context", "fact_fault_context", live_sql.FAULT_CONTEXT),
        ("energy_alerts", "site_energy_alerts", live_sql.SITE_ENERGY_ALERTS),
    ],
    ids=list(LIVE_TABLES),
)
def test_follow_builds_live_table_and_restart_is_idempotent(
    spark, sample_folder, lake, name, table, statement
):
    flags = [f"--tables={sample_folder}", f"--lake={lake.root}"]
    for _ in range(2):
        cli.main(["follow", name, *flags, "--until-caught-up"])
    live_df = spark.read.parquet(lake.path(GOLD, table))
    assert live_df.count() == run_sql(statement, sample_folder).num_rows > 0


def test_batch_load_rejects_tables_written_by_stream(streamed):
    with pytest.raises(ValueError, match="written by a stream"):
        run(BATCH_STAGES[0], TELEMETRY, streamed)


@pytest.mark.parametrize("incremental", [False, True])
def test_multiple_loads_are_read_as_one_typed_row_per_key(spark, tmp_path, incremental):
    flags = ["--allow-optional-nulls", *["--incremental"] * incremental]
    loads = {"20240101": [asset(1, "A1"), asset(2, "A2")], "20240102": [asset(3, "A1")]}
    for load_index, (load_date, rows) in enumerate(loads.items()):
        payloads = [make_change_message(row["id"], row) for row in rows]
        ParquetChangeLog(str(tmp_path)).append(
            ASSETS, make_log_df(spark, payloads, first=10 * load_index)
        )
        for stage in BATCH_STAGES:
            run(stage, ASSETS, tmp_path, f"--load-date={load_date}", *flags)

    settings = Settings(Lake(spark, f"{tmp_path}/lake"), incremental=incremental)
    expected_ids_by_date = (
        {None: [2, 3]} if incremental else {None: [2, 3], "20240101": [1, 2]}
    )
    for as_of, ids in expected_ids_by_date.items():
        assets_df = serving.open_tables(settings, as_of)[ASSETS.table]
        assert collect_sorted_tuples(assets_df, "id", "created_at") == [
            (row_id, at("00:00")) for row_id in ids
        ]
    with pytest.raises(ValueError, match="written by batch loads"):
        run(STREAM, ASSETS, tmp_path)


@pytest.mark.parametrize("incremental", [False, True])
def test_renamed_asset_is_served_with_latest_name(spark, tmp_path, incremental):
    old_payload, new_payload = (
        make_change_message(n, asset(1, "A1", "P", asset_name=f"{prefix} pump"))
        for n, prefix in enumerate("ON")
    )
    ParquetChangeLog(str(tmp_path)).append(
        ASSETS, make_log_df(spark, [old_payload, new_payload, old_payload])
    )
    for stage in BATCH_STAGES:
        run(
            stage,
            ASSETS,
            tmp_path,
            "--load-date=20240101",
            *["--incremental"] * incremental,
        )
    settings = Settings(Lake(spark, f"{tmp_path}/lake"), incremental=incremental)
    assert collect_sorted_tuples(
        serving.run_sql(settings, "SELECT asset_name FROM dim_assets")
    ) == [("N pump",)]


def test_redelivered_reading_is_deduplicated_across_loads(spark, tmp_path):
    loads = {"20240101": [1], "20240102": [1, 2]}
    for start_offset, (load_date, row_ids) in enumerate(loads.items()):
        payloads = [make_change_message(row_id, reading(row_id)) for row_id in row_ids]
        ParquetChangeLog(str(tmp_path)).append(
            TELEMETRY, make_log_df(spark, payloads, start_offset)
        )
        for stage in BATCH_STAGES:
            run(stage, TELEMETRY, tmp_path, f"--load-date={load_date}", "--incremental")
    settings = Settings(Lake(spark, f"{tmp_path}/lake"), incremental=True)
    tables = serving.open_tables(settings)
    assert collect_sorted_tuples(tables[TELEMETRY.table], "id") == [(1,), (2,)]
    assert collect_sorted_tuples(
        tables["fact_hourly_energy"], "total_power_consumption"
    ) == [(20,)]
    with pytest.raises(ValueError, match="only the current state"):
        serving.open_tables(settings, "20240101")


def test_passes_batch_limit_and_broker_options_to_kafka_reader(monkeypatch):
    mock_spark = MagicMock()
    monkeypatch.setattr(cli, "build_session", MagicMock())
    monkeypatch.setattr(entry, "run_step", mock_run_step := MagicMock())
    flags = "--action=stream --operation=extract --layer=source --model=dim --entity=sites --lake=x"
    flags += " --brokers=broker.test:9092 --topic-prefix=plant --batch-messages=500"
    cli.main(
        ["run", *flags.split(), "--broker-option", "kafka.security.protocol", "SSL"]
    )
    mock_run_step.call_args.args[0].source.stream(mock_spark, SITES, "unused")
    reader_options = mock_spark.readStream.format.return_value.options.call_args.kwargs
    assert (
        reader_options["maxOffsetsPerTrigger"],
        reader_options["kafka.security.protocol"],
    ) == ("500", "SSL")


def test_sql_command_joins_batch_facts_and_aggregates(spark, tmp_path, capsys):
    payloads = [
        make_change_message(row_id, reading(row_id, power_consumption=1.25))
        for row_id in range(3)
    ]
    ParquetChangeLog(str(tmp_path)).append(TELEMETRY, make_log_df(spark, payloads))
    for stage in BATCH_STAGES:
        run(stage, TELEMETRY, tmp_path, "--load-date=20240102")
    statement = """
        SELECT DISTINCT total_power_consumption - power_consumption
        FROM fact_iot_telemetry JOIN fact_hourly_energy USING (asset_id)"""
    cli.main(["sql", statement, f"--lake={tmp_path}/lake"])
    assert "|2.5 " in capsys.readouterr().out


def test_parent_child_assets_join_columns_from_any_gold_site_table(spark, lake):
    lake.publish(GOLD, ASSETS.table, frame(spark, ASSETS, [asset(1, "A1", "gone")]))
    owners_df = frame(
        spark, "site_id string, owner string", [{"site_id": "S1", "owner": "a firm"}]
    )
    lake.publish(GOLD, "site_owners", owners_df)
    result_df = serving.read_parent_child_assets(lake, "site_owners", ["owner"])
    assert collect_sorted_tuples(
        result_df, "owner", "child_asset_id", "parent_asset_id"
    ) == [("a firm", "A1", None)]


def test_catalog_queries_are_listed_and_run_by_name(spark, odd_folder, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    cli.main(["query", "usage.asset_buildings", f"--tables={odd_folder}"])
    assert "home_building_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("flags", "complaint"),
    [
        (
            "--action=stream --operation=transform --layer=gold --model=dim",
            "there is no step",
        ),
        (
            "--action=batch --operation=transform --layer=gold --model=fact",
            "there is no entity",
        ),
        (
            "--action=batch --operation=extract --layer=source --model=dim",
            "needs a source",
        ),
    ],
)
def test_invalid_step_raises_descriptive_error(spark, tmp_path, flags, complaint):
    with pytest.raises(ValueError, match=complaint):
        cli.main(["run", *flags.split(), "--entity=sites", f"--lake={tmp_path}"])

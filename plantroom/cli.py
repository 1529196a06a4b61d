"""Ingest building telemetry from change logs into a data lake and query it."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ENTITIES, find_entity
from plantroom.lake.folders import Lake
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER
from plantroom.plans import entry, serving
from plantroom.plans.repair import repair_quarantine
from plantroom.queries.catalog import all_queries
from plantroom.runtime.session import build_session
from plantroom.sources.logs import KafkaChangeLog, ChangeLog, ParquetChangeLog
from plantroom.sources.tables import BATCH_ROWS, FILE_ROWS, read_stored_table
from plantroom.streaming.live import LIVE_TABLES

RULES = {"arrival": ARRIVAL_ORDER, "source": SOURCE_ORDER}
PREVIEW_ROWS = 50
_PAIRS = {"nargs": 2, "action": "append", "default": [], "metavar": ("KEY", "VALUE")}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if options.command == "run" and options.brokers and not options.topic_prefix:
        parser.error("--brokers needs --topic-prefix")
    options.handler(
        build_session(f"plantroom {options.command}", dict(options.conf)), options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantroom", description=__doc__)
    parser.add_argument("--conf", help="for Spark", **_PAIRS)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    add_command(
        "run",
        _run,
        _add_stage_options,
        _add_entity_options,
        _add_lake_options,
        _add_source_options,
        _add_stop_option,
    )
    add_command(
        "backfill",
        _backfill,
        _add_entity_options,
        _add_lake_options,
        _add_tables_option,
    )
    add_command("refresh", _refresh, _add_entity_options, _add_lake_options)
    add_command(
        "repair", _repair, _add_entity_options, _add_lake_options, _add_output_option
    )
    follow = add_command(
        "follow",
        _sync_live_table,
        _add_lake_root_option,
        _add_tables_option,
        _add_stop_option,
    )
    follow.add_argument("name", choices=LIVE_TABLES)
    report = add_command("report", _run_report, _add_lake_options, _add_output_option)
    report.add_argument("name", choices=serving.REPORTS)
    add_command("sql", _sql, _add_lake_options, _add_output_option).add_argument(
        "statement"
    )
    query = add_command("query", _run_query, _add_tables_option, _add_output_option)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    return parser


def _add_stage_options(command: argparse.ArgumentParser) -> None:
    add_option = command.add_argument
    add_option("--action", choices=["batch", "stream"], required=True)
    add_option("--operation", choices=["extract", "transform"], required=True)
    add_option("--layer", choices=["source", "silver", "gold"], required=True)
    add_option(
        "--allow-optional-nulls",
        action="store_true",
        help="batch: keep rows like root assets",
    )
    add_option(
        "--receipts",
        action="store_true",
        help="stream: store the outcome of every message",
    )


def _add_entity_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--model", choices=["dim", "fact"], required=True)
    command.add_argument(
        "--entity", choices=[entity.name for entity in ENTITIES], required=True
    )


def _add_lake_options(command: argparse.ArgumentParser) -> None:
    _add_lake_root_option(command)
    add_option = command.add_argument
    add_option(
        "--rollups",
        action="store_true",
        help="add gold tables of whole buildings and sites",
    )
    add_option("--load-date", help="batch: the load to run or read, as yyyyMMdd")
    add_option(
        "--incremental",
        action="store_true",
        help="batch: a load holds only new messages",
    )
    add_option(
        "--order", choices=RULES, default="arrival", help="stream: which change wins"
    )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument("--log-folder", help="folder of stored change logs")
    source_group.add_argument(
        "--brokers", help="Kafka servers, as host:port separated by commas"
    )
    add_option = command.add_argument
    add_option("--topic-prefix", help="topics are named <prefix>.<entity>")
    add_option("--topic-partitions", type=int, help="lets an incremental extract seek")
    add_option(
        "--broker-option", help="for the Kafka connector, such as credentials", **_PAIRS
    )
    add_option("--starting", choices=["earliest", "latest"], default="earliest")
    add_option(
        "--batch-messages",
        type=int,
        default=BATCH_ROWS,
        help="the most in a micro-batch",
    )
    add_option(
        "--file-messages",
        type=int,
        default=FILE_ROWS,
        help="the most in a file of a log",
    )


def _add_lake_root_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--lake", required=True, help="root folder of the lake")


def _add_tables_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--tables", required=True, help="folder of stored tables and change logs"
    )


def _add_stop_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--until-caught-up", action="store_true", help="stop when the input ends"
    )


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the result; else its start is printed"
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch stage or the streaming job for one entity."""
    settings = _build_settings(
        spark,
        options,
        source=_build_source(options),
        continuous=not options.until_caught_up,
        optional_nulls=options.allow_optional_nulls,
        receipts=options.receipts,
    )
    step = (
        options.action,
        options.operation,
        options.layer,
        options.model,
        options.entity,
    )
    stream = entry.run_step(settings, *step, load_date=options.load_date)
    if stream is not None:
        stream.awaitTermination()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill an entity's streaming tables with historical data."""
    entity = find_entity(options.model, options.entity)
    entry.backfill(
        _build_settings(spark, options),
        entity,
        read_stored_table(spark, options.tables, entity),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the gold tables of a stopped stream from its silver table."""
    entry.refresh(
        _build_settings(spark, options), find_entity(options.model, options.entity)
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess quarantined messages that were corrupted by a misconfigured connector."""
    tables = _build_settings(spark, options).current_tables(
        find_entity(options.model, options.entity)
    )
    _write_or_show(repair_quarantine(tables), options.output)


def _sync_live_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a live table up to date as files are added to the stored tables."""
    start_stream = LIVE_TABLES[options.name]
    start_stream(
        Lake(spark, options.lake), options.tables, not options.until_caught_up
    ).awaitTermination()


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined report against the lake."""
    tables = serving.open_tables(_build_settings(spark, options), options.load_date)
    _write_or_show(serving.report(options.name, tables), options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the lake tables."""
    result_df = serving.run_sql(
        _build_settings(spark, options), options.statement, options.load_date
    )
    _write_or_show(result_df, options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of stored tables and change logs."""
    _write_or_show(all_queries()[options.name](spark, options.tables), options.output)


def _build_settings(
    spark: SparkSession, options: argparse.Namespace, **kwargs
) -> entry.Settings:
    return entry.Settings(
        Lake(spark, options.lake),
        rollups=options.rollups,
        incremental=options.incremental,
        rule=RULES[options.order],
        **kwargs,
    )


def _build_source(options: argparse.Namespace) -> ChangeLog | None:
    common_kwargs = {
        "starting": options.starting,
        "batch_messages": options.batch_messages,
    }
    if options.brokers:
        kafka_kwargs = {
            "partitions": options.topic_partitions,
            "options": dict(options.broker_option),
        }
        return KafkaChangeLog(
            options.brokers, options.topic_prefix, **kafka_kwargs, **common_kwargs
        )
    if options.log_folder:
        return ParquetChangeLog(
            options.log_folder, file_messages=options.file_messages, **common_kwargs
        )
    return None


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output, mode="errorifexists")
    else:
        df.show(PREVIEW_ROWS, truncate=False)

"""Single entry point for batch stages and streams, also used by the CLI."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantroom.entities import Entity, find_entity
from plantroom.lake.folders import BRONZE, GOLD, SILVER, Lake
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER, ChangePolicy
from plantroom.plans.batch import LOAD_DATE_FORMAT, BatchLoad
from plantroom.plans.current import DimensionTables, FactTables
from plantroom.plans.gold import Aggregate, get_standard_aggregates
from plantroom.plans.incremental import IncrementalExtract
from plantroom.runtime import files
from plantroom.sources.logs import ChangeLog
from plantroom.streaming.ingest import start_ingest

# Supported steps, as (action, operation, layer).
BATCH_EXTRACT = ("batch", "extract", "source")
BATCH_SILVER = ("batch", "transform", SILVER)
BATCH_GOLD = ("batch", "transform", GOLD)
STREAM = ("stream", "extract", "source")
BATCH_STAGES = (BATCH_EXTRACT, BATCH_SILVER, BATCH_GOLD)


@dataclass(frozen=True)
class Settings:
    """Source, destination and processing options for jobs.

    ``source`` is required only for extraction, and holds the micro-batch size limit and any broker
    options. ``rollups`` adds building- and site-level gold tables. With ``optional_nulls``, a full
    batch load accepts nulls in optional fields. An ``incremental`` load ingests only new messages
    and applies them in source order, keeping one current row per key. The remaining options
    apply to streams; see `ChangePolicy` and `start_ingest`.
    """

    lake: Lake
    source: ChangeLog | None = None
    rollups: bool = False
    incremental: bool = False
    optional_nulls: bool = False
    rule: ChangePolicy = ARRIVAL_ORDER
    continuous: bool = True
    receipts: bool = False

    def aggregates(self, entity: Entity) -> tuple[Aggregate, ...]:
        return get_standard_aggregates(entity, self.rollups)

    def current_tables(self, entity: Entity) -> FactTables | DimensionTables:
        """Return the entity's silver and gold tables for streaming or incremental loads."""
        policy = SOURCE_ORDER if self.incremental else self.rule
        if entity.is_fact:
            return FactTables(self.lake, entity, policy, self.aggregates(entity))
        return DimensionTables(self.lake, entity, policy)


def run_step(
    settings: Settings,
    action: str,
    operation: str,
    layer: str,
    model: str,
    entity: str,
    load_date: str | None = None,
) -> StreamingQuery | None:
    """Run one batch stage to completion, or start and return a streaming query.

    ``load_date`` defaults to today's UTC date; pass an earlier date to retry its stages.
    """
    step = (action, operation, layer)
    target_entity = find_entity(model, entity)
    if step not in (*BATCH_STAGES, STREAM):
        valid_steps = ", ".join(" ".join(parts) for parts in (*BATCH_STAGES, STREAM))
        raise ValueError(
            f"there is no step '{' '.join(step)}'; choose one of: {valid_steps}"
        )
    if operation == "extract" and settings.source is None:
        raise ValueError("extracting needs a source")
    _validate_load_mode(settings.lake, target_entity, streaming=step == STREAM)
    if step == STREAM:
        tables = settings.current_tables(target_entity)
        return start_ingest(
            settings.source, tables, settings.continuous, settings.receipts
        )

    today = datetime.now(timezone.utc).strftime(LOAD_DATE_FORMAT)
    load = BatchLoad(settings.lake, target_entity, load_date or today)
    if settings.incremental:
        _run_incremental_stage(settings, step, target_entity, load.load_date)
    elif step == BATCH_SILVER:
        load.to_silver(target_entity.required if settings.optional_nulls else None)
    elif step == BATCH_GOLD:
        load.to_gold(settings.aggregates(target_entity))
    else:
        load.to_bronze(settings.source.read(settings.lake.spark, target_entity))
    return None


def _run_incremental_stage(
    settings: Settings, step: tuple[str, str, str], entity: Entity, load_date: str
) -> None:
    extract = IncrementalExtract(settings.lake, settings.source, entity)
    tables = settings.current_tables(entity)
    if step == BATCH_EXTRACT:
        extract.run(load_date)
    elif step == BATCH_SILVER:
        tables.update_silver(extract.screened(load_date), load_date)
    else:
        # Silver already has these changes; reapplying only identifies the gold rows to recompute.
        tables.apply(extract.screened(load_date), load_date)


def backfill(settings: Settings, entity: Entity, history_df: DataFrame) -> None:
    """Initialize an entity's streaming tables from historical rows its log no longer retains."""
    _validate_load_mode(settings.lake, entity, streaming=True)
    settings.current_tables(entity).backfill(history_df)


def refresh(settings: Settings, entity: Entity) -> None:
    """Fully recompute a stopped stream's gold tables from silver, e.g. after adding rollups."""
    _validate_load_mode(settings.lake, entity, streaming=not settings.incremental)
    tables = settings.current_tables(entity)
    tables.silver.recover()
    tables.refresh_gold()


def is_batch_loaded(lake: Lake, entity: Entity) -> bool:
    """Return whether the entity is batch loaded. Only batch loads use the bronze layer."""
    return files.exists(lake.spark, lake.path(BRONZE, entity.table))


def _validate_load_mode(lake: Lake, entity: Entity, streaming: bool) -> None:
    """Raise if batch loads and a stream would write to the same tables.

    Batch loads partition by run date and streams by event date, so they would overwrite each other.
    """
    has_batch_data = is_batch_loaded(lake, entity)
    has_stream_data = not has_batch_data and files.exists(
        lake.spark, lake.path(SILVER, entity.table)
    )
    if has_batch_data if streaming else has_stream_data:
        owner = "batch loads" if streaming else "a stream"
        raise ValueError(
            f"{entity.table} in {lake.root} is written by {owner}; use another lake"
        )

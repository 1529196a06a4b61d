"""Silver and gold tables that hold the current state of an entity.

The same tables support historical backfills, bulk loads of a log, and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from plantroom.entities import Entity
from plantroom.lake.folders import GOLD, QUARANTINE, RECEIPTS, SILVER, Lake
from plantroom.lake.keyed import DatePartitionedTable, KeyedTable, ChangeScope
from plantroom.lake.layouts import BATCH_ID, SinglePartitionScheme, with_batch_id
from plantroom.operators.changes import (
    DELETED,
    VERSION,
    ChangePolicy,
    deduplicate_changes,
)
from plantroom.operators.quality import REJECT, get_valid_rows, get_rejected_rows
from plantroom.operators.rows import get_latest_per_key
from plantroom.plans.gold import Aggregate
from plantroom.runtime.concurrency import map_concurrently, run_concurrently
from plantroom.runtime.scratch import cached

# Batch id for messages applied outside a stream.
BULK = "bulk"
# Fact columns that gold tables group by, in addition to time.
_GROUP_KEYS = ("site_id", "asset_id")
_OUTCOME_SCHEMA = "msg_partition int, msg_offset bigint, outcome string"


class SilverTables:
    """An entity's silver and quarantine tables. Subclasses keep gold tables in sync.

    Every step is idempotent: replaying a batch, whether it completed or failed partway,
    produces the same tables as applying it once.

    A job that needs only a subset of ``columns`` can store them under a separate table ``name``.
    """

    def __init__(
        self,
        lake: Lake,
        entity: Entity,
        rule: ChangePolicy,
        name: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> None:
        key = rule.key(entity)
        row_schema = rule.row_schema(entity)
        schema = StructType(
            [row_schema[column] for column in columns or entity.columns]
        )
        self.lake = lake
        self.entity = entity
        self.rule = rule
        self.name = name or entity.table
        table_args = (lake.spark, lake.path(SILVER, self.name), schema, key)
        if entity.is_fact:
            self.silver = DatePartitionedTable(
                *table_args, [name for name in _GROUP_KEYS if name in schema.names]
            )
        else:
            self.silver = KeyedTable(*table_args, [entity.key])
        self.quarantine = lake.table(
            QUARANTINE, self.name, rule.reject_schema(entity), BATCH_ID
        )
        self.receipts = lake.table(RECEIPTS, self.name, _OUTCOME_SCHEMA, BATCH_ID)

    def rows(self) -> DataFrame:
        """Return the entity's current rows."""
        return self.silver.read().selectExpr(*self.silver.columns)

    def screen(self, log_df: DataFrame) -> DataFrame:
        """Validate raw messages against the change policy. Supports streaming DataFrames."""
        validated_df = self.rule.screen(log_df, self.entity)
        return validated_df.selectExpr(*self.silver.columns, VERSION, DELETED, REJECT)

    def backfill(self, history_df: DataFrame, log_df: DataFrame | None = None) -> None:
        """Initialize the tables from historical rows and any subsequent change messages."""
        if self.rule.row_schema(self.entity) != self.entity.schema:
            raise ValueError(
                f"this rule keeps {self.name} as text; backfill it in source order"
            )
        if log_df is None:
            self.silver.create(history_df)
        else:
            self._take_in(
                self.screen(log_df), BULK, partial(self.silver.create, history_df)
            )
        self.refresh_gold()

    def apply_log(self, log_df: DataFrame, batch_id: str = BULK) -> None:
        """Apply raw messages as one batch. Each distinct batch needs a unique id."""
        self.apply(self.screen(log_df), batch_id)

    def apply(self, validated_df: DataFrame, batch_id: int | str) -> None:
        """Apply one batch of validated messages to the silver, quarantine and gold tables."""
        self._take_in(validated_df, batch_id, self.apply_changes)

    def apply_with_receipts(self, validated_df: DataFrame, batch_id: int | str) -> None:
        """Apply a batch and record each message's outcome (clean or rejected)."""
        outcome_expr = f"IF({REJECT} IS NULL, 'clean', 'rejected') AS outcome"
        with cached(validated_df):
            receipts_df = validated_df.selectExpr(f"{VERSION}.*", outcome_expr)
            self.receipts.write_partition(receipts_df, str(batch_id))
            self.apply(validated_df, batch_id)

    def apply_changes(self, changes_df: DataFrame) -> None:
        """Apply changes to silver and gold. The input must be cached and deduplicated by key."""
        scope = self.silver.upsert(changes_df)
        if scope.partitions:
            self.revise_gold(scope)

    def update_silver(self, validated_df: DataFrame, batch_id: int | str) -> None:
        """Quarantine rejects and upsert valid rows. Call `apply` afterwards to update gold."""
        self._take_in(validated_df, batch_id, self.silver.upsert)

    def refresh_gold(self) -> None:
        """Fully recompute the gold tables from silver."""

    def revise_gold(self, scope: ChangeScope) -> None:
        """Recompute the gold rows affected by an upsert."""

    def _take_in(
        self,
        validated_df: DataFrame,
        batch_id: int | str,
        write_changes: Callable[[DataFrame], object],
    ) -> None:
        """Decode a batch once, then run ``write_changes`` and the quarantine write concurrently."""
        with cached(
            deduplicate_changes(validated_df, self.silver.key)
        ) as deduplicated_df:
            rejected_df = with_batch_id(get_rejected_rows(deduplicated_df), batch_id)
            run_concurrently(
                self.lake.spark,
                lambda: write_changes(get_valid_rows(deduplicated_df)),
                lambda: self.quarantine.overwrite(rejected_df),
            )


class FactTables(SilverTables):
    """A fact table partitioned by event date, regardless of arrival time, and its aggregates.

    Each affected group is recomputed from all its facts. Unlike a watermarked aggregation, this
    never drops late data, and it retracts the contributions of updated or deleted rows.
    """

    def __init__(
        self,
        lake: Lake,
        entity: Entity,
        rule: ChangePolicy,
        aggregates: Sequence[Aggregate],
        name: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> None:
        super().__init__(lake, entity, rule, name=name, columns=columns)
        self.aggregates = aggregates

    def refresh_gold(self) -> None:
        lake, facts_df = self.lake, self.silver.read()
        map_concurrently(
            lake.spark, self.aggregates, lambda agg: agg.rebuild(lake, facts_df)
        )

    def revise_gold(self, scope: ChangeScope) -> None:
        lake = self.lake
        facts_df = self.silver.read(scope.partitions)
        map_concurrently(
            lake.spark, self.aggregates, lambda agg: agg.revise(lake, facts_df, scope)
        )


class DimensionTables(SilverTables):
    """A dimension whose gold table has exactly one row per business key."""

    def __init__(self, lake: Lake, entity: Entity, rule: ChangePolicy) -> None:
        super().__init__(lake, entity, rule)
        schema = rule.row_schema(entity)
        self._gold = lake.segmented(
            GOLD, entity.table, schema, [entity.key], SinglePartitionScheme.column
        )

    def gold(self) -> DataFrame:
        return self._gold.read().select(*self.entity.columns)

    def refresh_gold(self) -> None:
        self._gold.replace(self._one_per_key(self.silver.read()))

    def revise_gold(self, scope: ChangeScope) -> None:
        if scope.is_dense:
            self.refresh_gold()
            return
        keys_df = scope.places.select(SinglePartitionScheme.column, self.entity.key)
        latest_df = self._one_per_key(
            self.silver.read().join(keys_df, keys_df.columns, "left_semi")
        )
        self._gold.replace_groups(keys_df, latest_df, scope.partitions)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate by business key, which can recur under a new id if silver is keyed by id."""
        is_keyed_by_id = self.silver.key != self.entity.key
        return (
            get_latest_per_key(df, [self.entity.key], ["id"]) if is_keyed_by_id else df
        )

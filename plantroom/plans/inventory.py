"""Table listings and row counts for a lake."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from plantroom.entities import DIMENSIONS, ENTITIES, FACTS
from plantroom.lake.folders import GOLD, Lake
from plantroom.operators.changes import DELETED
from plantroom.operators.rows import union_all
from plantroom.plans.gold import get_standard_aggregates


def list_table_names(layer: str) -> list[str]:
    """List the tables expected in a layer once all entities are loaded."""
    if layer != GOLD:
        return [entity.table for entity in ENTITIES]
    aggregate_names = [
        aggregate.name for fact in FACTS for aggregate in get_standard_aggregates(fact)
    ]
    return [dimension.table for dimension in DIMENSIONS] + aggregate_names


def count_table_rows(lake: Lake, layers: Iterable[str]) -> DataFrame:
    """Count rows per table in ``layers``, excluding tombstones. Missing tables count as zero."""
    is_not_deleted = ~col(DELETED).eqNullSafe(True)
    return union_all(
        lake.read(layer, name, f"{DELETED} boolean").select(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count_if(is_not_deleted).alias("row_count"),
        )
        for layer in layers
        for name in list_table_names(layer)
    )

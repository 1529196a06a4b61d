"""Serving layer: table access by name, predefined reports, and SQL over gold tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from plantroom.entities import ASSETS, ENTITIES, SITES, TELEMETRY, Entity
from plantroom.lake.folders import GOLD, SILVER, Lake
from plantroom.lake.layouts import LOAD_DATE
from plantroom.lake.partitioned import PartitionedTable
from plantroom.operators import reports
from plantroom.operators.changes import VERSION
from plantroom.operators.metrics import LOCATION_KEYS
from plantroom.operators.quality import with_typed_fields
from plantroom.operators.rows import get_latest_per_key
from plantroom.plans.batch import get_batch_table
from plantroom.plans.entry import Settings, is_batch_loaded
from plantroom.plans.gold import DAILY_FAULTS, HOURLY_ENERGY, HOURLY_ENVIRONMENT

# All lakes in a session share temp view names, so registering and resolving views must be atomic.
_TEMP_VIEW_LOCK = Lock()

PARENT_CHILD_SQL = """
    WITH feeders AS (
        SELECT asset_id AS feeder_id, asset_name AS feeder_name, asset_type AS feeder_type
        FROM {assets}
    )
    SELECT sites.*,
           asset_id AS child_asset_id, asset_name AS child_asset_name,
           asset_type AS child_asset_type,
           feeder_id AS parent_asset_id, feeder_name AS parent_asset_name,
           feeder_type AS parent_asset_type
    FROM {sites} AS sites
    JOIN {assets} AS fed ON fed.site_id = sites.site_id
    -- Roots go by their own id, so that they don't all meet in the task of the null key.
    LEFT JOIN feeders ON feeder_id = coalesce(fed.parent_asset_id, fed.asset_id)
                     AND fed.parent_asset_id IS NOT NULL
    ORDER BY sites.site_id, feeder_id NULLS FIRST, asset_id
"""


def read_parent_child_assets(
    lake: Lake,
    site_table: str = SITES.table,
    site_columns: Sequence[str] = ("site_name",),
) -> DataFrame:
    """Return each asset at a known site with its parent. Parent columns are null if unmatched.

    ``site_table`` can be any gold table with one row per ``site_id``, such as one enriched with
    customer names. Its string columns ``site_columns`` are passed through.
    """
    asset_columns = [
        "asset_id",
        "asset_name",
        "asset_type",
        "site_id",
        "parent_asset_id",
    ]
    site_schema = ", ".join(f"{name} string" for name in ("site_id", *site_columns))
    with _TEMP_VIEW_LOCK:
        lake.expose(GOLD, ASSETS.table, ASSETS.schema_of(asset_columns))
        lake.expose(GOLD, site_table, site_schema)
        return lake.spark.sql(
            PARENT_CHILD_SQL.format(assets=ASSETS.table, sites=site_table)
        )


def read_asset_history(
    lake: Lake, asset_id: str, period: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read an asset's hourly energy and environment metrics, optionally within [start, end)."""
    energy_df = HOURLY_ENERGY.history(lake, asset_id, period)
    environment_df = HOURLY_ENVIRONMENT.history(lake, asset_id, period)
    return energy_df.join(environment_df, [*LOCATION_KEYS, "hour"], "right")


def open_tables(
    settings: Settings,
    load_date: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> dict[str, DataFrame]:
    """Return a lake's typed dimensions, facts and aggregates, keyed by table name.

    Handles both batch and streaming tables; tables that were never written are returned empty.
    Full loads are read as of ``load_date`` (default: latest). Aggregates partitioned by event
    date expose it as the ``load_date`` column for partition pruning.
    """
    if load_date and settings.incremental:
        raise ValueError(
            "incremental loads keep only the current state, not that of each date"
        )
    tables = {}
    for entity in entities:
        if is_batch_loaded(settings.lake, entity) and not settings.incremental:
            tables |= _read_batch_tables(settings, entity, load_date)
        else:
            tables |= _read_current_tables(settings, entity)
    return tables


def run_sql(
    settings: Settings,
    statement: str,
    load_date: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Register the tables from `open_tables` as temp views and run a SQL statement."""
    tables = open_tables(settings, load_date, entities)
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return settings.lake.spark.sql(statement)


def _read_current_tables(settings: Settings, entity: Entity) -> dict[str, DataFrame]:
    tables = settings.current_tables(entity)
    entity_df = tables.rows() if entity.is_fact else tables.gold()
    if tables.rule.row_schema(entity) != entity.schema:
        entity_df = with_typed_fields(entity_df, entity).select("typed.*")
    aggregates = {
        agg.name: agg.table(settings.lake).read() for agg in settings.aggregates(entity)
    }
    return {entity.table: entity_df, **aggregates}


def _read_batch_tables(
    settings: Settings, entity: Entity, as_of: str | None
) -> dict[str, DataFrame]:
    """Read only the latest full load up to ``as_of``, since each includes all earlier loads.

    Full loads keep every version of a dimension row. Dimensions are deduplicated to the latest
    version per key so that joins do not double-count facts.
    """

    def read_latest_load(table: PartitionedTable) -> DataFrame:
        dates = [date for date in table.partitions() if as_of is None or date <= as_of]
        return table.read(dates[-1:]).drop(LOAD_DATE)

    lake = settings.lake
    layer = SILVER if entity.is_fact else GOLD
    typed_df = with_typed_fields(
        read_latest_load(get_batch_table(lake, layer, entity)), entity
    )
    if entity.is_fact:
        entity_df = typed_df.filter("malformed IS NULL").select("typed.*")
    else:
        versions_df = typed_df.select("typed.*", VERSION)
        entity_df = get_latest_per_key(versions_df, [entity.key], [VERSION]).drop(
            VERSION
        )
    aggregates = {
        agg.name: read_latest_load(agg.table(lake))
        for agg in settings.aggregates(entity)
    }
    return {entity.table: entity_df, **aggregates}


def _make_site_daily_report(
    report_fn: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    return lambda hourly_energy, sites: report_fn(
        reports.aggregate_site_daily_energy(hourly_energy), sites
    )


def _query_parent_child(assets: DataFrame, sites: DataFrame) -> DataFrame:
    site_names_df = sites.select("site_id", "site_name")
    return assets.sparkSession.sql(PARENT_CHILD_SQL, assets=assets, sites=site_names_df)


# Maps each report name to (report function, *input table names).
REPORTS = {
    "top_energy_assets": (reports.top_energy_assets, HOURLY_ENERGY.name, ASSETS.table),
    "site_average_daily_energy": (
        _make_site_daily_report(reports.site_average_daily_energy),
        HOURLY_ENERGY.name,
        SITES.table,
    ),
    "site_energy_spikes": (
        _make_site_daily_report(reports.site_energy_spikes),
        HOURLY_ENERGY.name,
        SITES.table,
    ),
    "frequent_fault_assets": (
        reports.frequent_fault_assets,
        DAILY_FAULTS.name,
        ASSETS.table,
    ),
    "silent_assets": (reports.silent_assets, TELEMETRY.table, ASSETS.table),
    "building_hourly_utilization": (
        reports.building_hourly_utilization,
        TELEMETRY.table,
    ),
    "asset_parent_child": (_query_parent_child, ASSETS.table, SITES.table),
}


def report(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run one of the `REPORTS` on the result of `open_tables`, as of the current time."""
    report_fn, *input_names = REPORTS[name]
    return report_fn(*(tables[table_name] for table_name in input_names))

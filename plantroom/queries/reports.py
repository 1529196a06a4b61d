"""Standard reports on energy, faults and non-reporting assets, built from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantroom.entities import ASSETS, EVENTS, SITES, TELEMETRY, Entity
from plantroom.lake.folders import GOLD, Lake
from plantroom.operators import reports
from plantroom.operators.rows import union_all
from plantroom.plans.gold import (
    DAILY_FAULTS,
    HOURLY_ENERGY,
    HOURLY_ENVIRONMENT,
    Aggregate,
)
from plantroom.plans.serving import read_asset_history
from plantroom.runtime.concurrency import map_concurrently, run_concurrently
from plantroom.sources.tables import read_stored_tables, read_stored_table

EXPORTED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)

_march_datetime = partial(datetime, 2024, 3, tzinfo=timezone.utc)
# Default lookups: 12 hours for a busy asset, one week for another, and full history for a third.
LOOKUPS = (
    ("AS-0000001", (_march_datetime(12, 6), _march_datetime(12, 18))),
    ("AS-0000004", (_march_datetime(18), _march_datetime(25))),
    ("AS-0000007", None),
)


def top_energy_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten assets by energy consumption.

    These offer the largest potential savings. Unknown assets are excluded before ranking.
    """
    return reports.top_energy_assets(
        *_gold(spark, folder, TELEMETRY, HOURLY_ENERGY, ASSETS)
    )


def site_top_energy_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's top ten assets by energy consumption, with their share of its total."""
    return reports.site_top_energy_assets(
        *read_stored_tables(spark, folder, TELEMETRY, ASSETS, SITES)
    )


def site_average_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's average daily energy consumption.

    Days without readings are excluded so that an outage does not look like a saving.
    """
    hourly_df, sites_df = _gold(spark, folder, TELEMETRY, HOURLY_ENERGY, SITES)
    return reports.site_average_daily_energy(
        reports.aggregate_site_daily_energy(hourly_df), sites_df
    )


def site_energy_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a site's energy was more than two standard deviations above its mean."""
    hourly_df, sites_df = _gold(spark, folder, TELEMETRY, HOURLY_ENERGY, SITES)
    return reports.site_energy_spikes(
        reports.aggregate_site_daily_energy(hourly_df), sites_df
    )


def frequent_fault_assets(
    spark: SparkSession, folder: str, today: date = EXPORTED_AT.date()
) -> DataFrame:
    """Find assets with more than ten faults in the 30 days up to ``today``.

    These are the first candidates for maintenance.
    """
    return reports.frequent_fault_assets(
        *_gold(spark, folder, EVENTS, DAILY_FAULTS, ASSETS), today
    )


def silent_assets(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Find assets that did not report in the 24 hours up to ``now``, or have never reported.

    They have failed or lost their connection, and are missing from all other metrics.
    """
    return reports.silent_assets(
        *read_stored_tables(spark, folder, TELEMETRY, ASSETS), now
    )


def building_hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of readings in running mode for each building and hour."""
    return reports.building_hourly_utilization(
        read_stored_table(spark, folder, TELEMETRY)
    )


def asset_history_lookups(
    spark: SparkSession,
    folder: str,
    lookups: Sequence[tuple[str, tuple[datetime, datetime] | None]] = LOOKUPS,
) -> DataFrame:
    """Look up hourly energy and environment metrics for individual assets in sorted gold tables.

    Each lookup prunes date partitions outside its time range and skips other assets' files.
    """
    lake = Lake.fresh(spark)
    readings_df = read_stored_table(spark, folder, TELEMETRY)
    map_concurrently(
        spark,
        [HOURLY_ENERGY, HOURLY_ENVIRONMENT],
        lambda aggregate: aggregate.rebuild(lake, readings_df),
    )
    return union_all(
        read_asset_history(lake, *lookup).select(lit(lookup_no).alias("lookup_no"), "*")
        for lookup_no, lookup in enumerate(lookups, start=1)
    )


def _gold(
    spark: SparkSession,
    folder: str,
    fact: Entity,
    aggregate: Aggregate,
    dimension: Entity,
) -> tuple[DataFrame, DataFrame]:
    """Write an aggregate and a dimension to the gold layer of a new lake, and read both back."""
    lake = Lake.fresh(spark)
    _, dimension_df = run_concurrently(
        spark,
        lambda: aggregate.rebuild(lake, read_stored_table(spark, folder, fact)),
        lambda: lake.publish(
            GOLD, dimension.table, read_stored_table(spark, folder, dimension)
        ),
    )
    return aggregate.table(lake).read(), dimension_df

"""Queries over the parent-child asset hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ASSETS, SITES, TELEMETRY, Entity
from plantroom.lake.folders import GOLD, Lake
from plantroom.operators import hierarchy
from plantroom.plans import serving
from plantroom.runtime.concurrency import map_concurrently
from plantroom.sources.tables import read_stored_tables, read_stored_table


def asset_parent_child(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset with its direct parent and site, using SQL over the gold tables."""
    lake = Lake.fresh(spark)

    def publish_dimension(dimension: Entity) -> None:
        lake.publish(GOLD, dimension.table, read_stored_table(spark, folder, dimension))

    map_concurrently(spark, [ASSETS, SITES], publish_dimension)
    return serving.read_parent_child_assets(lake)


def site_asset_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return all assets of each site with their root asset, depth and path."""
    return hierarchy.build_site_asset_tree(
        *read_stored_tables(spark, folder, ASSETS, SITES)
    )


def downstream_impacted_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream assets that each asset's failure would affect.

    This shows whom to notify before an asset is shut down. ``hops`` is 1 for a direct child.
    """
    return hierarchy.compute_downstream_impact(read_stored_table(spark, folder, ASSETS))


def detached_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned assets, assets in cycles, descendants of either, and isolated assets.

    These master data errors hide equipment from the other hierarchy queries.
    """
    return hierarchy.find_detached_assets(read_stored_table(spark, folder, ASSETS))


def asset_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each asset's connected component with its size and site count.

    A component that spans several sites can propagate a failure between them.
    """
    return hierarchy.find_connected_components(read_stored_table(spark, folder, ASSETS))


def subtree_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the energy consumption of each asset and all of its descendants."""
    return hierarchy.subtree_energy(
        *read_stored_tables(spark, folder, ASSETS, TELEMETRY)
    )

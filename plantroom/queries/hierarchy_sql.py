"""The results of `plantroom.queries.hierarchy`, stated in DuckDB's SQL."""

from plantroom.queries import shared_sql as sql

ASSET_PARENT_CHILD = """
    WITH described AS (
        SELECT *, (SELECT up FROM assets up WHERE up.asset_id = a.parent_asset_id) AS feeder
        FROM assets a
    )
    SELECT site_id, site_name, asset_id AS child_asset_id, asset_name AS child_asset_name,
           asset_type AS child_asset_type, feeder.asset_id AS parent_asset_id,
           feeder.asset_name AS parent_asset_name, feeder.asset_type AS parent_asset_type
    FROM described JOIN sites USING (site_id)
    ORDER BY site_id, feeder.asset_id NULLS FIRST, asset_id
"""

SITE_ASSET_TREE = f"""
    {sql.ANCESTORS_CTE}
    SELECT site_id, site_name, asset_id, above AS root_asset_id, hops AS depth,
           array_to_string(path, '/') AS asset_path
    FROM assets JOIN sites USING (site_id) LEFT JOIN (FROM ends WHERE NOT loops) USING (asset_id)
"""

DOWNSTREAM_IMPACTED_ASSETS = f"""
    {sql.ANCESTORS_CTE}
    SELECT above AS source_asset_id, asset_id AS impacted_asset_id, hops,
           asset_type AS impacted_asset_type, site_id AS impacted_site_id
    FROM ways_up JOIN assets USING (asset_id) WHERE hops > 0
"""

DETACHED_ASSETS = f"""
    {sql.ANCESTORS_CTE},
    judged AS (
        SELECT asset_id, site_id, parent_asset_id,
               CASE WHEN loops AND above_parent = asset_id THEN 'in_loop'
                    WHEN loops THEN 'below_loop'
                    WHEN above_parent IS NOT NULL AND hops = 0 THEN 'orphan'
                    WHEN above_parent IS NOT NULL THEN 'below_orphan'
                    WHEN hops = 0 AND asset_id NOT IN (SELECT above FROM ways_up WHERE hops > 0)
                    THEN 'isolated' END AS status
        FROM assets JOIN ends USING (asset_id)
    )
    FROM judged WHERE status IS NOT NULL
"""

ASSET_CONNECTED_COMPONENTS = f"""
    {sql.ANCESTORS_CTE},
    anchors AS (
        SELECT asset_id, min(above) AS anchor FROM ways_up
        WHERE above IN (SELECT above FROM ends) GROUP BY asset_id
    )
    SELECT asset_id, min(asset_id) OVER members AS group_id, count(*) OVER members AS group_size,
           count(DISTINCT site_id) OVER members AS site_count
    FROM assets JOIN anchors USING (asset_id) WINDOW members AS (PARTITION BY anchor)
"""

SUBTREE_ENERGY = f"""
    {sql.ANCESTORS_CTE},
    used AS (SELECT asset_id, sum(power_consumption) AS energy FROM iot_telemetry GROUP BY ALL)
    SELECT above AS asset_id, count(*) - 1 AS descendant_count,
           coalesce(sum(energy) FILTER (hops = 0), 0)::DOUBLE AS own_energy,
           coalesce(sum(energy), 0)::DOUBLE AS subtree_energy
    FROM ways_up LEFT JOIN used USING (asset_id) GROUP BY above
"""

"""The results of `plantroom.queries.usage`, stated in DuckDB's SQL."""

from plantroom.queries import shared_sql as sql

_KNOWN_MODES = """(
    SELECT * REPLACE (lower(trim(operating_mode)) AS operating_mode) FROM iot_telemetry
    WHERE lower(trim(operating_mode)) IN ('running', 'idle', 'standby', 'stopped', 'maintenance')
)"""

ASSET_BUILDINGS = f"""
    SELECT asset_id,
           first(building_id ORDER BY readings DESC, building_id DESC) AS home_building_id,
           100 * max(readings) / count(*) AS home_share_pct,
           first(building_id ORDER BY timestamp DESC, building_id DESC) AS last_building_id,
           count(DISTINCT building_id) AS building_count
    FROM (
        SELECT *, count(*) OVER (PARTITION BY asset_id, building_id) AS readings
        FROM iot_telemetry WHERE {sql.HAS_VALID_TIMESTAMP}
    )
    GROUP BY asset_id
"""

ASSET_IDLE_ENERGY = f"""
    SELECT *, 100 * idle_energy / nullif(total_energy, 0) AS idle_share_pct FROM (
        SELECT asset_id, asset_type, assets.site_id,
               coalesce(sum(power_consumption) FILTER (operating_mode <> 'running'), 0)::DOUBLE
                   AS idle_energy,
               sum(power_consumption)::DOUBLE AS total_energy
        FROM {_KNOWN_MODES} JOIN assets USING (asset_id)
        WHERE power_consumption IS NOT NULL
        GROUP BY ALL
    )
"""

ASSET_DAILY_STARTS = f"""
    WITH steps AS (
        SELECT asset_id, sensor_id, {sql.day()} AS day, operating_mode = 'running' AS runs,
               lag(operating_mode = 'running')
                   OVER (PARTITION BY asset_id, sensor_id ORDER BY timestamp, id) AS ran
        FROM {_KNOWN_MODES} WHERE {sql.HAS_VALID_TIMESTAMP}
    ),
    by_sensor AS (
        SELECT asset_id, sensor_id, day,
               count(*) FILTER (runs) AS starts, count(*) FILTER (ran) AS stops
        FROM steps WHERE runs <> ran GROUP BY ALL
    )
    SELECT asset_id, day, starts, stops FROM by_sensor
    QUALIFY row_number() OVER (PARTITION BY asset_id, day ORDER BY starts DESC, stops DESC) = 1
"""

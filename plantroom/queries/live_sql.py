"""The results of `plantroom.queries.live`, stated in DuckDB's SQL."""

from plantroom.entities import TELEMETRY
from plantroom.queries import shared_sql as sql

ASSET_STATUS = f"""
    WITH last AS (
        SELECT * FROM iot_telemetry WHERE {sql.HAS_VALID_TIMESTAMP}
        QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY timestamp DESC, id DESC) = 1
    )
    SELECT asset_id, timestamp AS last_reported_at, operating_mode AS last_operating_mode,
           power_consumption::DOUBLE AS last_power_consumption,
           coalesce(timestamp + INTERVAL 24 HOUR < (SELECT max(ingested_at) FROM iot_telemetry),
                    true) AS is_silent
    FROM assets LEFT JOIN last USING (asset_id)
"""

EVENT_INCIDENTS = f"""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY asset_id ORDER BY timestamp)
                              + INTERVAL 30 MINUTE AS starts
        FROM asset_events WHERE {sql.HAS_VALID_TIMESTAMP}
    ),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY asset_id ORDER BY timestamp) AS number
        FROM marked
    )
    SELECT asset_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
           count(*) AS event_count, count(*) FILTER (event_type = 'Fault') AS fault_count,
           count(*) FILTER (severity = 'High') AS high_severity_count
    FROM numbered GROUP BY asset_id, number
"""

FAULT_CONTEXT = f"""
    SELECT event_id, f.asset_id, f.timestamp AS fault_time, count(r.id) AS reading_count,
           avg(temperature) AS avg_temperature, max(vibration)::DOUBLE AS max_vibration,
           avg(power_consumption) AS avg_power_consumption
    FROM (FROM asset_events WHERE event_type = 'Fault' AND {sql.HAS_VALID_TIMESTAMP}) f
    LEFT JOIN (FROM iot_telemetry WHERE {sql.HAS_VALID_TIMESTAMP}) r
      ON r.asset_id = f.asset_id
     AND r.timestamp BETWEEN f.timestamp - INTERVAL 60 MINUTE AND f.timestamp
    GROUP BY f.id, event_id, f.asset_id, f.timestamp
"""

SITE_ENERGY_ALERTS = sql.energy_spikes(sql.merged_rows(TELEMETRY))

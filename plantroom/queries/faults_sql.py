"""The results of `plantroom.queries.faults`, stated in DuckDB's SQL."""

from plantroom.queries import shared_sql as sql

_FAULTS = "(FROM asset_events WHERE event_type = 'Fault')"

ASSET_FAULT_STATISTICS = f"""
    WITH faults AS (
        SELECT *, {sql.day()} AS day,
               day - dense_rank() OVER (PARTITION BY asset_id ORDER BY day)::INT AS streak
        FROM {_FAULTS} WHERE {sql.HAS_VALID_TIMESTAMP}
    ),
    measured AS (
        SELECT *, count(DISTINCT day) OVER (PARTITION BY asset_id, streak) AS days FROM faults
    )
    SELECT asset_id, asset_type, count(timestamp) AS fault_count,
           count(*) FILTER (severity = 'High') AS high_severity_count,
           min(timestamp) AS first_fault_at, max(timestamp) AS last_fault_at,
           (epoch_us(last_fault_at) - epoch_us(first_fault_at)) / 3.6e9 / nullif(fault_count - 1, 0)
               AS mean_hours_between_faults,
           coalesce(max(days), 0)::INT AS longest_streak_days
    FROM assets LEFT JOIN measured USING (asset_id) GROUP BY asset_id, asset_type
"""

FAULT_LAST_READING = f"""
    SELECT event_id, f.asset_id, f.timestamp AS fault_time, r.id AS reading_id,
           r.timestamp AS reading_time, temperature::DOUBLE AS temperature,
           vibration::DOUBLE AS vibration, power_consumption::DOUBLE AS power_consumption,
           operating_mode
    FROM {_FAULTS} f
    LEFT JOIN iot_telemetry r
      ON r.asset_id = f.asset_id
     AND r.timestamp BETWEEN f.timestamp - INTERVAL 24 HOUR AND f.timestamp
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY r.timestamp DESC, r.id DESC) = 1
"""

FAULT_UPSTREAM_CAUSES = f"""
    {sql.ANCESTORS_CTE}
    SELECT f.event_id, f.asset_id, c.event_id AS cause_event_id, c.asset_id AS cause_asset_id, hops,
           (epoch_us(f.timestamp) - epoch_us(c.timestamp)) // 1000000 AS lag_seconds
    FROM {_FAULTS} f
    JOIN ways_up w ON w.asset_id = f.asset_id AND hops > 0
    JOIN {_FAULTS} c
      ON c.asset_id = above AND c.timestamp BETWEEN f.timestamp - INTERVAL 30 MINUTE AND f.timestamp
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY hops, c.timestamp DESC, c.id DESC) = 1
"""

FAULT_WARNING_LEAD_TIMES = f"""
    WITH trusted AS (SELECT * FROM asset_events WHERE {sql.HAS_VALID_TIMESTAMP}),
    leads AS (
        SELECT f.asset_id, (
            SELECT (epoch_us(f.timestamp) - epoch_us(max(n.timestamp))) // 1000000 FROM trusted n
            WHERE n.asset_id = f.asset_id AND n.event_type IN ('Warning', 'Alarm')
              AND n.timestamp BETWEEN f.timestamp - INTERVAL 24 HOUR AND f.timestamp
        ) AS lead_seconds
        FROM trusted f WHERE f.event_type = 'Fault'
    )
    SELECT asset_id, count(*) AS fault_count, count(lead_seconds) AS announced_count,
           avg(lead_seconds) AS mean_lead_seconds
    FROM leads GROUP BY asset_id
"""

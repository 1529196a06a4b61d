"""The exact results of `plantroom.queries.rollups`, stated in DuckDB's SQL."""

from plantroom.queries import shared_sql as sql

_SITE_LEVEL = "'site' AS rollup_level, site_id, NULL::VARCHAR AS building_id"
_BUILDING_LEVEL = "'building' AS rollup_level, site_id, building_id"
_ASSET_LEVEL = "'asset' AS rollup_level, site_id, building_id"
_NULL_ASSET_ID = "NULL::VARCHAR AS asset_id"

ENERGY_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT rollup_level, site_id, building_id, asset_id, {sql.day("hour")} AS day,
           sum(energy)::DOUBLE AS total_power_consumption, sum(readings)::BIGINT AS reading_count,
           max(energy)::DOUBLE AS peak_hourly_consumption
    FROM (
        SELECT {level}, {asset}, {sql.hour()} AS hour, sum(power_consumption) AS energy,
               count(*) AS readings
        FROM iot_telemetry WHERE power_consumption IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
    """
    for level, asset in [
        (_SITE_LEVEL, _NULL_ASSET_ID),
        (_BUILDING_LEVEL, _NULL_ASSET_ID),
        (_ASSET_LEVEL, "asset_id"),
    ]
)

ENVIRONMENT_ROLLUP = " UNION ALL ".join(f"""
    SELECT {level}, {sql.hour()} AS hour, count(*) AS reading_count,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
           avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
    FROM iot_telemetry GROUP BY ALL
    """ for level in (_SITE_LEVEL, _BUILDING_LEVEL))

UTILIZATION_ROLLUP = " UNION ALL ".join(f"""
    SELECT {level}, {sql.day()} AS day,
           count(*) FILTER (operating_mode = 'running') AS running_readings,
           count(*) AS total_readings,
           avg(CASE WHEN operating_mode = 'running' THEN 100 ELSE 0 END) AS utilization_pct,
           count(DISTINCT asset_id) AS reporting_assets
    FROM iot_telemetry GROUP BY ALL
    """ for level in (_SITE_LEVEL, _BUILDING_LEVEL))

SITE_DAILY_FAULTS = f"""
    WITH fleet AS (
        SELECT asset_id, site_id, count(*) OVER (PARTITION BY site_id) AS size FROM assets
    )
    SELECT site_id, site_name, {sql.day()} AS day, count(*) AS fault_count,
           count(*) FILTER (severity = 'High') AS high_severity_count,
           count(*) FILTER (severity = 'Medium') AS medium_severity_count,
           count(*) FILTER (severity = 'Low') AS low_severity_count,
           count(DISTINCT asset_id) AS faulted_assets,
           100 * count(DISTINCT asset_id) / max(size) AS faulted_assets_pct
    FROM asset_events JOIN fleet USING (asset_id) JOIN sites USING (site_id)
    WHERE event_type = 'Fault' GROUP BY ALL
"""

ASSET_DAILY_SUMMARY = f"""
    WITH usage AS (
        SELECT asset_id, {sql.day()} AS day, count(*) AS readings,
               sum(power_consumption)::DOUBLE AS daily_energy,
               avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration,
               avg(CASE WHEN operating_mode = 'running' THEN 100 ELSE 0 END) AS utilization_pct
        FROM iot_telemetry GROUP BY ALL
    )
    SELECT asset_id, day, asset_name, asset_type, site_id, coalesce(readings, 0) AS total_readings,
           daily_energy, avg_temperature, avg_vibration, utilization_pct,
           coalesce(fault_count, 0) AS fault_count,
           coalesce(high_severity_count, 0) AS high_severity_count
    FROM usage FULL JOIN ({sql.daily_faults("FROM asset_events")}) USING (asset_id, day)
    LEFT JOIN assets USING (asset_id)
"""

SITE_LOCAL_DAY_ENERGY = """
    WITH zones AS (
        SELECT site_id, coalesce(name, 'UTC') AS zone_used
        FROM sites LEFT JOIN pg_timezone_names()
          ON name = timezone AND name LIKE '%/%' AND name NOT LIKE 'SystemV/%'
    )
    SELECT site_id, timezone(zone_used, timestamp)::DATE AS local_day, zone_used,
           sum(power_consumption)::DOUBLE AS daily_energy, count(*) AS reading_count
    FROM iot_telemetry JOIN zones USING (site_id)
    WHERE power_consumption IS NOT NULL GROUP BY ALL
"""

TIME_WEIGHTED_USAGE = """
    WITH kept AS (
        SELECT *, timezone('UTC', timestamp) AS starts
        FROM iot_telemetry WHERE power_consumption IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY asset_id, sensor_id, timestamp)
    ),
    spans AS (
        SELECT *, least(lead(starts) OVER (PARTITION BY asset_id, sensor_id ORDER BY starts),
                        starts + INTERVAL 60 MINUTE) AS ends
        FROM kept
    ),
    pieces AS (
        SELECT *, (epoch_us(least(ends, day + 1)) - epoch_us(greatest(starts, day))) / 1e6 AS held
        FROM (SELECT *, unnest([starts::DATE, starts::DATE + 1]) AS day FROM spans)
    )
    SELECT asset_id, sensor_id, day, sum(held) AS covered_seconds,
           coalesce(sum(held) FILTER (operating_mode = 'running'), 0) AS running_seconds,
           sum(power_consumption * held / 3600) AS energy_kwh
    FROM pieces WHERE held > 0 GROUP BY ALL
"""

BUILDING_DAILY_FAULTS = f"""
    WITH seen AS (
        SELECT asset_id, building_id, {sql.day()} AS seen_on,
               count(*) OVER (PARTITION BY asset_id, building_id, {sql.day()}) AS that_day,
               count(*) OVER (PARTITION BY asset_id, building_id) AS overall
        FROM iot_telemetry SEMI JOIN buildings USING (building_id) WHERE {sql.HAS_VALID_TIMESTAMP}
    ),
    stays AS (
        SELECT asset_id, seen_on,
               first(building_id ORDER BY that_day DESC, overall DESC, building_id) AS building_id
        FROM seen GROUP BY ALL
    ),
    faults AS (SELECT *, {sql.day()} AS day FROM asset_events WHERE event_type = 'Fault'),
    placed AS (
        SELECT id, asset_id, day, severity, coalesce(
            arg_max(building_id, seen_on) FILTER (seen_on <= day), arg_min(building_id, seen_on)
        ) AS building_id
        FROM faults LEFT JOIN stays USING (asset_id) GROUP BY ALL
    )
    SELECT building_id, day, site_id, count(*) AS fault_count,
           count(*) FILTER (severity = 'High') AS high_severity_count,
           count(*) FILTER (severity = 'Medium') AS medium_severity_count,
           count(*) FILTER (severity = 'Low') AS low_severity_count,
           count(DISTINCT asset_id) AS faulted_assets
    FROM placed LEFT JOIN buildings USING (building_id) GROUP BY ALL
"""

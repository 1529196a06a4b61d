"""The results of `plantroom.queries.reports`, stated in DuckDB's SQL."""

from plantroom.queries import shared_sql as sql

TOP_ENERGY_ASSETS = """
    SELECT asset_id, asset_name, sum(power_consumption)::DOUBLE AS total_energy_consumption
    FROM iot_telemetry JOIN assets USING (asset_id)
    WHERE power_consumption IS NOT NULL
    GROUP BY ALL ORDER BY sum(power_consumption) DESC, asset_id LIMIT 10
"""

SITE_TOP_ENERGY_ASSETS = """
    WITH totals AS (
        SELECT site_id, asset_id, sum(power_consumption) AS energy,
               sum(sum(power_consumption)) OVER (PARTITION BY site_id) AS site_energy
        FROM iot_telemetry WHERE power_consumption IS NOT NULL GROUP BY site_id, asset_id
    )
    SELECT t.site_id,
           row_number() OVER (PARTITION BY t.site_id ORDER BY energy DESC, asset_id)::INT
               AS energy_rank,
           asset_id, asset_name, energy::DOUBLE AS total_energy_consumption,
           100 * energy::DOUBLE / nullif(site_energy, 0) AS site_share_pct
    FROM totals t JOIN assets USING (asset_id)
    WHERE t.site_id IN (SELECT site_id FROM sites)
    QUALIFY energy_rank <= 10
"""

SITE_AVERAGE_DAILY_ENERGY = f"""
    SELECT site_id, site_name, avg(daily_energy) AS avg_daily_energy_consumption
    FROM {sql.site_daily_energy("FROM iot_telemetry")} JOIN sites USING (site_id)
    GROUP BY ALL ORDER BY avg(daily_energy) DESC, site_id
"""

SITE_ENERGY_SPIKES = sql.energy_spikes("FROM iot_telemetry")

FREQUENT_FAULT_ASSETS = sql.frequent_faults(
    "FROM asset_events", "FROM assets", "2024-04-01"
)

SILENT_ASSETS = """
    SELECT asset_id, asset_name,
           (SELECT max(timestamp) FROM iot_telemetry r WHERE r.asset_id = assets.asset_id)
               AS last_reported_at
    FROM assets
    WHERE asset_id NOT IN (
        SELECT asset_id FROM iot_telemetry WHERE timestamp >= TIMESTAMPTZ '2024-03-31 00:00:00+00')
    ORDER BY 3 NULLS FIRST, asset_id
"""

BUILDING_HOURLY_UTILIZATION = f"""
    SELECT building_id, {sql.hour()} AS hour,
           avg(CASE WHEN operating_mode = 'running' THEN 100 ELSE 0 END) AS utilization_pct
    FROM iot_telemetry GROUP BY ALL ORDER BY ALL
"""

ASSET_HISTORY_LOOKUPS = f"""
    WITH lookups(lookup_no, wanted, first_hour, end_hour) AS (
        VALUES (1, 'AS-0000001', '2024-03-12 06:00:00+00', '2024-03-12 18:00:00+00'),
               (2, 'AS-0000004', '2024-03-18 00:00:00+00', '2024-03-25 00:00:00+00'),
               (3, 'AS-0000007', '-infinity', 'infinity')
    )
    SELECT lookup_no, site_id, building_id, asset_id, {sql.hour()} AS hour,
           sum(power_consumption)::DOUBLE AS total_power_consumption,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
           avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
    FROM iot_telemetry JOIN lookups ON asset_id = wanted
    WHERE timestamp >= first_hour::TIMESTAMPTZ AND timestamp < end_hour::TIMESTAMPTZ
    GROUP BY ALL
"""

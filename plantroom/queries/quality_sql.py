"""The results of `plantroom.queries.quality`, stated in DuckDB's SQL."""

from plantroom.entities import ENTITIES, FACTS, MEASURES, TELEMETRY, Entity
from plantroom.queries import shared_sql as sql

REJECTED_MESSAGES = sql.union_entities(
    ENTITIES,
    lambda entity: f"""
        WITH judged AS (
            SELECT *,
                   CASE WHEN op <> 'd' THEN missing
                        WHEN (doc ->> '$.before.id') IS NULL THEN 'id' END AS absent,
                   CASE WHEN op <> 'd' THEN malformed WHEN before_id IS NULL THEN 'id' END AS bad
            FROM {sql.messages(entity)} WHERE msg_value IS NOT NULL
        )
        SELECT msg_partition, msg_offset,
               CASE WHEN doc IS NULL THEN 'broken_json' WHEN NOT sound THEN 'bad_envelope'
                    WHEN absent IS NOT NULL THEN 'missing_required'
                    WHEN bad IS NOT NULL THEN 'malformed_value' END AS reason,
               CASE WHEN sound THEN coalesce(absent, bad) END AS bad_fields, raw_value
        FROM judged WHERE reason IS NOT NULL
    """,
)

INVALID_TIMESTAMPS = sql.union_entities(
    FACTS,
    lambda entity: f"""
        SELECT msg_partition, msg_offset, asset_id, timestamp AS raw_timestamp,
               CASE WHEN timestamp IS NULL THEN 'missing'
                    WHEN typed.timestamp IS NULL THEN 'malformed'
                    WHEN typed.timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'too_old'
                    WHEN typed.timestamp > msg_time + INTERVAL 5 MINUTE THEN 'future' END AS problem
        FROM {sql.messages(entity)} WHERE has_image AND problem IS NOT NULL
    """,
)


def _field_profile(entity: Entity) -> str:
    field_structs = ", ".join(
        f"{{'field_name': '{name}', 'text': {name}, 'is_typed': typed.{name} IS NOT NULL}}"
        for name in entity.columns
    )
    return f"""
        SELECT field_name, count(*) AS image_count, count(*) FILTER (text IS NULL) AS null_count,
               count(*) FILTER (text = '') AS empty_count,
               count(*) FILTER (text IS NOT NULL AND NOT is_typed) AS malformed_count,
               count(*) FILTER (nulls = field_name) AS sole_null_count
        FROM (
            SELECT nulls, unnest([{field_structs}], recursive := true)
            FROM {sql.messages(entity)} WHERE has_image
        )
        GROUP BY field_name
    """


FIELD_QUALITY_PROFILE = sql.union_entities(ENTITIES, _field_profile)

SCHEMA_DRIFT_REPORT = sql.union_entities(
    ENTITIES,
    lambda entity: f"""
        WITH members AS (
            SELECT msg_time, json_keys(doc, '$.after') AS present, {entity.columns} AS declared
            FROM {sql.messages(entity)} WHERE json_type(doc, '$.after') = 'OBJECT'
        )
        SELECT field_name,
               CASE WHEN list_contains(declared, field_name) THEN 'missing' ELSE 'unknown' END
                   AS drift,
               count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen
        FROM (SELECT *, unnest(list_distinct(present || declared)) AS field_name FROM members)
        WHERE list_contains(declared, field_name) <> list_contains(present, field_name)
        GROUP BY ALL
    """,
)

INGEST_METRICS = sql.union_entities(
    ENTITIES,
    lambda entity: f"""
        SELECT {sql.hour("msg_time")} AS hour, count(*) AS message_count,
               count(*) FILTER (sound AND op = 'r') AS snapshots,
               count(*) FILTER (sound AND op = 'c') AS inserts,
               count(*) FILTER (sound AND op = 'u') AS updates,
               count(*) FILTER (sound AND op = 'd') AS deletes,
               count(*) FILTER (msg_value IS NULL) AS tombstones,
               count(*) FILTER (msg_value IS NOT NULL AND NOT sound) AS unreadable,
               count(*) FILTER (sound AND msg_offset > first_offset) AS redelivered,
               max(epoch_us(msg_time) // 1000 - ts_ms) FILTER (sound) AS max_delay_ms
        FROM (
            SELECT *, min(msg_offset) OVER (PARTITION BY sound, msg_partition, lsn) AS first_offset
            FROM {sql.messages(entity)}
        )
        GROUP BY ALL
    """,
)

_SITE_DAY_TOTALS = f"""
    SELECT site_id, {sql.day()} AS day, count(*) AS readings,
           sum(power_consumption)::DOUBLE AS energy
"""
BATCH_STREAM_RECONCILIATION = f"""
    SELECT site_id, day, b.readings AS batch_readings, coalesce(s.readings, 0) AS stream_readings,
           b.energy AS batch_energy, coalesce(s.energy, 0) AS stream_energy,
           batch_readings = stream_readings AS agrees
    FROM ({_SITE_DAY_TOTALS} FROM ({sql.all_versions(TELEMETRY)}) GROUP BY ALL) b
    LEFT JOIN ({_SITE_DAY_TOTALS} FROM ({sql.latest_by_arrival(TELEMETRY)}) GROUP BY ALL) s
        USING (site_id, day)
"""

UNKNOWN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS unknown_value,
           count(*) AS row_count, min(id) AS first_id
    FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {target}_id FROM {target}s)
    GROUP BY {column}
    """
    for table, column, target in [
        ("buildings", "site_id", "site"),
        ("assets", "site_id", "site"),
        ("assets", "parent_asset_id", "asset"),
        ("sensors", "asset_id", "asset"),
        ("iot_telemetry", "site_id", "site"),
        ("iot_telemetry", "building_id", "building"),
        ("iot_telemetry", "asset_id", "asset"),
        ("iot_telemetry", "sensor_id", "sensor"),
        ("asset_events", "asset_id", "asset"),
    ]
)

OUTLIER_READINGS = f"""
    WITH measurements AS (
        UNPIVOT iot_telemetry ON {", ".join(MEASURES)} INTO NAME measure VALUE amount
    )
    SELECT id, measure, asset_id, timestamp, amount::DOUBLE AS measured_value,
           avg(amount) OVER peers AS asset_mean, stddev_samp(amount) OVER peers AS asset_stddev,
           (measured_value - asset_mean) / asset_stddev AS z_score
    FROM measurements WINDOW peers AS (PARTITION BY asset_id, measure)
    QUALIFY asset_stddev > 0 AND abs(measured_value - asset_mean) > 3 * asset_stddev
"""

LATE_ARRIVALS = sql.union_entities(
    FACTS,
    lambda entity: f"""
        SELECT id, asset_id, {sql.day()} AS event_date,
               (epoch_us(ingested_at) - epoch_us(timestamp)) // 1000000 AS delay_seconds,
               ({sql.day("ingested_at")} - event_date)::INT AS days_back
        FROM {entity.stored_name}
        WHERE ingested_at > timestamp + INTERVAL 1 HOUR AND event_date >= DATE '2000-01-01'
    """,
)

ASSET_REPORTING_GAPS = f"""
    SELECT asset_id, lag(timestamp) OVER (PARTITION BY asset_id ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM iot_telemetry WHERE {sql.HAS_VALID_TIMESTAMP}
    QUALIFY gap_end > gap_start + INTERVAL 24 HOUR
"""

STUCK_SENSOR_RUNS = """
    SELECT sensor_id, first(id ORDER BY timestamp, id) AS first_id, min(timestamp) AS run_start,
           max(timestamp) AS run_end, count(*) AS reading_count, temperature
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp, id)
                - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY timestamp, id)
                  AS run
        FROM iot_telemetry WHERE temperature IS NOT NULL
    )
    GROUP BY sensor_id, temperature, run HAVING count(*) >= 6
"""

MISSING_LOG_OFFSETS = sql.union_entities(
    ENTITIES,
    lambda entity: f"""
        SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
               count(*) AS message_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
               max(msg_time) AS last_message_at
        FROM (
            SELECT *, msg_offset - lag(msg_offset) OVER arrival AS step FROM {entity.log_name}
            WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset)
        )
        GROUP BY msg_partition""",
)

LOCATION_CONFLICTS = """
    WITH claims(entity, business_key, listed_under, reported_under, timestamp) AS (
        SELECT 'buildings', building_id, d.site_id, r.site_id, timestamp
        FROM iot_telemetry r JOIN buildings d USING (building_id)
        UNION ALL
        SELECT 'assets', asset_id, d.site_id, r.site_id, timestamp
        FROM iot_telemetry r JOIN assets d USING (asset_id)
        UNION ALL
        SELECT 'sensors', sensor_id, d.asset_id, r.asset_id, timestamp
        FROM iot_telemetry r JOIN sensors d USING (sensor_id)
    )
    SELECT * EXCLUDE (timestamp), count(*) AS reading_count, max(timestamp) AS last_seen
    FROM claims WHERE listed_under <> reported_under GROUP BY ALL
"""

DUPLICATE_READINGS = """
    SELECT sensor_id, timestamp, count(*) + 1 AS reading_count, kept_id,
           coalesce(sum(power_consumption), 0)::DOUBLE AS surplus_power
    FROM (SELECT *, max(id) OVER (PARTITION BY sensor_id, timestamp) AS kept_id FROM iot_telemetry)
    WHERE id < kept_id GROUP BY ALL
"""

SPELLING_VARIANTS = r"""
    WITH uses(entity, column_name, spelling, meant, id, asset_id) AS (
        SELECT 'iot_telemetry', 'operating_mode', operating_mode, 'running', id, asset_id
        FROM iot_telemetry
        UNION ALL
        SELECT 'events', 'event_type', event_type, 'Fault', id, asset_id FROM asset_events
        UNION ALL
        SELECT 'events', 'severity', severity, unnest(['High', 'Medium', 'Low']), id, asset_id
        FROM asset_events
    )
    SELECT entity, column_name, spelling, meant, count(*) AS row_count,
           count(DISTINCT asset_id) AS asset_count, min(id) AS first_id
    FROM uses WHERE spelling <> meant AND lower(trim(spelling, e' \t\n\r')) = lower(meant)
    GROUP BY ALL
"""

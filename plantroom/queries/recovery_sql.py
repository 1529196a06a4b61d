"""The results of `plantroom.queries.recovery`, stated in DuckDB's SQL."""

from plantroom.entities import ASSETS, EVENTS, TELEMETRY
from plantroom.queries import shared_sql as sql

_IS_EARLY = "msg_time < TIMESTAMPTZ '2024-04-04 00:00:00+00'"

RESTARTED_ASSET_STREAM = f"""
    SELECT 1 AS run_no, * FROM ({sql.latest_by_arrival(ASSETS, _IS_EARLY)})
    UNION ALL
    SELECT 2, * FROM ({sql.latest_by_arrival(ASSETS)})
"""

EVENTS_FROM_LATEST = sql.latest_by_arrival(
    EVENTS,
    f"""coalesce(m.msg_offset > (
        SELECT max(old.msg_offset) FROM events_cdc old
        WHERE old.msg_partition = m.msg_partition AND old.{_IS_EARLY}), true)""",
)

CRASHED_ENERGY_STREAM = f"""
    SELECT asset_id, {sql.day()} AS day, count(*) AS silver_readings,
           sum(power_consumption)::DOUBLE AS silver_energy,
           count(DISTINCT (site_id, building_id, {sql.hour()})) AS gold_rows,
           sum(power_consumption)::DOUBLE AS gold_energy
    FROM ({sql.latest_by_arrival(TELEMETRY)}) GROUP BY ALL
"""

# Reopening completes the interrupted commit, so events_reopened already reflects the upsert.
INTERRUPTED_EVENT_UPSERT = f"""
    WITH winners AS (
        SELECT id, timestamp, event_type FROM {sql.valid_changes(EVENTS)} WHERE op <> 'd'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
    ),
    versions AS (
        SELECT timestamp, event_type, false AS was_there, true AS is_there FROM winners
        UNION ALL
        SELECT timestamp, event_type, true, id NOT IN (SELECT id FROM winners) FROM asset_events
    )
    SELECT {sql.day()} AS day, count(*) FILTER (was_there) AS events_before,
           count(*) FILTER (is_there) AS events_reopened,
           count(*) FILTER (is_there) AS events_after,
           count(*) FILTER (is_there AND event_type = 'Fault') AS faults_after
    FROM versions GROUP BY ALL
"""

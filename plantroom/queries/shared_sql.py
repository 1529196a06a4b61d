"""DuckDB subqueries shared by the reference SQL modules.

They favour simplicity over performance because they are used to validate the Spark code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql.types import DateType, DecimalType, IntegralType, TimestampType

from plantroom.entities import DIMENSIONS, Entity, Field

HAS_VALID_TIMESTAMP = """(timestamp >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
    AND timestamp <= ingested_at + INTERVAL 5 MINUTE)"""
NEWEST_FIRST = "lsn DESC, msg_offset DESC, msg_partition DESC"

# Recursively follow parent links to pair each asset with itself and all of its ancestors.
ANCESTORS_CTE = """
    WITH RECURSIVE ways_up(asset_id, above, above_parent, hops, path) AS (
        SELECT asset_id, asset_id, parent_asset_id, 0, [asset_id] FROM assets
        UNION ALL
        SELECT w.asset_id, p.asset_id, p.parent_asset_id, hops + 1, [p.asset_id] || path
        FROM ways_up w JOIN assets p ON p.asset_id = w.above_parent
        WHERE NOT list_contains(path, p.asset_id)
    ),
    ends AS (
        SELECT *, coalesce(list_contains(path, above_parent), false) AS loops FROM ways_up
        QUALIFY hops = max(hops) OVER (PARTITION BY asset_id)
    )
"""


def day(timestamp_expr: str = "timestamp") -> str:
    return f"CAST(timezone('UTC', {timestamp_expr}) AS DATE)"


def hour(timestamp_expr: str = "timestamp") -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp_expr})))"


def fields(entity: Entity) -> str:
    return ", ".join(entity.columns)


def union_entities(
    entities: Iterable[Entity], build_query: Callable[[Entity], str]
) -> str:
    return " UNION ALL BY NAME ".join(
        f"(SELECT '{entity.name}' AS entity, * FROM ({build_query(entity)}))"
        for entity in entities
    )


def union_dimensions(build_query: Callable[[Entity], str]) -> str:
    return f"SELECT * EXCLUDE (created_at), created_at FROM ({union_entities(DIMENSIONS, build_query)})"


def _cast_integer(expr: str, target_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {target_type}) END"


def _cast_field(field: Field) -> str:
    column = field.name
    target_type = field.type.simpleString()
    match field.type:
        case IntegralType():
            return _cast_integer(column, target_type)
        case DateType():
            epoch_days = _cast_integer(column, "INT")
            return f"""DATE '1970-01-01'
                + CASE WHEN {epoch_days} BETWEEN -719162 AND 2932896 THEN {epoch_days} END"""
        case TimestampType():
            pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
            return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
                THEN TRY_CAST({column} AS TIMESTAMPTZ) END"""
        case DecimalType():
            pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
            return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
                AND TRY_CAST({column} AS DECIMAL(38, 25)) = TRY_CAST({column} AS {target_type})
                THEN TRY_CAST({column} AS {target_type}) END"""
    return column


def _matching_names(condition: str, names: Iterable[str]) -> str:
    cases = (
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in sorted(names)
    )
    return f"nullif(concat_ws(',', {', '.join(cases)}), '')"


def messages(entity: Entity) -> str:
    """Return SQL for each message's raw text, after image, typed fields, envelope and invalid field names."""
    image_columns = ", ".join(
        f"doc ->> '$.after.{name}' AS {name}" for name in entity.columns
    )
    typed_fields = ", ".join(
        f"'{field.name}': {_cast_field(field)}" for field in entity.fields
    )
    required_columns = [field.name for field in entity.fields if field.required]
    return f"""(
        WITH texts AS (SELECT *, try(decode(msg_value)) AS raw_value FROM {entity.log_name}),
        documents AS (
            SELECT *, CASE WHEN json_valid(raw_value) AND regexp_matches(raw_value, '^\\s*[{{]')
                           THEN raw_value END AS doc
            FROM texts
        ),
        images AS (
            SELECT *, {image_columns}, doc ->> '$.op' AS op,
                   {_cast_integer("(doc ->> '$.source.lsn')")} AS lsn,
                   {_cast_integer("(doc ->> '$.ts_ms')")} AS ts_ms,
                   {_cast_integer("(doc ->> '$.before.id')")} AS before_id
            FROM documents
        ),
        typed_images AS (SELECT *, {{{typed_fields}}} AS typed FROM images)
        SELECT *,
               coalesce({fields(entity)}) IS NOT NULL AS has_image,
               coalesce(op IN ('r', 'c', 'u', 'd') AND lsn IS NOT NULL AND ts_ms IS NOT NULL,
                        false) AS sound,
               {_matching_names("{0} IS NULL", entity.columns)} AS nulls,
               {_matching_names("{0} IS NULL", required_columns)} AS missing,
               {_matching_names("{0} IS NOT NULL AND typed.{0} IS NULL", entity.columns)} AS malformed
        FROM typed_images
    )"""


def images(entity: Entity) -> str:
    return f"SELECT {fields(entity)} FROM {messages(entity)}"


def distinct_images(entity: Entity, condition: str = "nulls IS NULL") -> str:
    return f"SELECT DISTINCT {fields(entity)} FROM {messages(entity)} WHERE {condition}"


def all_versions(entity: Entity, condition: str = "true") -> str:
    """Return SQL for the typed fact rows included in a batch load: every distinct valid version."""
    return f"""SELECT unnest(typed) FROM (
        SELECT DISTINCT {fields(entity)}, typed FROM {messages(entity)}
        WHERE nulls IS NULL AND malformed IS NULL AND {condition}
    )"""


def latest_by_arrival(entity: Entity, condition: str = "true") -> str:
    """Return SQL for the latest valid row per key, matching a stream applied in arrival order."""
    return f"""
        SELECT {"unnest(typed)" if entity.is_fact else fields(entity)} FROM (
            SELECT * FROM {messages(entity)} m
            WHERE nulls IS NULL {"AND malformed IS NULL" if entity.is_fact else ""} AND {condition}
            QUALIFY row_number() OVER (
                PARTITION BY typed.{entity.key} ORDER BY msg_offset DESC, msg_partition DESC) = 1
        )"""


def valid_changes(entity: Entity) -> str:
    return f"""(
        SELECT * REPLACE (CASE WHEN op = 'd' THEN before_id ELSE id END AS id) FROM (
            SELECT unnest(typed), before_id, op, lsn, ts_ms, msg_offset, msg_partition
            FROM {messages(entity)}
            WHERE sound AND CASE WHEN op = 'd' THEN before_id IS NOT NULL
                                 ELSE missing IS NULL AND malformed IS NULL END
        )
    )"""


def surviving_rows(entity: Entity) -> str:
    """Return SQL for the latest valid change per ID, excluding IDs whose latest change is a delete."""
    return f"""SELECT {fields(entity)} FROM {valid_changes(entity)}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1 AND op <> 'd'"""


def merged_rows(entity: Entity) -> str:
    """Return SQL for the stored rows with the change log applied in source order."""
    return f"""({surviving_rows(entity)}) UNION ALL
        SELECT {fields(entity)} FROM {entity.stored_name}
        WHERE id NOT IN (SELECT id FROM {valid_changes(entity)})"""


def hourly_energy(readings_sql: str) -> str:
    return f"""
        SELECT site_id, building_id, asset_id, {hour()} AS hour,
               sum(power_consumption)::DOUBLE AS total_power_consumption
        FROM ({readings_sql}) WHERE power_consumption IS NOT NULL GROUP BY ALL"""


def hourly_environment(readings_sql: str) -> str:
    return f"""
        SELECT site_id, building_id, asset_id, {hour()} AS hour,
               avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
               avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
        FROM ({readings_sql}) GROUP BY ALL"""


def daily_utilization(readings_sql: str) -> str:
    return f"""
        SELECT *, 100 * running_readings / total_readings AS utilization_pct FROM (
            SELECT site_id, building_id, asset_id, {day()} AS day,
                   count(*) FILTER (operating_mode = 'running') AS running_readings,
                   count(*) AS total_readings
            FROM ({readings_sql}) GROUP BY ALL
        )"""


def daily_faults(events_sql: str) -> str:
    return f"""
        SELECT asset_id, {day()} AS day, count(*) AS fault_count,
               count(*) FILTER (severity = 'High') AS high_severity_count,
               count(*) FILTER (severity = 'Medium') AS medium_severity_count,
               count(*) FILTER (severity = 'Low') AS low_severity_count
        FROM ({events_sql}) WHERE event_type = 'Fault' GROUP BY ALL"""


def site_daily_energy(readings_sql: str) -> str:
    return f"""(
        SELECT site_id, {day()} AS day, sum(power_consumption)::DOUBLE AS daily_energy
        FROM ({readings_sql}) WHERE power_consumption IS NOT NULL GROUP BY ALL
    )"""


def energy_spikes(readings_sql: str) -> str:
    return f"""
        SELECT site_id, site_name, day, daily_energy,
               avg(daily_energy) OVER site AS avg_energy,
               stddev_samp(daily_energy) OVER site AS stddev_energy
        FROM {site_daily_energy(readings_sql)} JOIN sites USING (site_id)
        WINDOW site AS (PARTITION BY site_id)
        QUALIFY stddev_energy > 0 AND daily_energy > avg_energy + 2 * stddev_energy
        ORDER BY site_id, day"""


def frequent_faults(events_sql: str, assets_sql: str, today: str) -> str:
    return f"""
        SELECT asset_id, asset_name, count(*) AS total_faults_last_30_days
        FROM ({events_sql}) JOIN ({assets_sql}) USING (asset_id)
        WHERE event_type = 'Fault' AND {day()} >= DATE '{today}' - 30
        GROUP BY ALL HAVING count(*) > 10 ORDER BY count(*) DESC, asset_id"""


def row_counts(tables: Iterable[tuple[str, str, str]]) -> str:
    """Return SQL for the row count of each (layer, table name, query) tuple."""
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
        for layer, name, query in tables
    )

"""The results of `plantroom.queries.upserts`, stated in DuckDB's SQL."""

from plantroom.entities import ASSETS, EVENTS, MEASURES, TELEMETRY, Field
from plantroom.queries import shared_sql as sql

UPSERTED_ASSETS = f"""
    WITH winners AS (
        SELECT {sql.fields(ASSETS)} FROM {sql.valid_changes(ASSETS)} WHERE op <> 'd'
        QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY {sql.NEWEST_FIRST}) = 1
    ),
    stored AS (SELECT {sql.fields(ASSETS)} FROM assets),
    merged AS (FROM winners UNION ALL FROM stored ANTI JOIN winners USING (asset_id))
    SELECT asset_id, id, * EXCLUDE (asset_id, id),
           CASE WHEN asset_id NOT IN (SELECT asset_id FROM stored) THEN 'inserted'
                WHEN asset_id IN (SELECT asset_id FROM (FROM merged EXCEPT FROM stored))
                THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM merged
"""

UPSERTED_TELEMETRY_DATES = f"""
    WITH winners AS (
        SELECT id, {sql.day()} AS new FROM {sql.valid_changes(TELEMETRY)} WHERE op <> 'd'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) = 1
    ),
    sides AS (
        SELECT old, new, unnest(list_distinct([old, new])) AS day
        FROM winners FULL JOIN (SELECT id, {sql.day()} AS old FROM iot_telemetry) USING (id)
    )
    SELECT strftime(day, '%Y%m%d') AS load_date,
           count(*) FILTER (old IS NULL) AS inserted,
           count(*) FILTER (old = new) AS updated,
           count(*) FILTER (new = day AND old <> new) AS moved_in,
           count(*) FILTER (old = day AND old <> new) AS moved_out,
           count(*) FILTER (coalesce(new, old) = day) AS rows_after
    FROM sides WHERE day IS NOT NULL GROUP BY day HAVING count(new) > 0
"""

CURRENT_TELEMETRY = f"SELECT id, * EXCLUDE (id) FROM ({sql.merged_rows(TELEMETRY)})"

CURRENT_DIMENSIONS = sql.union_dimensions(sql.surviving_rows)

CURRENT_FREQUENT_FAULT_ASSETS = sql.frequent_faults(
    sql.merged_rows(EVENTS),
    f"FROM ({sql.merged_rows(ASSETS)}) QUALIFY id = max(id) OVER (PARTITION BY asset_id)",
    "2024-04-08",
)

REFRESHED_HOURLY_ENERGY = f"""
    SELECT site_id, building_id, asset_id, hour,
           CASE WHEN old.total_power_consumption IS NULL THEN 'insert'
                WHEN new.total_power_consumption IS NULL THEN 'delete' ELSE 'update'
           END AS change_type,
           old.total_power_consumption AS old_total, new.total_power_consumption AS new_total
    FROM ({sql.hourly_energy("FROM iot_telemetry")}) old
    FULL JOIN ({sql.hourly_energy(sql.merged_rows(TELEMETRY))}) new
        USING (site_id, building_id, asset_id, hour)
    WHERE old_total IS DISTINCT FROM new_total
"""

ASSET_VERSION_HISTORY = f"""
    WITH changes AS (
        SELECT *, timezone('UTC', epoch_ms(ts_ms)) AS valid_from FROM {sql.valid_changes(ASSETS)}
        QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY msg_offset, msg_partition) = 1
    ),
    periods AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY lsn) AS valid_to FROM changes
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY lsn)::INT AS version_no, asset_id,
           asset_name, asset_type, manufacturer, site_id, parent_asset_id, valid_from, valid_to,
           valid_to IS NULL AS is_current
    FROM periods WHERE op <> 'd'
"""

EVENTS_WITH_ASSET_VERSION = f"""
    WITH changes AS (
        SELECT *, row_number() OVER (ORDER BY {sql.NEWEST_FIRST}) AS age
        FROM {sql.valid_changes(ASSETS)}
    ),
    happened AS ({sql.surviving_rows(EVENTS)}),
    newest AS (
        SELECT e.id AS event, e.timestamp, v.* FROM happened e
        JOIN changes v
          ON v.asset_id = e.asset_id AND v.op <> 'd' AND v.ts_ms * 1000 <= epoch_us(e.timestamp)
        QUALIFY v.age = min(v.age) OVER (PARTITION BY e.id)
    ),
    alive AS (
        FROM newest v WHERE NOT EXISTS (
            FROM changes d WHERE d.op = 'd' AND d.id = v.id AND d.age < v.age
                             AND d.ts_ms * 1000 <= epoch_us(v.timestamp))
    )
    SELECT e.id, e.asset_id, e.timestamp, event_type, asset_name, asset_type, site_id,
           parent_asset_id
    FROM happened e LEFT JOIN alive ON alive.event = e.id
"""


def _decode_base64_decimal(field: Field) -> str:
    hex_digits = f"hex(from_base64({field.name}))"
    unscaled_value = f"""list_reduce([('0x' || d)::INT::HUGEINT FOR d IN string_split({hex_digits}, '')],
        lambda total, d: total * 16 + d, -({hex_digits} >= '8')::HUGEINT)"""
    return f"""'{field.name}': coalesce(
        IF(typed.{field.name} IS NULL AND {field.name} <> '',
           try(({unscaled_value}::BIGINT * {10**-field.type.scale})::VARCHAR), NULL),
        {field.name})"""


def _format_epoch_millis(name: str) -> str:
    return f"""'{name}': IF(regexp_full_match({name}, '[0-9]{{1,13}}'),
        strftime(epoch_ms({name}::BIGINT), '%Y-%m-%dT%H:%M:%S.%fZ'), {name})"""


def _with_log_cte(messages_sql: str, query: str) -> str:
    return f"(WITH {TELEMETRY.log_name} AS ({messages_sql}) FROM {query})"


_POSITION_COLUMNS = "msg_partition, msg_offset"
_OUTPUT_COLUMNS = f"id, timestamp, asset_id, {', '.join(MEASURES)}, ingested_at"
_REPAIR_EXPRESSIONS = [
    _decode_base64_decimal(field)
    for field in TELEMETRY.fields
    if field.name in MEASURES
]
_REPAIR_EXPRESSIONS += map(_format_epoch_millis, ["timestamp", "ingested_at"])

REPAIRED_READINGS = f"""
    WITH valid AS {sql.valid_changes(TELEMETRY)},
    quarantined AS (
        SELECT {_POSITION_COLUMNS}, encode(IF(
            json_type(doc, '$.payload') = 'OBJECT' AND (doc ->> '$.op') IS NULL,
            doc ->> '$.payload', doc
        )) AS msg_value
        FROM {sql.messages(TELEMETRY)} ANTI JOIN valid USING ({_POSITION_COLUMNS})
        WHERE msg_value IS NOT NULL
    ),
    patched AS (
        SELECT {_POSITION_COLUMNS},
               encode(json_merge_patch(doc, to_json({{'after': {{{", ".join(_REPAIR_EXPRESSIONS)}}}}})))
                   AS msg_value
        FROM {_with_log_cte("FROM quarantined", sql.messages(TELEMETRY))}
    ),
    repaired AS {_with_log_cte("FROM patched", sql.valid_changes(TELEMETRY))},
    judged AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {sql.NEWEST_FIRST}) AS age
        FROM (FROM valid UNION ALL FROM repaired)
    )
    SELECT {_POSITION_COLUMNS},
           CASE WHEN age = 1 THEN 'applied' WHEN age > 1 THEN 'superseded' ELSE 'unrepaired' END
               AS outcome,
           {_OUTPUT_COLUMNS}
    FROM quarantined LEFT JOIN judged USING ({_POSITION_COLUMNS})
"""

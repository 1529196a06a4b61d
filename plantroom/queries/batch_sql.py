"""The results of `plantroom.queries.batch`, stated in DuckDB's SQL."""

from plantroom.entities import ASSETS, DIMENSIONS, ENTITIES, EVENTS, TELEMETRY
from plantroom.queries import shared_sql as sql

BRONZE_TELEMETRY = f"SELECT *, '20240408' AS load_date FROM ({sql.images(TELEMETRY)})"
BRONZE_EVENTS = f"SELECT *, '20240408' AS load_date FROM ({sql.images(EVENTS)})"
BRONZE_DIMENSIONS = sql.union_dimensions(sql.images)

SILVER_TELEMETRY = sql.distinct_images(TELEMETRY)
SILVER_EVENTS = sql.distinct_images(EVENTS)
QUARANTINED_TELEMETRY = sql.distinct_images(TELEMETRY, "nulls IS NOT NULL")

GOLD_DIMENSIONS = sql.union_dimensions(sql.distinct_images)
GOLD_HOURLY_ENERGY = sql.hourly_energy(sql.all_versions(TELEMETRY))
GOLD_HOURLY_ENVIRONMENT = sql.hourly_environment(sql.all_versions(TELEMETRY))
GOLD_DAILY_UTILIZATION = sql.daily_utilization(sql.all_versions(TELEMETRY))
GOLD_DAILY_FAULTS = sql.daily_faults(sql.all_versions(EVENTS))

LAKE_ROW_COUNTS = sql.row_counts(
    [
        *(("bronze", e.table, sql.images(e)) for e in ENTITIES),
        *(("silver", e.table, sql.distinct_images(e)) for e in ENTITIES),
        *(
            ("quarantine", e.table, sql.distinct_images(e, "nulls IS NOT NULL"))
            for e in ENTITIES
        ),
        *(("gold", e.table, sql.distinct_images(e)) for e in DIMENSIONS),
        ("gold", "fact_hourly_energy", GOLD_HOURLY_ENERGY),
        ("gold", "fact_hourly_environment", GOLD_HOURLY_ENVIRONMENT),
        ("gold", "fact_daily_utilization", GOLD_DAILY_UTILIZATION),
        ("gold", "fact_daily_faults", GOLD_DAILY_FAULTS),
    ]
)

_EARLY_EVENTS = sql.all_versions(
    EVENTS, "msg_time < TIMESTAMPTZ '2024-04-04 00:00:00+00'"
)
RETRIED_LOAD = f"""
    SELECT '20240404' AS load_date, * FROM ({sql.daily_faults(_EARLY_EVENTS)})
    UNION ALL
    SELECT '20240408', * FROM ({GOLD_DAILY_FAULTS})
"""

INCREMENTAL_EXTRACTS = f"""
    WITH ends AS (
        SELECT msg_partition,
               max(msg_offset) FILTER (msg_time < TIMESTAMPTZ '2024-04-03 00:00:00+00') AS run_1,
               max(msg_offset) FILTER (msg_time < TIMESTAMPTZ '2024-04-06 00:00:00+00') AS run_2
        FROM telemetry_cdc GROUP BY ALL
    )
    SELECT CASE WHEN msg_offset <= run_1 THEN '20240403'
                WHEN msg_offset <= run_2 THEN '20240406' ELSE '20240408' END AS load_date,
           msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) AS message_count, count(*) FILTER (has_image) AS image_count
    FROM {sql.messages(TELEMETRY)} JOIN ends USING (msg_partition)
    GROUP BY ALL
"""


def _energy_after_load(load_date: str, cutoff_condition: str) -> str:
    def build_ingested_cte(log_name: str) -> str:
        return f"""{log_name} AS (
            FROM main.{log_name} QUALIFY msg_offset
                <= max(msg_offset) FILTER ({cutoff_condition}) OVER (PARTITION BY msg_partition))"""

    return f"""(
        WITH {build_ingested_cte(ASSETS.log_name)}, {build_ingested_cte(TELEMETRY.log_name)},
        named AS (
            FROM ({sql.surviving_rows(ASSETS)}) QUALIFY id = max(id) OVER (PARTITION BY asset_id)
        )
        SELECT '{load_date}' AS load_date, asset_id, asset_name,
               sum(total_power_consumption) AS total_energy_consumption, count(hour) AS hourly_rows
        FROM named LEFT JOIN ({sql.hourly_energy(sql.surviving_rows(TELEMETRY))}) USING (asset_id)
        GROUP BY ALL
    )"""


INCREMENTAL_ENERGY_REPORT = " UNION ALL ".join(
    [
        _energy_after_load(
            "20240403", "msg_time < TIMESTAMPTZ '2024-04-03 00:00:00+00'"
        ),
        _energy_after_load(
            "20240406", "msg_time < TIMESTAMPTZ '2024-04-06 00:00:00+00'"
        ),
        _energy_after_load("20240408", "true"),
    ]
)

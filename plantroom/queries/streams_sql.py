"""The results of `plantroom.queries.streams`, stated in DuckDB's SQL."""

from plantroom.entities import DIMENSIONS, ENTITIES, EVENTS, MEASURES, TELEMETRY
from plantroom.queries import shared_sql as sql

_LOAD_DATE = f"strftime({sql.day()}, '%Y%m%d') AS load_date"

GOLD_DIMENSIONS = sql.union_dimensions(
    lambda e: f"SELECT {e.key} AS business_key, * FROM ({sql.latest_by_arrival(e)})"
)

SILVER_TELEMETRY = f"""
    SELECT * REPLACE ({", ".join(f"{name}::DOUBLE AS {name}" for name in MEASURES)}), {_LOAD_DATE}
    FROM ({sql.latest_by_arrival(TELEMETRY)})
"""
SILVER_EVENTS = f"SELECT *, {_LOAD_DATE} FROM ({sql.latest_by_arrival(EVENTS)})"
QUARANTINED_EVENTS = sql.distinct_images(
    EVENTS, "nulls IS NOT NULL OR malformed IS NOT NULL"
)

GOLD_HOURLY_ENERGY = sql.hourly_energy(sql.latest_by_arrival(TELEMETRY))
GOLD_HOURLY_ENVIRONMENT = sql.hourly_environment(sql.latest_by_arrival(TELEMETRY))
GOLD_DAILY_UTILIZATION = sql.daily_utilization(sql.latest_by_arrival(TELEMETRY))
GOLD_DAILY_FAULTS = sql.daily_faults(sql.latest_by_arrival(EVENTS))

LAKE_ROW_COUNTS = sql.row_counts(
    [
        *(("silver", e.table, sql.latest_by_arrival(e)) for e in ENTITIES),
        *(("gold", e.table, sql.latest_by_arrival(e)) for e in DIMENSIONS),
        ("gold", "fact_hourly_energy", GOLD_HOURLY_ENERGY),
        ("gold", "fact_hourly_environment", GOLD_HOURLY_ENVIRONMENT),
        ("gold", "fact_daily_utilization", GOLD_DAILY_UTILIZATION),
        ("gold", "fact_daily_faults", GOLD_DAILY_FAULTS),
    ]
)

BACKFILLED_DAILY_FAULTS = sql.daily_faults(sql.merged_rows(EVENTS))

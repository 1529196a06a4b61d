"""Fault diagnostics: frequency statistics, pre-fault conditions and possible upstream causes."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from plantroom.functions.clock import (
    DAY,
    HOUR,
    has_plausible_timestamp,
    to_micros,
    micros_between,
    seconds_between,
    add_duration,
    time_bucket,
)
from plantroom.functions.measures import ALERT_EVENT_TYPES, is_fault, is_high_severity
from plantroom.operators.hierarchy import find_marked_ancestors
from plantroom.operators.joins import join_asof_max, join_trailing_aggregates
from plantroom.operators.rows import union_all
from plantroom.operators.skew import join_lookup
from plantroom.runtime.scratch import materialize

# Each iteration checks up to 2 ** ANCESTOR_DOUBLING_STEPS faulty ancestors per unresolved fault.
ANCESTOR_DOUBLING_STEPS = 3


def compute_fault_statistics(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute fault counts, mean time between faults and the longest streak of faulty days.

    Returns one row per asset in ``assets``. Events with implausible timestamps are ignored.
    """
    faults = events.filter(is_fault() & has_plausible_timestamp()).select(
        "asset_id",
        time_bucket("timestamp", DAY).alias("day_number"),
        lit(1).alias("fault_count"),
        is_high_severity().cast("int").alias("high_severity_count"),
        col("timestamp").alias("first_fault_at"),
        col("timestamp").alias("last_fault_at"),
    )
    aggregations = [
        F.sum("fault_count").alias("fault_count"),
        F.sum("high_severity_count").alias("high_severity_count"),
        F.min("first_fault_at").alias("first_fault_at"),
        F.max("last_fault_at").alias("last_fault_at"),
    ]
    # Gaps and islands: day number minus rank is constant across consecutive days.
    rank = row_number().over(Window.partitionBy("asset_id").orderBy("day_number"))
    span_hours = micros_between(
        F.min("first_fault_at"), F.max("last_fault_at")
    ) / to_micros(HOUR)
    statistics = (
        faults.groupBy("asset_id", "day_number")
        .agg(*aggregations)
        .withColumn("streak", col("day_number") - rank)
        .groupBy("asset_id", "streak")
        .agg(*aggregations, F.count("*").alias("days"))
        .groupBy("asset_id")
        .agg(
            *aggregations,
            try_divide(span_hours, F.sum("fault_count") - 1).alias(
                "mean_hours_between_faults"
            ),
            F.max("days").cast("int").alias("longest_streak_days"),
        )
    )
    return (
        assets.select("asset_id", "asset_type")
        .join(statistics, "asset_id", "left")
        .fillna(0, ["fault_count", "high_severity_count", "longest_streak_days"])
    )


def get_last_reading_before_fault(
    events: DataFrame, readings: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Join each fault to its asset's latest reading in the ``lookback`` window, or to nulls."""
    measures = ["temperature", "vibration", "power_consumption"]
    reading = struct(
        col("timestamp").alias("reading_time"),
        col("id").alias("reading_id"),
        *measures,
        "operating_mode",
    )
    faults = events.filter(is_fault()).select("event_id", "asset_id", "timestamp")
    matched = join_asof_max(
        faults, readings.withColumn("last", reading), "asset_id", "timestamp", "last"
    )
    is_recent = col("last.reading_time") >= add_duration("timestamp", -lookback)
    return matched.withColumn("last", when(is_recent, col("last"))).select(
        "event_id",
        "asset_id",
        col("timestamp").alias("fault_time"),
        "last.reading_id",
        "last.reading_time",
        *(col(f"last.{measure}").cast("double").alias(measure) for measure in measures),
        "last.operating_mode",
    )


def compute_warning_lead_times(
    events: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Count the faults preceded by a warning or alarm within ``lookback``, per asset with faults.

    Lead time is measured from the latest alert. Events with implausible timestamps are ignored.
    """
    valid_events = events.filter(has_plausible_timestamp())
    alerts = valid_events.filter(col("event_type").isin(*ALERT_EVENT_TYPES))
    matched = join_asof_max(
        valid_events.filter(is_fault()).select("id", "asset_id", "timestamp"),
        alerts.withColumn("notice", struct("timestamp", "id")),
        key="asset_id",
        position="timestamp",
        value="notice",
    )
    is_recent = col("notice.timestamp") >= add_duration("timestamp", -lookback)
    lead_seconds = when(is_recent, seconds_between("notice.timestamp", "timestamp"))
    return matched.groupBy("asset_id").agg(
        F.count("*").alias("fault_count"),
        F.count(lead_seconds).alias("announced_count"),
        avg(lead_seconds).alias("mean_lead_seconds"),
    )


def with_pre_fault_conditions(
    faults: DataFrame, readings: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Add aggregates of the asset's readings in the ``lookback`` window to each distinct fault."""
    aggregations = {
        "readings": (F.sum, lit(1)),
        "peak_vibration": (F.max, col("vibration")),
    }
    averages = {}
    for measure in ("temperature", "power_consumption"):
        aggregations[f"{measure}_sum"] = (F.sum, col(measure))
        aggregations[f"{measure}_count"] = (F.sum, col(measure).isNotNull().cast("int"))
        averages[measure] = try_divide(
            col(f"{measure}_sum").cast("double"), f"{measure}_count"
        )
    return join_trailing_aggregates(
        faults, readings, "asset_id", "timestamp", lookback, aggregations
    ).select(
        *faults.columns,
        coalesce("readings", lit(0)).alias("reading_count"),
        averages["temperature"].alias("avg_temperature"),
        col("peak_vibration").cast("double").alias("max_vibration"),
        averages["power_consumption"].alias("avg_power_consumption"),
    )


def find_upstream_causes(
    events: DataFrame, assets: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Attribute faults to a fault on an upstream asset within the preceding ``lookback`` window.

    The cause is the latest fault on the nearest such ancestor. An as-of join finds it, which avoids
    a many-to-many join between two bursts of faults.
    """
    faults = events.filter(is_fault()).select("id", "event_id", "asset_id", "timestamp")
    matched = join_asof_max(
        _find_nearest_faulty_ancestors(faults, assets, lookback),
        faults.withColumns(
            {
                "ancestor_id": col("asset_id"),
                "cause": struct("timestamp", "id", "event_id"),
            }
        ),
        key="ancestor_id",
        position="timestamp",
        value="cause",
    )
    return matched.select(
        "event_id",
        "asset_id",
        col("cause.event_id").alias("cause_event_id"),
        col("ancestor_id").alias("cause_asset_id"),
        col("hops").cast("int"),
        seconds_between("cause.timestamp", "timestamp").alias("lag_seconds"),
    )


def _find_nearest_faulty_ancestors(
    faults: DataFrame, assets: DataFrame, lookback: timedelta
) -> DataFrame:
    """Find each fault's nearest ``ancestor_id`` with a fault within ``lookback``, and its ``hops``.

    The traversal visits only assets with faults and stops at the first match. Cycles are detected
    with Brent's algorithm: ``landmark`` is advanced after iterations 1, 2, 4, ..., and reaching it
    again indicates a cycle.
    """
    ancestor_paths = find_marked_ancestors(
        assets, faults.select("asset_id").distinct(), ANCESTOR_DOUBLING_STEPS
    )
    ancestor_paths = ancestor_paths.withColumnRenamed("asset_id", "position")
    bucketed_faults = faults.withColumn("period", time_bucket("timestamp", lookback))
    # A lookback window spans two time buckets, so it is enough to check the first fault in the
    # current bucket and the last fault in the previous one.
    bucket_bounds = materialize(
        union_all(
            [
                bucketed_faults.selectExpr("asset_id", "period", "timestamp AS first"),
                bucketed_faults.selectExpr(
                    "asset_id", "period + 1 AS period", "timestamp AS last_before"
                ),
            ]
        )
        .groupBy(col("asset_id").alias("ancestor_id"), "period")
        .agg(F.min("first").alias("first"), F.max("last_before").alias("last_before"))
    )
    window_start = add_duration("timestamp", -lookback)
    is_recent = expr("first <= timestamp") | (col("last_before") >= window_start)
    ancestor_match = when(
        is_recent & expr("ancestor_id != asset_id"), expr("struct(hops, ancestor_id)")
    )

    frontier = bucketed_faults.selectExpr(
        "*", "asset_id AS position", "asset_id AS landmark", "0L AS height"
    )
    results = []
    for iteration in count(1):
        frontier_paths = join_lookup(frontier, ancestor_paths, ["position"], "id")
        candidates = materialize(
            frontier_paths.selectExpr("* EXCEPT (line)", "inline(line)")
        )
        search_state = materialize(
            join_lookup(
                candidates, bucket_bounds, ["ancestor_id", "period"], "id", "left"
            )
            .groupBy(*frontier.columns, "up")
            .agg(
                F.min(ancestor_match).alias("hit"),
                F.max("hops").alias("reach"),
                expr("bool_or(ancestor_id = landmark) AS has_looped"),
            )
        )
        resolved = search_state.filter("hit IS NOT NULL").withColumn(
            "hops", expr("height + hit.hops")
        )
        results.append(resolved.select(*faults.columns, "hit.ancestor_id", "hops"))
        frontier = search_state.filter(
            "hit IS NULL AND up IS NOT NULL AND NOT has_looped"
        ).selectExpr(
            *bucketed_faults.columns,
            "up AS position",
            "up AS landmark" if iteration.bit_count() == 1 else "landmark",
            "height + reach AS height",
        )
        if frontier.isEmpty():
            return union_all(results)

"""Sessionize each asset's events into incidents so that one problem raises one alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, count, count_if, expr

from plantroom.functions.clock import has_plausible_timestamp, add_duration, time_bucket
from plantroom.functions.measures import is_fault, is_high_severity
from plantroom.operators.rows import union_all

SESSION_GAP = timedelta(minutes=30)
COUNT_COLUMNS = ("event_count", "fault_count", "high_severity_count")


def aggregate_event_buckets(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate events with plausible timestamps by asset and time bucket of length ``gap``.

    Events in one bucket are too close together to belong to different incidents. Each asset is
    therefore reduced to one row per bucket, in the incident schema, regardless of event volume.
    """
    return (
        events.filter(has_plausible_timestamp())
        .groupBy("asset_id", time_bucket("timestamp", gap).alias("period"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("event_count"),
            count_if(is_fault()).alias("fault_count"),
            count_if(is_high_severity()).alias("high_severity_count"),
        )
        .drop("period")
    )


def merge_incidents(
    existing: DataFrame, incoming: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge ``incoming`` event buckets into ``existing`` incidents, returning new or changed ones.

    An incident ends when no event follows within ``gap``. ``replaces`` lists the end times of the
    existing incidents that a result supersedes; it is empty for a new incident.
    """
    time_bounds = incoming.groupBy(col("asset_id").alias("reached_asset")).agg(
        add_duration(F.min("started_at"), -gap).alias("reach_from"),
        add_duration(F.max("ended_at"), gap).alias("reach_to"),
    )
    overlaps = expr(
        "asset_id = reached_asset AND ended_at >= reach_from AND started_at <= reach_to"
    )
    candidates = existing.join(time_bounds, overlaps, "left_semi").withColumn(
        "known_end", col("ended_at")
    )

    asset_window = Window.partitionBy("asset_id").orderBy("started_at")
    prev_end = F.max("ended_at").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([candidates, incoming])
        .withColumn("follows_quiet", col("started_at") > add_duration(prev_end, gap))
        .withColumn("incident", count_if("follows_quiet").over(asset_window))
        .groupBy("asset_id", "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            collect_list("known_end").alias("replaces"),
            bool_or(col("known_end").isNull()).alias("has_news"),
        )
        .filter("has_news")
        .drop("incident", "has_news")
    )

"""Approximate metrics from small, mergeable sketches, where exact ones would need all values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    unix_date,
    xxhash64,
)

from plantroom.entities import MEASURES
from plantroom.functions.clock import utc_day
from plantroom.operators.skew import join_group_summary

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# 2 ** HLL_PRECISION registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def measure_percentiles(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Estimate the `PERCENTILES` of each measure per asset type, for known assets only."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    agg_exprs = [
        struct(
            count(measure).alias("value_count"),
            percentile_approx(measure, quantiles, PERCENTILE_ACCURACY).alias("at"),
        ).alias(measure)
        for measure in MEASURES
    ]
    percentile_cols = [
        col("summary.at")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(PERCENTILES)
    ]
    asset_types_df = assets.select("asset_id", "asset_type")
    asset_summary_df = (
        readings.groupBy("asset_id").count().join(asset_types_df, "asset_id")
    )
    return (
        join_group_summary(readings, asset_summary_df, ["asset_id"], "count")
        .withColumns({measure: col(measure).cast("double") for measure in MEASURES})
        .groupBy("asset_type")
        .agg(*agg_exprs)
        .unpivot("asset_type", list(MEASURES), "measure", "summary")
        .select("asset_type", "measure", "summary.value_count", *percentile_cols)
        .filter(col("value_count") > 0)
    )


def reporting_sensors(readings: DataFrame) -> DataFrame:
    """Estimate distinct reporting sensors per site, daily and over a trailing 7-day window.

    The weekly estimate merges seven daily sketches, so readings are scanned once.
    """
    # Hash the id because HLL sketches ignore the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), HLL_PRECISION)
    week_window = (
        Window.partitionBy("site_id").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        readings.groupBy("site_id", utc_day("timestamp").alias("day"))
        .agg(count("*").alias("reading_count"), sketch.alias("sensors"))
        .withColumns(
            {
                "sensors_day": hll_sketch_estimate("sensors"),
                "sensors_week": hll_sketch_estimate(
                    hll_union_agg("sensors").over(week_window)
                ),
            }
        )
        .drop("sensors")
    )

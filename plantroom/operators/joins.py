"""Temporal joins that Spark lacks: as-of joins and trailing-window aggregates.

Both avoid a pairwise range join by unioning the inputs and computing a running aggregate over the
sorted rows. Hot keys are never concentrated in a single task.

Both inputs are scanned more than once, so cache or materialize them if they are expensive.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from plantroom.functions.clock import to_micros, time_bucket
from plantroom.operators.rows import union_all
from plantroom.operators.skew import AggregateFunction, with_running_totals


def join_asof_max(
    probes: DataFrame, candidates: DataFrame, key: str, position: str, value: str
) -> DataFrame:
    """As-of join each probe row to the maximum ``value`` among its matching candidates.

    Both inputs need ``key`` and ``position``. A candidate matches if it has the probe's key and a
    position at or before the probe's. ``value`` is null if there is no match. To get the latest
    candidate, make ``value`` a struct whose first field is the position.
    """
    inputs = [
        probes.withColumn("_is_probe", lit(True)),
        candidates.select(key, position, value),
    ]
    # Nulls sort first, so a candidate precedes a probe at the same position.
    merged = with_running_totals(
        union_all(inputs), [key], [position, "_is_probe"], {value: F.max}
    )
    return merged.filter("_is_probe").select(*probes.columns, value)


def join_trailing_aggregates(
    probes: DataFrame,
    samples: DataFrame,
    key: str,
    time_col: str,
    lookback: timedelta,
    aggregations: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """For each distinct probe row, aggregate its key's samples over a trailing ``lookback`` window.

    Both window bounds are inclusive. ``aggregations`` maps each output column to an aggregate
    function and its input expression. Outputs are null if no samples match. Samples need an ``id``.

    Time is bucketed by ``lookback``, so a window spans the end of one bucket and the start of the
    next. A backward running aggregate covers the first part, and a forward one covers the second.
    """
    partition_cols = [key, "_slot", "_backward"]
    micros = unix_micros(time_col)
    bucket = time_bucket(time_col, lookback)
    is_backward = col("_backward")
    probe_segments = probes.withColumn(
        "_backward", explode(lit([True, False]))
    ).withColumns(
        {
            "_slot": bucket - is_backward.cast("int"),
            "_position": when(is_backward, to_micros(lookback) - micros).otherwise(
                micros
            ),
            "_is_probe": lit(True),
        }
    )
    values = [value.alias(name) for name, (_, value) in aggregations.items()]
    position = when(is_backward, -micros).otherwise(micros).alias("_position")
    matched_samples = (
        samples.withColumn("_slot", bucket)
        .join(probe_segments.select(*partition_cols).distinct(), [key, "_slot"])
        .select(*partition_cols, position, col("id").alias("_sample"), *values)
    )
    agg_funcs = {name: agg_func for name, (agg_func, _) in aggregations.items()}
    merged = union_all([probe_segments, matched_samples])
    return (
        with_running_totals(
            merged, partition_cols, ["_position", "_is_probe"], agg_funcs
        )
        .filter("_is_probe")
        .groupBy(*probes.columns)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )

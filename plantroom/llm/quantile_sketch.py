"""A mergeable quantile sketch, stored as a small table and built with SQL functions only.

Values are counted in logarithmically spaced buckets (Masson et al., "DDSketch", 2019). Sketches
merge by adding their counts, so the result is independent of partitioning and row order, and a
group of any size needs at most a few thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    ln,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.01
# Smaller values, including zero, are clamped to this minimum.
SMALLEST = 1e-9

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of values per group and ``bucket``, ignoring null values."""
    bucket = ceil(
        ln(greatest(value_col, lit(SMALLEST))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.dropna(subset=value_col).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across days or sources."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``size`` and one quantile column per named probability in ``probs``."""
    histogram = sort_array(collect_list(struct("bucket", "count"))).alias("histogram")
    histograms = sketches.groupBy(*keys).agg(F.sum("count").alias("size"), histogram)
    quantile_cols = (_quantile(prob).alias(name) for name, prob in probs.items())
    return histograms.select(*keys, "size", *quantile_cols)


def _quantile(prob: float) -> Column:
    """Return the center of the first bucket whose cumulative count reaches ``prob * size``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = entry.withField("count", acc["count"] + entry["count"])
        return when(acc["count"] < col("size") * prob, updated).otherwise(acc)

    initial = col("histogram")[0].withField("count", lit(0).cast("long"))
    bucket = aggregate("histogram", initial, accumulate)["bucket"]
    return F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) * (1 - RELATIVE_ERROR)

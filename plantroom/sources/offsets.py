"""Per-partition offsets that track a position in a change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

Offsets = Mapping[int, int]


def get_max_offsets(log_df: DataFrame) -> Offsets:
    """Return the maximum offset of each partition. Collects only one row per topic partition."""
    return dict(log_df.groupBy("msg_partition").agg(F.max("msg_offset")).collect())


def parse_offsets(raw_offsets: Mapping[str, int]) -> Offsets:
    """Convert the string keys of offsets loaded from JSON to integer partition ids."""
    return {int(partition): offset for partition, offset in raw_offsets.items()}


def is_after(offsets: Offsets) -> Column:
    """Return a predicate matching messages after ``offsets`` or in partitions it does not list."""
    if not offsets:
        return lit(True)
    offset = col("msg_offset")
    partition = col("msg_partition")
    offset_map = map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))
    is_consumed = (offset <= try_element_at(offset_map, partition)).eqNullSafe(True)
    # Implied by ~is_consumed, but this predicate can be pushed down to skip files.
    pushdown_filter = ~partition.isin(list(offsets)) | (offset > min(offsets.values()))
    return pushdown_filter & ~is_consumed

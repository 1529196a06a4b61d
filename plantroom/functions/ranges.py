"""Compact range predicates that let scans skip files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from plantroom.functions.clock import HOUR, to_micros

MAX_RANGES = 16

Range = tuple[int, int]


def coalesce_ranges(
    ranges: Iterable[Range], max_ranges: int = MAX_RANGES
) -> list[Range]:
    """Merge inclusive ranges into at most ``max_ranges``, preserving only the widest gaps."""
    sorted_ranges = sorted(ranges)
    if not sorted_ranges:
        return []
    gaps, max_end = [], sorted_ranges[0][1]
    for low, high in sorted_ranges:
        if low > max_end + 1:
            gaps.append((max_end, low))
        max_end = max(max_end, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        sorted_ranges[0][0],
        *(end for gap in widest_gaps for end in gap),
        max_end,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(
    column: str, ranges: Iterable[Range], cast_func: str = "bigint"
) -> Column:
    """Build a predicate covering the inclusive ranges. It may also match values between them.

    ``cast_func`` names the SQL function applied to each bound.
    """
    predicates = (
        f"{column} >= {cast_func}({low}) AND {column} <= {cast_func}({high})"
        for low, high in coalesce_ranges(ranges)
    )
    return expr(" OR ".join(predicates) or "false")


def in_hours(timestamp_col: str, hours: Iterable[int]) -> Column:
    """Build a predicate covering the given epoch hours. It may also match times between them."""
    ranges = (
        (hour * to_micros(HOUR), (hour + 1) * to_micros(HOUR) - 1) for hour in hours
    )
    return in_ranges(timestamp_col, ranges, "timestamp_micros")

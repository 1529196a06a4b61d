"""Gold-layer aggregate tables and their source facts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plantroom.entities import ENVIRONMENT_MEASURES, EVENTS, TELEMETRY, Entity
from plantroom.functions.clock import date_partition_value, utc_hour
from plantroom.functions.ranges import in_hours
from plantroom.lake.folders import GOLD, Lake
from plantroom.lake.keyed import ChangeScope
from plantroom.lake.layouts import (
    LOAD_DATE,
    TimestampPartitionScheme,
    DatePartitionScheme,
    PartitionScheme,
)
from plantroom.lake.partitioned import PartitionedTable
from plantroom.lake.segmented import SegmentedTable
from plantroom.operators import metrics, rollups
from plantroom.operators.metrics import LOCATION_KEYS
from plantroom.runtime.scratch import cached

BY_HOUR = TimestampPartitionScheme("hour")


@dataclass(frozen=True)
class Aggregate:
    """A gold table computed from the ``inputs`` columns of typed facts.

    Each row depends on a single value of the ``subject`` column and a single date (or hour, for
    hourly tables), so each such group can be recomputed independently. Files are sorted by
    ``subject`` and time to enable data skipping on lookups.
    """

    name: str
    compute: Callable[[DataFrame], DataFrame]
    inputs: tuple[str, ...]
    layout: PartitionScheme
    schema: str
    subject: str = "asset_id"

    @property
    def order(self) -> list[str]:
        return [self.subject, "hour" if self.layout == BY_HOUR else "day"]

    def table(self, lake: Lake) -> PartitionedTable:
        return lake.table(GOLD, self.name, self.schema)

    def read(self, lake: Lake, dates: Collection[str] | None = None) -> DataFrame:
        return self.table(lake).read(dates).drop(LOAD_DATE)

    def between(
        self, lake: Lake, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read an inclusive range of event dates, pruning all other partitions."""
        in_date_range = col(LOAD_DATE).between(
            date_partition_value(lit(start_date)), date_partition_value(lit(end_date))
        )
        return self.table(lake).read().filter(in_date_range).drop(LOAD_DATE)

    def history(
        self,
        lake: Lake,
        subject_id: str,
        period: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Read an hourly table's rows for ``subject_id``, optionally within [start, end)."""
        if period is None:
            return self.read(lake).filter(col(self.subject) == subject_id)
        start, end = (bound.astimezone(timezone.utc) for bound in period)
        df = self.between(lake, start.date(), (end - timedelta(microseconds=1)).date())
        in_period = (col("hour") >= lit(start)) & (col("hour") < lit(end))
        return df.filter((col(self.subject) == subject_id) & in_period)

    def rebuild(
        self, lake: Lake, facts_df: DataFrame, dates: Collection[str] | None = None
    ) -> None:
        """Recompute the given event dates (default: all) from the complete facts for those dates."""
        self._segments(lake).replace(self.layout.assign(self.compute(facts_df)), dates)

    def revise(self, lake: Lake, facts_df: DataFrame, scope: ChangeScope) -> None:
        """Recompute the groups affected by a change, given all facts for their dates.

        Dense changes affect most segments anyway, so their dates are recomputed in one pass.
        Otherwise the planner pushes the semi join below the aggregation if the group keys are small
        enough to broadcast, or else aggregates first. A high-volume asset's facts are never shuffled.
        """
        if scope.is_dense:
            aggregated_df = self.layout.assign(self.compute(facts_df))
            self._segments(lake).replace(aggregated_df, scope.partitions, ranged=False)
            return
        group_keys = [col(LOAD_DATE), col(self.subject)]
        if self.layout == BY_HOUR:
            facts_df = facts_df.filter(in_hours("timestamp", scope.hours))
            group_keys.append(utc_hour("timestamp").alias("hour"))
        with cached(scope.places.select(*group_keys).distinct()) as groups_df:
            aggregated_df = self.layout.assign(self.compute(facts_df)).join(
                groups_df, groups_df.columns, "left_semi"
            )
            self._segments(lake).replace_groups(
                groups_df, aggregated_df, scope.partitions
            )

    def _segments(self, lake: Lake) -> SegmentedTable:
        return lake.segmented(GOLD, self.name, self.schema, self.order)


_LOCATION_COLUMNS = "site_id string, building_id string, asset_id string"

HOURLY_ENERGY = Aggregate(
    "fact_hourly_energy",
    metrics.hourly_energy,
    (*LOCATION_KEYS, "timestamp", "power_consumption"),
    BY_HOUR,
    f"{_LOCATION_COLUMNS}, hour timestamp, total_power_consumption double",
)
HOURLY_ENVIRONMENT = Aggregate(
    "fact_hourly_environment",
    metrics.hourly_environment,
    (*LOCATION_KEYS, "timestamp", *ENVIRONMENT_MEASURES),
    BY_HOUR,
    f"{_LOCATION_COLUMNS}, hour timestamp, avg_temperature double, avg_humidity double,"
    " avg_pressure double, avg_vibration double",
)
DAILY_UTILIZATION = Aggregate(
    "fact_daily_utilization",
    metrics.daily_utilization,
    (*LOCATION_KEYS, "timestamp", "operating_mode"),
    DatePartitionScheme(),
    f"{_LOCATION_COLUMNS}, day date, running_readings bigint, total_readings bigint,"
    " utilization_pct double",
)
DAILY_FAULTS = Aggregate(
    "fact_daily_faults",
    metrics.daily_faults,
    ("asset_id", "timestamp", "event_type", "severity"),
    DatePartitionScheme(),
    "asset_id string, day date, fault_count bigint, high_severity_count bigint,"
    " medium_severity_count bigint, low_severity_count bigint",
)
SITE_DAILY_ENERGY = Aggregate(
    "fact_site_daily_energy",
    metrics.site_daily_energy,
    ("site_id", "timestamp", "power_consumption"),
    DatePartitionScheme(),
    "site_id string, day date, daily_energy double",
    subject="site_id",
)

_LEVEL_COLUMNS = "rollup_level string, site_id string, building_id string"

ENERGY_ROLLUP = Aggregate(
    "fact_energy_rollup",
    rollups.energy_rollup,
    HOURLY_ENERGY.inputs,
    DatePartitionScheme(),
    f"{_LEVEL_COLUMNS}, asset_id string, day date, total_power_consumption double,"
    " reading_count bigint, peak_hourly_consumption double",
    subject="site_id",
)
ENVIRONMENT_ROLLUP = Aggregate(
    "fact_environment_rollup",
    rollups.environment_rollup,
    HOURLY_ENVIRONMENT.inputs,
    BY_HOUR,
    f"{_LEVEL_COLUMNS}, hour timestamp, reading_count bigint, avg_temperature double,"
    " avg_humidity double, avg_pressure double, avg_vibration double",
    subject="site_id",
)
UTILIZATION_ROLLUP = Aggregate(
    "fact_utilization_rollup",
    lambda readings_df: rollups.utilization_rollup(
        metrics.daily_utilization(readings_df)
    ),
    DAILY_UTILIZATION.inputs,
    DatePartitionScheme(),
    f"{_LEVEL_COLUMNS}, day date, running_readings bigint, total_readings bigint,"
    " utilization_pct double, reporting_assets bigint",
    subject="site_id",
)

_STANDARD_AGGREGATES = {
    TELEMETRY: (HOURLY_ENERGY, HOURLY_ENVIRONMENT, DAILY_UTILIZATION),
    EVENTS: (DAILY_FAULTS,),
}
_ROLLUP_AGGREGATES = {
    TELEMETRY: (ENERGY_ROLLUP, ENVIRONMENT_ROLLUP, UTILIZATION_ROLLUP)
}


def get_standard_aggregates(
    entity: Entity, with_rollups: bool = False
) -> tuple[Aggregate, ...]:
    """Return the default aggregates for an entity. Dimensions have none."""
    return _STANDARD_AGGREGATES.get(entity, ()) + (
        _ROLLUP_AGGREGATES.get(entity, ()) if with_rollups else ()
    )

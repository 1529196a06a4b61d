"""Incrementally update one gold table from a change log, without maintaining a silver table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plantroom.lake.folders import Lake
from plantroom.lake.layouts import TimestampPartitionScheme
from plantroom.operators.changes import DELETED, VERSION, merge_changes
from plantroom.operators.rows import get_latest_per_key
from plantroom.plans.gold import Aggregate
from plantroom.runtime.scratch import materialize


@dataclass(frozen=True)
class AggregateCorrection:
    """An aggregate's affected ``dates``, and their ``facts`` after changes are merged."""

    aggregate: Aggregate
    dates: list[str]
    facts: DataFrame

    @classmethod
    def prepare(
        cls, aggregate: Aggregate, history: DataFrame, changes: DataFrame
    ) -> AggregateCorrection:
        """Find the affected dates and merge ``changes`` into the existing facts for those dates.

        A date is affected if an upserted row falls on it, or an updated or deleted fact did.
        """
        columns = ["id", *aggregate.inputs]
        partition_date = TimestampPartitionScheme("timestamp").label().alias("date")
        latest_df = materialize(
            get_latest_per_key(changes, ["id"], [VERSION]).select(*columns, DELETED)
        )
        existing_df = history.select(*columns, lit(False).alias(DELETED))
        affected_df = existing_df.join(latest_df, "id", "left_semi").unionByName(
            latest_df.filter(~col(DELETED))
        )
        dates = sorted(
            row.date for row in affected_df.select(partition_date).distinct().collect()
        )
        facts_df = merge_changes(
            existing_df.filter(partition_date.isin(dates)), latest_df, "id"
        ).filter(~col(DELETED))
        return cls(aggregate, dates, facts_df)

    def apply(self, lake: Lake) -> None:
        """Overwrite only the affected date partitions, removing any groups that are now empty."""
        if self.dates:
            self.aggregate.rebuild(lake, self.facts, self.dates)

"""Partitioning schemes for lake tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from plantroom.functions.clock import date_partition_value, utc_day

LOAD_DATE = "load_date"
BATCH_ID = "batch_id"


def with_batch_id(df: DataFrame, batch_id: int | str) -> DataFrame:
    """Add a batch ID column so rewriting a batch replaces its rows instead of duplicating them."""
    return df.withColumn(BATCH_ID, lit(str(batch_id)))


class PartitionScheme(ABC):
    """Base class for deriving each row's partition value, stored in the column named `column`."""

    column: ClassVar[str] = LOAD_DATE

    @abstractmethod
    def label(self) -> Column:
        """Return the expression for a row's partition value."""

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.label())


@dataclass(frozen=True)
class DatePartitionScheme(PartitionScheme):
    """One partition per value of a date column."""

    day: str = "day"

    def label(self) -> Column:
        return date_partition_value(self.day)


@dataclass(frozen=True)
class TimestampPartitionScheme(PartitionScheme):
    """One partition per UTC date of a timestamp column."""

    instant: str

    def label(self) -> Column:
        return date_partition_value(utc_day(self.instant))


@dataclass(frozen=True)
class SinglePartitionScheme(PartitionScheme):
    """A single partition, for tables with no date column to partition by."""

    column: ClassVar[str] = "part"
    only_label: ClassVar[str] = "all"

    def label(self) -> Column:
        return lit(self.only_label)

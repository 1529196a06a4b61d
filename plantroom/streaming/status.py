"""A live table of each asset's latest reading and whether the asset has stopped reporting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plantroom.functions.clock import DAY, has_plausible_timestamp, to_micros
from plantroom.lake.folders import GOLD, Lake
from plantroom.lake.layouts import SinglePartitionScheme
from plantroom.lake.segmented import SegmentedTable
from plantroom.operators.rows import create_empty_df, union_all
from plantroom.runtime.scratch import cached
from plantroom.streaming.ingest import start_stream

TABLE = "asset_status"
_LAYOUT = SinglePartitionScheme()
_SCHEMA = (
    "asset_id string, last_reported_at timestamp, last_operating_mode string,"
    " last_power_consumption double, is_silent boolean"
)


@dataclass(frozen=True)
class AssetStatus:
    """One status row per listed asset. Each micro-batch upserts assets that reported or timed out.

    Spark's state store keeps one reading per asset, so state survives a restart and a late reading
    never replaces a newer one. Timeouts use the latest ingestion time seen, not the wall clock, so
    a replay produces the same result as the live run. The asset list is read at each start,
    and a newly added asset is marked ``is_silent`` until its next reading.
    """

    lake: Lake
    assets: DataFrame
    silence: timedelta = DAY

    def start(self, readings_df: DataFrame, continuous: bool = False) -> StreamingQuery:
        self._follow_asset_list()
        reading = struct("timestamp", "id", "operating_mode", "power_consumption")
        # Also emit each reading under a null key, whose state tracks the global max ingestion time.
        group_key = explode(array("asset_id", lit(None)))
        state_df = (
            readings_df.withColumn("asset_id", group_key)
            .groupBy("asset_id")
            .agg(
                F.max(when(has_plausible_timestamp(), reading)).alias("last"),
                F.max(unix_micros("ingested_at")).alias("arrival"),
            )
        )
        checkpoint = self.lake.checkpoint(TABLE)
        return start_stream(
            state_df, self._publish, checkpoint, continuous, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._table.schema.names)

    @property
    def _table(self) -> SegmentedTable:
        return self.lake.segmented(GOLD, TABLE, _SCHEMA, ["asset_id"], _LAYOUT.column)

    def _follow_asset_list(self) -> None:
        self._table.recover()
        source_df = self.assets.select("asset_id")
        stored_df = self.read().select("asset_id")
        added_df = source_df.subtract(stored_df)
        empty_df = create_empty_df(self.lake.spark, self._table.schema)
        status_df = union_all([empty_df, added_df.withColumn("is_silent", lit(True))])
        self._replace(added_df.union(stored_df.subtract(source_df)), status_df)

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            if (
                max_ingested_micros := updates_df.agg(F.max("arrival")).first()[0]
            ) is None:
                return
            self._table.recover()
            cutoff = timestamp_micros(
                lit(max_ingested_micros - to_micros(self.silence))
            )
            is_stale = col("last_reported_at") < cutoff
            reported_df = updates_df.join(self.assets, "asset_id", "left_semi").select(
                "asset_id",
                col("last.timestamp").alias("last_reported_at"),
                col("last.operating_mode").alias("last_operating_mode"),
                col("last.power_consumption")
                .cast("double")
                .alias("last_power_consumption"),
            )
            newly_stale_df = self.read().filter(~col("is_silent") & is_stale)
            affected_df = union_all(
                [reported_df, newly_stale_df.join(reported_df, "asset_id", "left_anti")]
            )
            self._replace(
                affected_df,
                affected_df.withColumn("is_silent", coalesce(is_stale, lit(True))),
            )

    def _replace(self, assets_df: DataFrame, status_df: DataFrame) -> None:
        keys_df = _LAYOUT.assign(assets_df.select("asset_id"))
        self._table.replace_groups(
            keys_df, _LAYOUT.assign(status_df), [_LAYOUT.only_label]
        )

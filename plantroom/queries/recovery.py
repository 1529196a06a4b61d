"""Recovery scenarios on the stored change logs: stream restart, late start and partial failure."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from plantroom.entities import ASSETS, EVENTS, TELEMETRY
from plantroom.functions.clock import utc_day
from plantroom.lake.folders import GOLD, Lake
from plantroom.lake.segmented import SegmentedTable
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER, get_latest_upserts
from plantroom.operators.reconciliation import reconcile_silver_and_gold
from plantroom.operators.rows import union_all
from plantroom.plans.current import DimensionTables, FactTables, SilverTables
from plantroom.plans.gold import DAILY_FAULTS, HOURLY_ENERGY
from plantroom.runtime.scratch import materialize, make_scratch_folder
from plantroom.sources import offsets
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.replay import create_replay_log
from plantroom.sources.tables import read_stored_table
from plantroom.streaming.ingest import ingest_available

MIDWEEK = datetime(2024, 4, 4, tzinfo=timezone.utc)


def restarted_asset_stream(
    spark: SparkSession, folder: str, stop: datetime = MIDWEEK
) -> DataFrame:
    """Snapshot the gold assets after the stream stops at ``stop`` and again after it resumes.

    ``run_no`` identifies the snapshot. The second must match the result of an uninterrupted stream.
    """
    lake = Lake.fresh(spark)
    source = ParquetChangeLog(make_scratch_folder(spark))
    log_df = ParquetChangeLog(folder).read(spark, ASSETS)
    snapshots = lake.table(
        GOLD, f"{ASSETS.table}_snapshots", ASSETS.text_schema, "run_no"
    )
    is_before_stop = col("msg_time") < lit(stop)
    for run_no, run_filter in enumerate([is_before_stop, ~is_before_stop], start=1):
        source.append(ASSETS, log_df.filter(run_filter))
        tables = DimensionTables(lake, ASSETS, ARRIVAL_ORDER)
        ingest_available(source, tables)
        snapshots.write_partition(tables.gold(), str(run_no))
    return snapshots.read().select(col("run_no").cast("int"), *ASSETS.columns)


def events_from_latest(
    spark: SparkSession, folder: str, start: datetime = MIDWEEK
) -> DataFrame:
    """Return the silver events of a stream started from the latest offsets as of ``start``.

    The stream restarts after two days and at the end of the log, keeping its initial offsets.
    """
    log_df = ParquetChangeLog(folder).read(spark, EVENTS)
    is_new = offsets.is_after(
        offsets.get_max_offsets(log_df.filter(col("msg_time") < lit(start)))
    )
    source = ParquetChangeLog(make_scratch_folder(spark), starting="latest")
    tables = SilverTables(Lake.fresh(spark), EVENTS, ARRIVAL_ORDER)
    is_before_restart = col("msg_time") < lit(start + timedelta(days=2))
    for run_filter in (
        ~is_new,
        is_new & is_before_restart,
        is_new & ~is_before_restart,
    ):
        source.append(EVENTS, log_df.filter(run_filter))
        ingest_available(source, tables)
    return tables.rows()


class _FailOnceTables(FactTables):
    """Fact tables whose second micro-batch fails once, between the silver and gold writes."""

    has_failed = False

    def apply(self, screened_df: DataFrame, batch_id: int | str) -> None:
        if batch_id == 1 and not self.has_failed:
            self.update_silver(screened_df, batch_id)
            self.has_failed = True
            raise RuntimeError(
                "recovery drill: failing on purpose between silver and gold"
            )
        super().apply(screened_df, batch_id)


def crashed_energy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile silver and gold per asset and day after a crash between their writes and a restart.

    The energy totals match if the replay has repaired every date in the failed micro-batch.
    """
    source = create_replay_log(spark, folder, TELEMETRY)
    tables = _FailOnceTables(
        Lake.fresh(spark), TELEMETRY, ARRIVAL_ORDER, [HOURLY_ENERGY]
    )
    try:
        ingest_available(source, tables)
    except StreamingQueryException:
        if not tables.has_failed:
            raise
        ingest_available(source, tables)
    return reconcile_silver_and_gold(tables.rows(), HOURLY_ENERGY.read(tables.lake))


class _InjectedFailure(RuntimeError):
    """Raised to simulate a failure in a recovery scenario."""


class _FailingCommitStore(SegmentedTable):
    """A table whose commits always fail after their first change to the stored files."""

    def _rewrite(self, staging_path: str, folders: list[str]) -> None:
        # Worst case: fail after deleting a segment's old files but before adding the new ones.
        self._folders.empty_folder(folders[0])
        raise _InjectedFailure

    def _add_new_files(self, staging_path: str, new_paths: list[str]) -> None:
        super()._add_new_files(staging_path, new_paths[:1])
        raise _InjectedFailure


def interrupted_event_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per day before an upsert, after recovering its failed commit, and after a retry.

    Reopening the table completes the commit from its staged files, so no row is lost or duplicated.
    """
    lake = Lake.fresh(spark)
    log_df = ParquetChangeLog(folder).read(spark, EVENTS)
    upserts_df = materialize(
        get_latest_upserts(SOURCE_ORDER.changes(log_df, EVENTS), "id")
    )
    failing_tables, reopened_tables = (
        FactTables(lake, EVENTS, SOURCE_ORDER, [DAILY_FAULTS]) for _ in range(2)
    )

    def count_daily_events(column: str) -> DataFrame:
        events_by_day = reopened_tables.rows().groupBy(
            utc_day("timestamp").alias("day")
        )
        return materialize(events_by_day.agg(count("*").alias(column)))

    failing_tables.backfill(read_stored_table(spark, folder, EVENTS))
    counts = [count_daily_events("events_before")]
    original_store = failing_tables.silver.store
    failing_tables.silver.store = _FailingCommitStore(
        spark, original_store.path, original_store.schema, original_store.order
    )
    with suppress(_InjectedFailure):
        failing_tables.apply_changes(upserts_df)
    reopened_tables.silver.recover()
    counts.append(count_daily_events("events_reopened"))
    reopened_tables.apply_changes(upserts_df)
    faults_df = DAILY_FAULTS.read(lake).selectExpr("day", "fault_count AS faults_after")
    combined_df = union_all([*counts, count_daily_events("events_after"), faults_df])
    totals = (
        zeroifnull(F.sum(column)).alias(column) for column in combined_df.columns[1:]
    )
    return combined_df.groupBy("day").agg(*totals)

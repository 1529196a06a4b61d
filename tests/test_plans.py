"""Tests for query plan scalability: scan pruning, early aggregation and bounded broadcasts."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from plantroom.entities import EVENTS, TELEMETRY
from plantroom.operators import metrics
from plantroom.operators.changes import ARRIVAL_ORDER, SOURCE_ORDER, deduplicate_changes
from plantroom.operators.quality import get_valid_rows
from plantroom.plans.gold import HOURLY_ENERGY
from plantroom.queries import faults, quality, reports, rollups, upserts
from plantroom.sources.logs import ParquetChangeLog
from plantroom.sources.tables import read_stored_table
from tests.builders import list_data_files
from tests.plans import assert_scalable, get_physical_plan


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(9)
    ranked_df = df.select(row_number().over(Window.orderBy(-df.id)))
    for unscalable_df in (df.crossJoin(df), ranked_df):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)


def test_daily_faults_uses_predicate_pushdown_and_column_pruning(spark, sample_folder):
    plan = get_physical_plan(
        metrics.daily_faults(read_stored_table(spark, sample_folder, EVENTS))
    )
    assert "EqualTo(event_type,Fault)" in plan
    assert (
        "struct<timestamp:timestamp,asset_id:string,event_type:string,severity:string>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_incremental_read_pushes_down_offset_filter(spark, sample_folder, capsys):
    ParquetChangeLog(sample_folder).read(spark, EVENTS, after={0: 70, 1: 50}).explain(
        "formatted"
    )
    assert "GreaterThan(msg_offset,50)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "rule", [ARRIVAL_ORDER, SOURCE_ORDER], ids=["arrival", "source"]
)
def test_messages_are_parsed_once_and_partially_deduplicated_before_shuffle(
    spark, sample_folder, rule
):
    validated_df = rule.screen(
        ParquetChangeLog(sample_folder).read(spark, TELEMETRY), TELEMETRY
    )
    plan = get_physical_plan(get_valid_rows(deduplicate_changes(validated_df, "id")))
    assert plan.count("from_json(StructField(content") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.usefixtures("large_tables")
def test_readings_are_aggregated_before_joining_assets(spark, sample_folder):
    plan = get_physical_plan(reports.silent_assets(spark, sample_folder))
    assert plan.index("Join") < plan.index("partial_max") and "Broadcast" not in plan


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    "query", [quality.outlier_readings, rollups.measure_percentiles]
)
def test_only_bounded_skewed_key_list_is_broadcast(spark, sample_folder, query):
    broadcast_plans = re.findall(
        r"BroadcastExchange .*\n(.*\n.*)",
        get_physical_plan(query(spark, sample_folder)),
    )
    assert broadcast_plans and all(
        "TakeOrderedAndProject(limit=10000" in plan for plan in broadcast_plans
    )


def test_ordering_readings_uses_one_shuffle_without_skewed_keys(spark, sample_folder):
    assert (
        get_physical_plan(faults.fault_last_reading(spark, sample_folder)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "first_date"),
    [
        (reports.frequent_fault_assets, 20240302),
        (upserts.current_frequent_fault_assets, 20240309),
    ],
)
def test_recent_fault_queries_prune_old_partitions(
    spark, odd_folder, capsys, query, first_date
):
    query(spark, odd_folder).explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*load_date#\d+ >= {first_date}", capsys.readouterr().out
    )


def test_lookup_prunes_partitions_and_pushes_asset_filter_to_sorted_files(
    lake, odd_folder, capsys
):
    HOURLY_ENERGY.rebuild(lake, read_stored_table(lake.spark, odd_folder, TELEMETRY))
    for name in list_data_files(lake.root):
        keys = pq.read_table(f"{lake.root}/{name}", columns=["asset_id", "hour"])
        assert keys == keys.sort_by([("asset_id", "ascending"), ("hour", "ascending")])
    HOURLY_ENERGY.history(lake, *reports.LOOKUPS[1]).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*>= 20240318.*<= 20240324", plan)
    assert "EqualTo(asset_id,AS-0000004)" in plan

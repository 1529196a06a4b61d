"""Compare every query that has a SQL equivalent against DuckDB results on the same tables."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plantroom.queries.catalog import all_queries
from tests.comparison import assert_matches_sql
from tests.plans import assert_scalable, enable_write_plan_checks
from tests.small_limits import patch_skewed_key_limit

# Per-stage overhead dominates query time on small tables, so run several queries concurrently.
MAX_CONCURRENT_QUERIES = 4

ORDERED_QUERIES = {
    "reports.top_energy_assets",
    "reports.site_average_daily_energy",
    "reports.site_energy_spikes",
    "reports.frequent_fault_assets",
    "reports.silent_assets",
    "reports.building_hourly_utilization",
    "upserts.current_frequent_fault_assets",
    "hierarchy.asset_parent_child",
}
# These queries are covered by separate accuracy or invariant tests.
QUERIES_WITHOUT_SQL = {
    "models.asset_usage_clusters",
    "models.fault_risk_scores",
    "models.joint_reading_anomalies",
    "models.running_predictions",
    "models.site_energy_forecast",
    "rollups.measure_percentiles",
    "rollups.reporting_sensors",
    "streams.limited_backlog",
}


def get_reference_sql(name: str) -> str:
    """Return the reference SQL for query ``x.f``, defined as constant ``F`` in module ``x_sql``."""
    module_name, function_name = name.split(".")
    return getattr(
        importlib.import_module(f"plantroom.queries.{module_name}_sql"),
        function_name.upper(),
    )


def compare(spark, name: str, folder: str) -> None:
    actual_df = all_queries()[name](spark, folder)
    assert_scalable(actual_df)
    assert_matches_sql(
        actual_df, get_reference_sql(name), folder, ordered=name in ORDERED_QUERIES
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Submit comparisons for all selected queries on one dataset and yield futures by query name."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "odd":
            patch_skewed_key_limit(patch)
            enable_write_plan_checks(patch)
        pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
        yield {
            name: pool.submit(compare, spark, name, folder) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

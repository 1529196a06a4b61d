"""Tests for models and sketches: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from plantroom.entities import ASSETS, EVENTS, MEASURES, TELEMETRY
from plantroom.models import joint_anomalies
from plantroom.models.energy_forecast import forecast_site_energy
from plantroom.models.fault_risk import predict_fault_risk
from plantroom.models.operating_mode import classify_running
from plantroom.models.usage_clusters import SHARES, cluster_usage_profiles
from plantroom.queries import models, rollups
from plantroom.sources.tables import read_stored_tables, read_stored_table
from tests.builders import asset, at, frame, reading, collect_sorted_tuples
from tests.comparison import run_sql


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_scores(left_df, right_df, key_col, score_col):
    left_scores, right_scores = (
        df.toPandas().set_index(key_col)[score_col].sort_index()
        for df in (left_df, right_df)
    )
    assert len(left_scores) > 0 and left_scores.between(0, 1).all()
    pd.testing.assert_series_equal(left_scores, right_scores, atol=1e-6)


def test_forecast_outperforms_mean_baseline_on_holdout_week(spark, large_sample_folder):
    forecast = models.site_energy_forecast(spark, large_sample_folder).toPandas()
    assert (forecast.groupby("site_id").size() == 7).all() and (
        forecast.forecast_energy >= 0
    ).all()
    predictions = forecast[["forecast_energy", "baseline_energy"]]
    errors = predictions.sub(forecast.actual_energy, axis=0).abs().sum()
    assert errors.forecast_energy < 0.9 * errors.baseline_energy


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(28)]
    energy_by_day = {day: 10.0 if day.weekday() < 5 else 2.0 for day in days}
    energy_by_day |= {days[3]: 500.0, days[21]: 900.0}
    rows = [
        {"site_id": "S1", "day": day, "daily_energy": value}
        for day, value in energy_by_day.items()
    ]
    rows.append({"site_id": "too new", "day": days[20], "daily_energy": 1.0})
    daily_df = frame(spark, "site_id string, day date, daily_energy double", rows)
    forecast = (
        forecast_site_energy(daily_df, days[0], days[20]).orderBy("day").toPandas()
    )
    assert list(forecast.forecast_energy) == pytest.approx([10] * 5 + [2] * 2)


def test_fault_risk_exceeds_auc_threshold_on_holdout_days(spark, large_sample_folder):
    predictions = models.fault_risk_scores(spark, large_sample_folder).toPandas()
    assert compute_roc_auc(predictions.risk, predictions.fault_next_day) > 0.70


def test_fault_risk_has_no_future_data_leakage(spark, odd_folder):
    scoring_date = date(2024, 3, 28)
    full_tables = read_stored_tables(spark, odd_folder, TELEMETRY, EVENTS)
    as_of_tables = [
        df.where(to_date("timestamp") <= scoring_date) for df in full_tables
    ]
    score_dfs = [
        predict_fault_risk(*tables, scoring_date, scoring_date)
        for tables in (full_tables, as_of_tables)
    ]
    assert_same_scores(*score_dfs, "asset_id", "risk")


def test_running_classifier_is_accurate_on_holdout_readings(spark, large_sample_folder):
    predictions = models.running_predictions(spark, large_sample_folder).toPandas()
    assert predictions.running_probability.between(0, 1).all()
    labelled = predictions.dropna()
    assert (labelled.is_running == labelled.predicted_running).mean() > 0.9


def test_running_classifier_has_no_label_leakage(spark, odd_folder):
    readings_df = read_stored_table(spark, odd_folder, TELEMETRY)
    cutoff = at("2024-03-28 00:00")
    masked_label = when(col("timestamp") < cutoff, col("operating_mode"))
    input_dfs = (readings_df, readings_df.withColumn("operating_mode", masked_label))
    score_dfs = [classify_running(df, cutoff) for df in input_dfs]
    assert_same_scores(*score_dfs, "id", "running_probability")


def test_usage_clusters_have_low_inertia_and_assign_assets_to_nearest_centroid(
    spark, large_sample_folder
):
    clustered = models.asset_usage_clusters(spark, large_sample_folder).toPandas()
    shares = clustered[list(SHARES)]
    centroids = shares.groupby(clustered.cluster_id).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == clustered.cluster_id
    ).mean() > 0.95
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    modes_by_asset = {
        "day": "idle running running idle",
        "twin": "idle running running idle",
    }
    modes_by_asset |= {"always": "running " * 4, "partial": "running running"}
    rows = [
        reading(1, f"{6 * time_bucket:02d}:00", asset_id, operating_mode=mode)
        for asset_id, pattern in modes_by_asset.items()
        for time_bucket, mode in enumerate(pattern.split())
    ]
    clusters = dict(
        collect_sorted_tuples(
            cluster_usage_profiles(frame(spark, TELEMETRY, rows)),
            "asset_id",
            "cluster_id",
        )
    )
    assert (
        clusters["day"] == clusters["twin"] != clusters["always"]
        and "partial" not in clusters
    )


@pytest.fixture(scope="module")
def pump_scores(spark):
    """Return measures and anomaly scores for a pump whose measures all correlate with load.

    Readings 0, 1 and 2 have a multivariate outlier, one null measure and all-null measures,
    respectively.
    """
    rng = random.Random(4)

    def make_reading_at_load(reading_id, load, **overrides):
        measures = {
            name: round(10 + 5 * load + rng.gauss(0, 0.2), 2) for name in MEASURES
        }
        return reading(reading_id, **{**measures, **overrides})

    rows = [
        make_reading_at_load(reading_id, rng.random()) for reading_id in range(3, 600)
    ]
    rows += [
        make_reading_at_load(0, 0.9, vibration=10.5),
        make_reading_at_load(1, 0.5, humidity=None),
    ]
    rows += [reading(2, **dict.fromkeys(MEASURES))]
    readings_df = frame(spark, TELEMETRY, rows)
    assets_df = frame(spark, ASSETS, [asset(1, "A1")])
    scores = (
        joint_anomalies.score_readings(readings_df, assets_df)
        .toPandas()
        .set_index("id")
    )
    return pd.DataFrame(rows).set_index("id")[list(MEASURES)].astype(float), scores


def test_only_multivariate_outlier_is_flagged(pump_scores):
    _, scores = pump_scores
    assert scores.max_single_z[0] < 2 and list(scores.index[scores.is_anomaly]) == [0]
    assert np.isnan(scores.joint_distance[2]) and scores.measure_count[1] == 4


@pytest.mark.parametrize("number", [0, 1, 50])
def test_joint_distance_matches_mahalanobis_distance(pump_scores, number):
    values, scores = pump_scores
    z_scores = ((values - values.mean()) / values.std())[
        values.loc[number].dropna().index
    ]
    covariance = z_scores.cov(ddof=0) + joint_anomalies.VARIANCE_FLOOR * np.eye(
        z_scores.shape[1]
    )
    expected = np.sqrt(
        z_scores.loc[number] @ np.linalg.solve(covariance, z_scores.loc[number])
    )
    assert scores.joint_distance[number] == pytest.approx(expected, rel=0.05)


@pytest.mark.usefixtures("few_heavy_keys")
def test_edge_case_readings_are_scored_exactly_once(spark, odd_folder):
    scores = models.joint_reading_anomalies(spark, odd_folder).toPandas()
    assert sorted(scores.id) == sorted(
        read_stored_table(spark, odd_folder, TELEMETRY).toPandas().id
    )
    assert np.isfinite(scores.joint_distance).all() and scores.is_anomaly.notna().all()


@pytest.mark.parametrize("tables", ["large_sample_folder", "odd_folder"])
def test_approximate_percentiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    measures_sql = ", ".join(f"{name}::DOUBLE AS {name}" for name in MEASURES)
    sql = f"SELECT asset_type, {measures_sql} FROM iot_telemetry JOIN assets USING (asset_id)"
    readings_by_type = run_sql(sql, folder).to_pandas().groupby("asset_type")
    estimates = rollups.measure_percentiles(spark, folder).collect()
    assert len(estimates) == len(readings_by_type) * len(MEASURES)
    for row in estimates:
        values = readings_by_type.get_group(row.asset_type)[row.measure].dropna()
        assert row.value_count == len(values)
        for name in ("p01", "p25", "p50", "p75", "p99"):
            rank = int(name[1:]) / 100 * len(values)
            tolerance = 0.002 * len(values) + 1
            assert (
                (values < row[name]).sum() - tolerance
                <= rank
                <= (values <= row[name]).sum() + tolerance
            )


@pytest.mark.parametrize("tables", ["large_sample_folder", "odd_folder"])
def test_approximate_distinct_sensor_counts_are_within_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    sql = """
        WITH heard AS (
            SELECT DISTINCT site_id, sensor_id, timestamp::DATE AS day FROM iot_telemetry
        )
        SELECT site_id, days.day, count(*) FILTER (heard.day = days.day), count(DISTINCT sensor_id)
        FROM (SELECT DISTINCT site_id, day FROM heard) days JOIN heard USING (site_id)
        WHERE heard.day BETWEEN days.day - 6 AND days.day GROUP BY ALL"""
    exact_counts = sorted(
        tuple(row.values()) for row in run_sql(sql, folder).to_pylist()
    )
    estimates = collect_sorted_tuples(
        rollups.reporting_sensors(spark, folder).drop("reading_count")
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)

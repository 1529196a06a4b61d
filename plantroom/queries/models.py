"""Equipment behaviour models. Predictive models are evaluated on the last week of the export."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from plantroom.entities import ASSETS, EVENTS, TELEMETRY
from plantroom.models.energy_forecast import forecast_site_energy
from plantroom.models.fault_risk import predict_fault_risk
from plantroom.models.joint_anomalies import score_readings
from plantroom.models.operating_mode import classify_running
from plantroom.models.power_baseline import fit_power_to_temperature
from plantroom.models.usage_clusters import cluster_usage_profiles
from plantroom.operators.metrics import site_daily_energy
from plantroom.sources.tables import read_stored_tables, read_stored_table


def power_temperature_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of power on temperature for each asset while it is running.

    Weather explains consumption near the fitted line, but not consumption far above it.
    """
    return fit_power_to_temperature(read_stored_table(spark, folder, TELEMETRY))


def site_energy_forecast(
    spark: SparkSession,
    folder: str,
    train_from: date = date(2024, 3, 4),
    train_to: date = date(2024, 3, 24),
) -> DataFrame:
    """Return each site's forecast and actual energy for the week after ``train_to``."""
    daily_energy_df = site_daily_energy(read_stored_table(spark, folder, TELEMETRY))
    return forecast_site_energy(daily_energy_df, train_from, train_to)


def fault_risk_scores(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 3, 24),
    last_day: date = date(2024, 3, 30),
) -> DataFrame:
    """Return each reporting asset's predicted next-day fault risk and the actual outcome.

    The scores rank assets for inspection. No score uses data from after its scoring date.
    """
    return predict_fault_risk(
        *read_stored_tables(spark, folder, TELEMETRY, EVENTS), first_day, last_day
    )


def running_predictions(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2024, 3, 25, tzinfo=timezone.utc),
) -> DataFrame:
    """Predict whether the asset was running for holdout readings and all readings without a mode.

    Utilization counts a reading without a mode as not running; these predictions can correct that.
    """
    return classify_running(read_stored_table(spark, folder, TELEMETRY), train_before)


def asset_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group assets into four clusters by their time-of-day usage profile.

    The clusters separate always-on equipment from equipment on a day, night or standby schedule.
    """
    return cluster_usage_profiles(read_stored_table(spark, folder, TELEMETRY))


def joint_reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading from its measures and operating mode.

    ``is_anomaly`` flags anomalies that univariate checks would miss.
    """
    return score_readings(*read_stored_tables(spark, folder, TELEMETRY, ASSETS))

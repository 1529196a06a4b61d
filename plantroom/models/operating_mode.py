"""Classify whether an asset was running using only its sensor measures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, rint, when

from plantroom.functions.measures import has_valid_temperature, is_running
from plantroom.models.logistic import (
    clip_feature,
    fit_logistic_regression,
    log_transform,
)
from plantroom.operators.skew import join_group_summary

FEATURE_STEP = 0.125


def _levels() -> dict[str, Column]:
    """Return the measures that increase when equipment runs, scaled to increase by about one."""
    return {
        "power": log_transform("power_consumption"),
        "vibration": log_transform("vibration"),
        "warmth": when(has_valid_temperature(), col("temperature").cast("double") / 8),
    }


def classify_running(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Train on readings with a known mode before ``train_before`` and classify all the others.

    Asset sizes differ by orders of magnitude, so each measure is centered on its asset's mean
    while running. Without that baseline, the model falls back to the uncentered measures.
    """
    is_training = col("operating_mode").isNotNull() & (
        col("timestamp") < lit(train_before)
    )
    levels = _levels()
    baselines = readings.groupBy("asset_id").agg(
        count("*").alias("asset_readings"),
        *(
            avg(when(is_training & is_running(), level)).alias(f"running_{name}")
            for name, level in levels.items()
        ),
    )
    readings_with_baselines = join_group_summary(
        readings, baselines, ["asset_id"], "asset_readings"
    )

    deviations = {
        name: level - col(f"running_{name}") for name, level in levels.items()
    }
    is_power_missing = deviations["power"].isNull()
    continuous_features = [
        clip_feature(deviations["power"], -1, 0),
        clip_feature(deviations["vibration"], -1, 0.5),
        clip_feature(when(is_power_missing, deviations["vibration"]), -1, 0.5),
        clip_feature(when(is_power_missing, deviations["warmth"]), -1, 1),
        clip_feature(when(is_power_missing, levels["vibration"] / 2), -1, 1),
    ]
    features = [
        *(rint(feature / FEATURE_STEP) for feature in continuous_features),
        is_power_missing,
        col("power_consumption").eqNullSafe(0),
    ]
    probability = fit_logistic_regression(
        readings_with_baselines.filter(is_training), features, is_running()
    )
    predictions = readings_with_baselines.filter(~is_training).select(
        "id",
        "asset_id",
        is_running().alias("is_running"),
        probability.alias("running_probability"),
    )
    return predictions.withColumn(
        "predicted_running", col("running_probability") >= 0.5
    )

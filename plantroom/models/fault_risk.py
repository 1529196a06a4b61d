"""Predict each asset's next-day fault probability from data available at the end of the day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log1p, unix_date, when

from plantroom.functions.clock import utc_day
from plantroom.functions.measures import is_fault, is_running
from plantroom.models.logistic import (
    clip_feature,
    fit_logistic_regression,
    log_transform,
)
from plantroom.runtime.scratch import materialize

LABEL = "fault_next_day"


def build_risk_examples(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Build point-in-time features and `LABEL` for each asset and day that has readings.

    The features capture wear (vibration above the asset's historical average) and recent fault
    history, since faults tend to recur.
    """
    day = utc_day("timestamp").alias("day")
    log_vibration = log_transform("vibration")
    daily_readings = readings.groupBy("asset_id", day).agg(
        count("*").alias("readings"),
        avg(log_vibration).alias("vibration"),
        avg(when(is_running(), log_vibration)).alias("running_vibration"),
        (count_if(is_running()) / count("*")).alias("running_share"),
    )
    daily_events = events.groupBy("asset_id", day).agg(
        count_if(is_fault()).alias("faults"), count_if(~is_fault()).alias("notices")
    )
    daily_stats = daily_readings.join(daily_events, ["asset_id", "day"], "full").fillna(
        0, ["faults", "notices"]
    )

    asset_window = Window.partitionBy("asset_id").orderBy(unix_date("day"))
    history_window = asset_window.rangeBetween(Window.unboundedPreceding, 0)
    week_window = asset_window.rangeBetween(-6, 0)
    is_faulty = (col("faults") > 0).cast("int")
    vibration_deltas = {
        f"{name}_rise": clip_feature(col(name) - avg(name).over(history_window), -1, 1)
        for name in ("vibration", "running_vibration")
    }
    features = {
        **vibration_deltas,
        "vibration_level": clip_feature(col("vibration"), -2, 3),
        "running_share": col("running_share"),
        "faults_today": log1p("faults"),
        "notices_today": log1p("notices"),
        "faulty_days_this_week": F.sum(is_faulty).over(week_window),
        "faulty_day_share": avg(is_faulty).over(history_window),
    }
    label = F.max(is_faulty).over(asset_window.rangeBetween(1, 1)).eqNullSafe(1)
    columns = [value.alias(name) for name, value in {**features, LABEL: label}.items()]
    examples = daily_stats.select("asset_id", "day", "readings", *columns)
    return examples.filter("readings > 0").drop("readings")


def predict_fault_risk(
    readings: DataFrame, events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Train on days before ``first_day`` and score ``first_day`` through ``last_day`` inclusive."""
    examples = materialize(build_risk_examples(readings, events))
    features = [col(name) for name in examples.drop("asset_id", "day", LABEL).columns]
    risk = fit_logistic_regression(
        examples.filter(col("day") < first_day), features, col(LABEL)
    )
    return examples.filter(col("day").between(first_day, last_day)).select(
        "asset_id", "day", risk.alias("risk"), LABEL
    )

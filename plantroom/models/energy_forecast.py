"""Forecast daily energy consumption per site using weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    median,
    weekday,
    when,
)

SATURDAY = 5
SAME_WEEKDAY_WEIGHT = 1 / 3


def forecast_site_energy(
    daily_energy: DataFrame,
    train_from: date,
    train_to: date,
    horizon_days: int = 7,
    min_training_days: int = 14,
) -> DataFrame:
    """Return the forecast, training-mean baseline and actual energy for days after ``train_to``.

    The forecast is a weighted average of two medians over the site's training days: one for the
    same weekday, and a more stable one for the same day type (working day or weekend). Medians are
    robust to one-off spikes. Sites with fewer than ``min_training_days`` are excluded.
    """
    day, energy = col("day"), col("daily_energy")
    training_energy = when(day.between(train_from, train_to), energy)
    forecast_dates = [
        train_to + timedelta(days=offset) for offset in range(1, horizon_days + 1)
    ]

    is_same_day_type = (weekday(day) >= SATURDAY) == (weekday("target") >= SATURDAY)
    day_type_median = coalesce(
        median(when(is_same_day_type, training_energy)), median(training_energy)
    )
    is_same_weekday = weekday(day) == weekday("target")
    weekday_median = coalesce(
        median(when(is_same_weekday, training_energy)), day_type_median
    )
    forecast = (
        SAME_WEEKDAY_WEIGHT * weekday_median
        + (1 - SAME_WEEKDAY_WEIGHT) * day_type_median
    )
    return (
        daily_energy.filter(day.between(train_from, forecast_dates[-1]))
        .withColumn("target", explode(lit(forecast_dates)))
        .groupBy("site_id", "target")
        .agg(
            count(training_energy).alias("training_days"),
            greatest(forecast, lit(0.0)).alias("forecast_energy"),
            avg(training_energy).alias("baseline_energy"),
            F.max(when(day == col("target"), energy)).alias("actual_energy"),
        )
        .filter(col("training_days") >= min_training_days)
        .drop("training_days")
        .withColumnRenamed("target", "day")
    )

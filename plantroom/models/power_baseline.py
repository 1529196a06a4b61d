"""Regress asset power on temperature to separate weather effects from abnormal consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from plantroom.functions.measures import has_power, has_valid_temperature, is_running
from plantroom.operators.skew import join_group_summary


def fit_power_to_temperature(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a linear regression of power on temperature per running asset and compute its RMSE.

    An asset needs at least two distinct temperatures, or its slope would be floating-point noise.

    Residuals are computed in a second pass. Deriving them from the first-pass sums would subtract
    two nearly equal numbers and lose the RMSE of a good fit to catastrophic cancellation.
    """
    samples = readings.filter(
        is_running() & has_power() & has_valid_temperature()
    ).select(
        "id",
        "asset_id",
        col("temperature").cast("double").alias("x"),
        col("power_consumption").cast("double").alias("y"),
    )
    coefficients = (
        samples.groupBy("asset_id")
        .agg(
            count("*").alias("reading_count"),
            when(F.min("x") < F.max("x"), regr_slope("y", "x")).alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
        )
        .filter((col("reading_count") >= min_readings) & col("slope").isNotNull())
    )
    residual = col("y") - col("intercept") - col("slope") * col("x")
    return (
        join_group_summary(samples, coefficients, ["asset_id"], "reading_count")
        .groupBy(*coefficients.columns)
        .agg(sqrt(avg(residual * residual)).alias("rmse"))
    )

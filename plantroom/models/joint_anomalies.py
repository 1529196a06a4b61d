"""Multivariate anomaly detection for readings whose measures are individually within range.

Each measure is standardized by its asset's mean and standard deviation. A multivariate normal
distribution is fitted to the five z-scores per asset and operating mode, and readings are scored by
Mahalanobis distance. For example, full power during standby is in range but has a large distance.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    when,
)

from plantroom.entities import MEASURES
from plantroom.operators.skew import join_group_summary
from plantroom.operators.validation import BASELINE_COLUMNS, with_asset_baselines
from plantroom.runtime.scratch import materialize

UNIVARIATE_THRESHOLD = 3.0
# 99.9th percentiles of the chi-squared distribution with one to five degrees of freedom.
JOINT_THRESHOLDS = (10.828, 13.816, 16.266, 18.467, 20.515)
# Weight of the asset-type prior, in readings. Stabilizes covariance estimates for rare modes.
TYPE_WEIGHT = 10
# Keeps the distance finite when a measure has zero variance, such as power while stopped.
VARIANCE_FLOOR = 0.01

_AXES = range(len(MEASURES))
_PAIRS = list(combinations_with_replacement(_AXES, 2))


def score_readings(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the maximum absolute z-score and the Mahalanobis distance of each reading.

    ``is_anomaly`` flags readings that have no univariate outlier but exceed the 99.9% joint
    threshold. Only non-null measures are used; the scores are null if there are none.
    """
    readings_with_mode = readings.withColumn(
        "mode", expr("coalesce(lower(trim(operating_mode)), '')")
    )
    models = _shrink_covariances(
        _compute_moments(_with_z_scores(with_asset_baselines(readings_with_mode))),
        assets,
    )
    readings_with_model = join_group_summary(
        readings_with_mode, models, ["asset_id", "mode"], "group_size"
    )
    scored = _with_squared_distance(_with_z_scores(readings_with_model))
    measure_count = col("measure_count")
    squared_distance = col("squared_distance")
    is_joint_outlier = (measure_count > 0) & (
        squared_distance > get(lit(list(JOINT_THRESHOLDS)), measure_count - 1)
    )
    return scored.select(
        "id",
        "asset_id",
        "asset_type",
        "timestamp",
        "operating_mode",
        "measure_count",
        "max_single_z",
        when(measure_count > 0, sqrt(squared_distance)).alias("joint_distance"),
        (is_joint_outlier & (col("max_single_z") <= UNIVARIATE_THRESHOLD)).alias(
            "is_anomaly"
        ),
    )


def _with_z_scores(readings: DataFrame) -> DataFrame:
    """Add per-asset z-scores ``z<i>``, their maximum absolute value and their non-null count."""
    z_score_exprs = (
        f"try_divide({measure} - {measure}_mean, {measure}_stddev) AS z{axis}"
        for axis, measure in enumerate(MEASURES)
    )
    abs_scores_sql = ", ".join(f"abs(z{axis})" for axis in _AXES)
    non_null_count_sql = " + ".join(f"int(z{axis} IS NOT NULL)" for axis in _AXES)
    return readings.selectExpr("*", *z_score_exprs).selectExpr(
        "*",
        f"greatest({abs_scores_sql}) AS max_single_z",
        f"{non_null_count_sql} AS measure_count",
    )


def _compute_moments(standardized: DataFrame) -> DataFrame:
    """Compute means ``m<i>`` and covariances ``c<i><j>`` per asset and mode.

    Readings with a univariate outlier are excluded. Cross products are summed where both measures
    are non-null and normalized by each measure's own count. Unlike the usual pairwise estimate,
    this always yields a positive semidefinite covariance matrix.
    """
    is_inlier = col("max_single_z") <= UNIVARIATE_THRESHOLD
    masked_scores = standardized.withColumns(
        {f"z{i}": when(is_inlier, col(f"z{i}")) for i in _AXES}
    )
    covariances = [expr(f"""coalesce(try_divide(
                sum(z{i} * z{j})
                - avg(z{j}) * sum(nvl2(z{j}, z{i}, NULL))
                - avg(z{i}) * sum(nvl2(z{i}, z{j}, NULL))
                + avg(z{i}) * avg(z{j}) * count(z{i}, z{j}),
                sqrt(count(z{i})) * sqrt(count(z{j}))
            ), 0) AS c{i}{j}""") for i, j in _PAIRS]
    return masked_scores.groupBy("asset_id", "mode", *BASELINE_COLUMNS).agg(
        count("*").alias("group_size"),
        count_if(is_inlier).alias("support"),
        *(expr(f"coalesce(avg(z{i}), 0) AS m{i}") for i in _AXES),
        *covariances,
    )


def _shrink_covariances(moments: DataFrame, assets: DataFrame) -> DataFrame:
    """Shrink covariances toward the asset type's pooled estimate; unknown assets form one type."""
    covariance_columns = [f"c{i}{j}" for i, j in _PAIRS]
    asset_moments = materialize(
        moments.join(
            assets.select("asset_id", "asset_type"), "asset_id", "left"
        ).withColumn("peers", coalesce("asset_type", lit("")))
    )
    type_covariances = asset_moments.groupBy("peers", "mode").agg(
        count("*").alias("peer_count"),
        *(
            expr(
                f"coalesce(try_divide(sum(support * {name}), sum(support)), 0) AS type_{name}"
            )
            for name in covariance_columns
        ),
    )
    shrinkage_exprs = [
        f"(support * {name} + {TYPE_WEIGHT} * type_{name}) / (support + {TYPE_WEIGHT})"
        f" + {VARIANCE_FLOOR if i == j else 0} AS {name}"
        for name, (i, j) in zip(covariance_columns, _PAIRS)
    ]
    passthrough_columns = [
        "asset_id",
        "mode",
        "asset_type",
        "group_size",
        *BASELINE_COLUMNS,
        *(f"m{i}" for i in _AXES),
    ]
    joined = join_group_summary(
        asset_moments, type_covariances, ["peers", "mode"], "peer_count", "asset_id"
    )
    return joined.selectExpr(*passthrough_columns, *shrinkage_exprs)


def _with_squared_distance(df: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance, computed by Gaussian elimination.

    Each step scores residual ``r<k>`` and subtracts its contribution from the remaining ones. A
    null measure gets zero weight, which gives the exact distance over the non-null measures.
    """
    residuals = (f"coalesce(z{i} - m{i}, 0) AS r{i}" for i in _AXES)
    df = df.selectExpr("*", *residuals)
    for k in _AXES:
        adjustments = {f"r{i}": f"r{k} * c{k}{i}" for i in _AXES if i > k}
        adjustments |= {f"c{i}{j}": f"c{k}{i} * c{k}{j}" for i, j in _PAIRS if i > k}
        df = df.withColumn(
            f"w{k}", expr(f"IF(z{k} IS NULL, 0, 1 / c{k}{k})")
        ).withColumns(
            {
                name: expr(f"{name} - w{k} * {adjustment}")
                for name, adjustment in adjustments.items()
            }
        )
    terms = (f"w{k} * r{k} * r{k}" for k in _AXES)
    return df.withColumn("squared_distance", expr(" + ".join(terms)))

"""Logistic regression trained with MLlib and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from plantroom.runtime.scratch import materialize

# L2 regularization keeps the coefficients finite when a feature perfectly separates the classes.
PENALTY = 1e-3


def clip_feature(
    value: Column, lower: float, upper: float, default: float = 0.0
) -> Column:
    """Fill nulls with ``default`` and clip to the bounds so that outliers cannot dominate."""
    return greatest(least(coalesce(value, lit(default)), lit(upper)), lit(lower))


def log_transform(measure: str) -> Column:
    """Log-transform a measure so that differences represent ratios; negative values become null."""
    value = col(measure).cast("double")
    return when(value >= 0, log(value + 0.01))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model and return a column expression for the probability that ``label`` is true.

    ``features`` must not be null. Identical examples are aggregated into one weighted row, so with
    coarsely discretized features the cost of an optimizer iteration is independent of data size.
    With fewer than two classes no model can be fitted, and the smoothed positive rate is returned.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    weighted_examples = materialize(
        examples.groupBy(
            feature_array.alias("features"), label.cast("int").alias("label")
        ).count()
    )
    class_counts = dict(
        weighted_examples.groupBy("label").agg(F.sum("count")).collect()
    )
    if len(class_counts) < 2:
        return lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    model = LogisticRegression(weightCol="count", regParam=PENALTY).fit(
        weighted_examples.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        feature.cast("double") * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

"""Operating mode and fault predicates, and sums and means that don't depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lower,
    stddev_samp,
    trim,
    try_divide,
    when,
)

# Operating modes, event types and severities, spelled exactly as in the source.
RUNNING = "running"
IDLE_MODES = ("idle", "standby", "stopped", "maintenance")
FAULT = "Fault"
ALERT_EVENT_TYPES = ("Warning", "Alarm")
SEVERITIES = ("High", "Medium", "Low")

SEVERITY_COUNTS = tuple(f"{severity.lower()}_severity_count" for severity in SEVERITIES)


def is_running() -> Column:
    return col("operating_mode") == RUNNING


def is_running_mode() -> Column:
    """Return true if the trimmed, lowercased mode is running, false if idle, otherwise null."""
    mode = lower(trim("operating_mode"))
    return when(mode.isin(RUNNING, *IDLE_MODES), mode == RUNNING)


def is_fault() -> Column:
    return col("event_type") == FAULT


def is_high_severity() -> Column:
    return col("severity") == SEVERITIES[0]


def has_power() -> Column:
    return col("power_consumption").isNotNull()


def has_valid_temperature() -> Column:
    """Check that the temperature is a real measurement rather than a sensor error code."""
    return col("temperature").between(-40, 60)


def weighted_count_if(condition: Column, weight_col: str) -> Column:
    """Count rows matching ``condition``, weighting each row by ``weight_col``."""
    return F.sum(when(condition, col(weight_col)).otherwise(0))


def severity_counts() -> list[Column]:
    """Return one count per known severity, aliased as in `SEVERITY_COUNTS`."""
    return [
        count_if(col("severity") == severity).alias(name)
        for severity, name in zip(SEVERITIES, SEVERITY_COUNTS)
    ]


def total(measure: Column | str) -> Column:
    """Sum a decimal measure exactly, then cast the result to double."""
    return F.sum(measure).cast("double")


def mean(measure: Column | str) -> Column:
    """Average a decimal measure at full precision; ``avg`` adds only four decimal places."""
    return try_divide(total(measure), count(measure))


def sample_stddev(measure: str) -> Column:
    """Return the sample standard deviation of a decimal measure, or null if no values differ.

    Merging partial aggregates introduces rounding error, so ``stddev_samp`` can be nonzero for
    constant input.
    """
    return when(F.min(measure) < F.max(measure), stddev_samp(measure))


def energy_to_decimal(energy_col: str) -> Column:
    """Cast a stored energy total back to decimal so that equal sums compare equal."""
    return col(energy_col).cast("decimal(28,3)")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(numerator.cast("double") * 100, denominator.cast("double"))

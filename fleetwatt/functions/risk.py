"""Alarm limit checks for sensor readings. Null and NaN never exceed a limit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatt.domain import DEFAULT_LIMITS, AlarmLimits

# Risk labels for readings that exceed both limits, one limit and neither, respectively.
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"


def is_anomalous(limits: AlarmLimits = DEFAULT_LIMITS) -> Column:
    """Check whether the reading exceeds at least one limit."""
    # This predicate is logically redundant, but it can be pushed down to Parquet for data skipping.
    pushdown_filter = (F.col("vibration_mm") > limits.vibration_mm) | (
        F.col("temperature_c") > limits.temperature_c
    )
    return pushdown_filter & (
        _exceeds_vibration_limit(limits) | _exceeds_temperature_limit(limits)
    )


def is_high_risk(limits: AlarmLimits = DEFAULT_LIMITS) -> Column:
    """Check whether the reading exceeds both limits."""
    return _exceeds_vibration_limit(limits) & _exceeds_temperature_limit(limits)


def risk_level(limits: AlarmLimits = DEFAULT_LIMITS) -> Column:
    """Return the reading's risk label, which is never null."""
    return (
        F.when(is_high_risk(limits), HIGH_RISK)
        .when(is_anomalous(limits), MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def _exceeds_vibration_limit(limits: AlarmLimits) -> Column:
    return (F.col("vibration_mm") > limits.vibration_mm) & ~F.isnan("vibration_mm")


def _exceeds_temperature_limit(limits: AlarmLimits) -> Column:
    return (F.col("temperature_c") > limits.temperature_c) & ~F.isnan("temperature_c")

"""Detection of readings that exceed the vibration or temperature limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import ANOMALY_LIST_SIZE, DEFAULT_LIMITS, AlarmLimits
from fleetwatt.functions.risk import is_anomalous, is_high_risk, risk_level
from fleetwatt.operators.joins import fits_broadcast, with_asset_columns
from fleetwatt.operators.reshape import cross_join_summaries
from fleetwatt.sources.schemas import nan_to_null
from fleetwatt.sources.scratch import materialize


def risk_levels(readings: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS) -> DataFrame:
    """Label each reading as high, medium or low risk."""
    level = risk_level(limits).alias("risk_level")
    return readings.select("reading_id", "received_at", "asset_id", "date", level)


def sensor_anomalies(
    assets: DataFrame,
    readings: DataFrame,
    limits: AlarmLimits = DEFAULT_LIMITS,
    list_size: int | None = ANOMALY_LIST_SIZE,
) -> DataFrame:
    """Return the top anomalous readings of registered assets, sorted by descending vibration and then temperature.

    ``list_size=None`` returns all of them.
    """
    return _top_anomalies(
        assets, _filter_anomalous_readings(assets, readings, limits), limits, list_size
    )


def count_anomalies(
    anomalies: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row with the total and high-risk reading counts of a ``sensor_anomalies`` result."""
    n_high_risk = F.count_if(is_high_risk(limits))
    return anomalies.agg(
        F.count("*").alias("total_anomalous_readings"),
        n_high_risk.alias("high_risk_readings"),
    )


def anomaly_summary(
    assets: DataFrame,
    readings: DataFrame,
    limits: AlarmLimits = DEFAULT_LIMITS,
    list_size: int = ANOMALY_LIST_SIZE,
) -> DataFrame:
    """Return one row of anomalous and high-risk counts for ``sensor_anomalies``, with and without the row limit."""
    anomalous = _filter_anomalous_readings(assets, readings, limits)
    uncapped_counts = (
        anomalous.groupBy("asset_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_high_risk(limits)).alias("risky"),
        )
        .join(assets, "asset_id", "left_semi")
        .agg(
            F.sum("readings").alias("uncapped_anomalous_readings"),
            F.sum("risky").alias("uncapped_high_risk_readings"),
        )
    )
    return cross_join_summaries(
        count_anomalies(_top_anomalies(assets, anomalous, limits, list_size), limits),
        uncapped_counts.fillna(0),
    )


def high_risk_days(
    readings: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the distinct asset and date pairs with a high-risk reading."""
    return (
        readings.filter(is_high_risk(limits))
        .select("asset_id", "date")
        .dropna()
        .distinct()
    )


def _filter_anomalous_readings(
    assets: DataFrame, readings: DataFrame, limits: AlarmLimits
) -> DataFrame:
    """Return the readings that exceed the alarm limits.

    If ``assets`` is too large to broadcast, the join reads this small result twice, so it is materialized
    to avoid rescanning the source.
    """
    columns = ["asset_id", "date", "temperature_c", "vibration_mm", "efficiency"]
    anomalous = nan_to_null(readings.filter(is_anomalous(limits)).select(*columns))
    return anomalous if fits_broadcast(assets) else materialize(anomalous)


def _top_anomalies(
    assets: DataFrame, anomalous: DataFrame, limits: AlarmLimits, list_size: int | None
) -> DataFrame:
    sorted_anomalies = (
        with_asset_columns(anomalous, assets, "asset_type", "region")
        .withColumn("risk_level", risk_level(limits))
        .orderBy(
            F.desc("vibration_mm"),
            F.desc("temperature_c"),
            "asset_id",
            "date",
            "efficiency",
        )
    )
    return sorted_anomalies if list_size is None else sorted_anomalies.limit(list_size)

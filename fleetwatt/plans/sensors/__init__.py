"""Sensor queries: anomalies, gaps, daily efficiency and expected output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.domain import ANOMALY_LIST_SIZE
from fleetwatt.jobs.scoring import write_alert_summaries
from fleetwatt.operators import anomalies, coverage, daily, energy, episodes, sketches
from fleetwatt.plans.period import END, START
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.scratch import scratch_folder


def sensor_anomalies(
    spark: SparkSession, data_dir: str, size: int = ANOMALY_LIST_SIZE
) -> DataFrame:
    """Return the most severe readings above an alarm threshold (500 by default), with asset and risk level."""
    fleet = Fleet(spark, data_dir)
    return anomalies.sensor_anomalies(fleet.assets, fleet.readings, list_size=size)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous and high-risk readings, both overall and among the 500 most severe."""
    fleet = Fleet(spark, data_dir)
    return anomalies.anomaly_summary(fleet.assets, fleet.readings)


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk level to each reading."""
    return anomalies.risk_levels(Fleet(spark, data_dir).readings)


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each asset's consecutive anomalous days into episodes, with duration and peak values."""
    fleet = Fleet(spark, data_dir)
    return episodes.fault_episodes(fleet.assets, fleet.readings)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported a constant value for at least five days."""
    return episodes.stuck_sensors(Fleet(spark, data_dir).readings)


def asset_calendar(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Count readings for every asset on every day of the period."""
    fleet = Fleet(spark, data_dir)
    return coverage.asset_calendar(fleet.assets, fleet.readings, start, end)


def reading_gaps(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Find ranges of consecutive days with no readings for each asset."""
    fleet = Fleet(spark, data_dir)
    return coverage.reading_gaps(fleet.assets, fleet.readings, start, end)


def rolling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily efficiency per asset, with trailing 7-day and 30-day means."""
    fleet = Fleet(spark, data_dir)
    return daily.rolling_efficiency(fleet.assets, fleet.readings)


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's monthly efficiency with the median for its asset type and region."""
    fleet = Fleet(spark, data_dir)
    return daily.peer_deviation(fleet.assets, fleet.readings)


def seasonal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard seasonal factor for each reading."""
    fleet = Fleet(spark, data_dir)
    return energy.seasonal_factor(fleet.assets, fleet.readings)


def expected_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the expected efficiency and output for its asset and season."""
    fleet = Fleet(spark, data_dir)
    return energy.expected_output(fleet.assets, fleet.readings)


def fault_output_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's energy loss on anomalous days."""
    fleet = Fleet(spark, data_dir)
    return energy.fault_output_loss(fleet.assets, fleet.readings)


def calendar_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly capacity factor from actual energy output and calendar month length."""
    fleet = Fleet(spark, data_dir)
    return energy.calendar_capacity_factor(fleet.assets, fleet.readings)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and vibration percentiles by asset type and month for threshold tuning."""
    fleet = Fleet(spark, data_dir)
    return sketches.sensor_quantiles(fleet.assets, fleet.readings)


def approx_alerting_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per region and day, then estimate distinct alerting assets over the trailing 30 days."""
    summaries_df = write_alert_summaries(
        Fleet(spark, data_dir), scratch_folder(spark, "summaries")
    )
    return sketches.alerting_assets(summaries_df)


def approx_flooding_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: assets that sent at least one percent of a month's readings."""
    return sketches.find_heavy_hitter_assets(Fleet(spark, data_dir).readings)

"""Build the monthly per-asset metrics table that most reports read.

Both feeds are pre-aggregated by asset and month before any join, so an asset with a high sampling
rate contributes only one row per month and cannot skew the joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import HOURS_PER_DAY, REPORTED_ENERGY, EnergyConvention
from fleetwatt.functions.dates import month_label, month_start
from fleetwatt.functions.numeric import exact_mean, known, round_half_even, sum_or_zero
from fleetwatt.sources.schemas import METRICS

ASSET_DAY = ["asset_id", "date"]
ASSET_MONTH = ["asset_id", "month"]


def filter_with_asset_and_date(df: DataFrame) -> DataFrame:
    """Keep the rows where both ``asset_id`` and ``date`` are non-null."""
    return df.filter(F.col("asset_id").isNotNull() & F.col("date").isNotNull())


def sensor_monthly(readings: DataFrame) -> DataFrame:
    """Compute reading count, mean efficiency and uptime, and total and peak output per asset and month.

    Supports both batch and streaming DataFrames.
    """
    return _aggregate_monthly_readings(readings).withColumn(
        "month", month_label("month")
    )


def maintenance_monthly(logs: DataFrame) -> DataFrame:
    """Compute maintenance event count, cost and hours per asset and month."""
    return _aggregate_monthly_maintenance(logs).withColumn(
        "month", month_label("month")
    )


def monthly_asset_metrics(
    assets: DataFrame,
    readings: DataFrame,
    logs: DataFrame,
    convention: EnergyConvention = REPORTED_ENERGY,
) -> DataFrame:
    """Return one row of metrics per registered asset and month with readings. Inputs are not deduplicated.

    Maintenance in a month without readings is excluded.
    """
    monthly_metrics = (
        _aggregate_monthly_readings(readings)
        .join(_aggregate_monthly_maintenance(logs), ASSET_MONTH, "left")
        .fillna(
            0, ["maintenance_events", "total_maintenance_cost", "maintenance_hours"]
        )
    )
    return _with_utilization_metrics(monthly_metrics, assets, convention).select(
        *METRICS.columns
    )


def monthly_performance(
    assets: DataFrame,
    readings: DataFrame,
    convention: EnergyConvention = REPORTED_ENERGY,
) -> DataFrame:
    """Return the monthly metrics without the maintenance columns, for reports that do not need logs."""
    return _with_utilization_metrics(
        _aggregate_monthly_readings(readings), assets, convention
    ).drop("n_readings")


def capacity_factor_pct(convention: EnergyConvention = REPORTED_ENERGY) -> Column:
    """Return ``total_output_kwh`` as a percentage of the maximum output of ``capacity_kw`` over the ``month``."""
    hours = HOURS_PER_DAY * (
        convention.days_per_month or F.dayofmonth(F.last_day("month"))
    )
    return round_half_even(
        F.try_divide("total_output_kwh", F.col("capacity_kw") * hours) * 100, 2
    )


def _with_utilization_metrics(
    monthly_metrics: DataFrame, assets: DataFrame, convention: EnergyConvention
) -> DataFrame:
    """Filter to registered assets and add availability and capacity factor."""
    register = assets.select(
        "asset_id", "asset_type", "region", known("capacity_kw").alias("capacity_kw")
    )
    return (
        monthly_metrics.join(register, "asset_id")
        .withColumn(
            "total_output_kwh", F.col("total_output_kwh") * convention.hours_per_reading
        )
        .withColumns(
            {
                "month": month_label("month"),
                "availability_pct": round_half_even(
                    F.col("avg_uptime") / HOURS_PER_DAY * 100, 2
                ),
                "capacity_factor_pct": capacity_factor_pct(convention),
            }
        )
    )


def _aggregate_monthly_readings(readings: DataFrame) -> DataFrame:
    return _aggregate_by_asset_month(
        readings,
        F.count("*").alias("n_readings"),
        exact_mean("efficiency").alias("avg_efficiency"),
        sum_or_zero("output_kw").alias("total_output_kwh"),
        exact_mean("uptime_hours").alias("avg_uptime"),
        F.max(known("output_kw")).alias("peak_output_kw"),
    )


def _aggregate_monthly_maintenance(logs: DataFrame) -> DataFrame:
    return _aggregate_by_asset_month(
        logs,
        F.count("*").alias("maintenance_events"),
        sum_or_zero("cost_cad").alias("total_maintenance_cost"),
        sum_or_zero("duration_hours").alias("maintenance_hours"),
    )


def _aggregate_by_asset_month(df: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate by asset and month. ``month`` stays a date so the two rollups can join without another shuffle."""
    return (
        filter_with_asset_and_date(df)
        .groupBy("asset_id", month_start("date").alias("month"))
        .agg(*aggregations)
    )

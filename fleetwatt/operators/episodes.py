"""Gaps-and-islands detection of fault episodes and stuck sensors.

Readings are first aggregated to one row per asset and day, so window size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.domain import DEFAULT_LIMITS, SENSORS, AlarmLimits
from fleetwatt.functions.numeric import known
from fleetwatt.functions.risk import is_anomalous, is_high_risk
from fleetwatt.operators.rollup import filter_with_asset_and_date


def fault_episodes(
    assets: DataFrame, readings: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each run of consecutive anomalous days per registered asset, with its peak sensor values."""
    anomalous_days_df = (
        filter_with_asset_and_date(readings)
        .filter(is_anomalous(limits))
        .groupBy("asset_id", "date")
        .agg(
            F.bool_or(is_high_risk(limits)).alias("high_risk"),
            F.max(known("vibration_mm")).alias("vibration_mm"),
            F.max(known("temperature_c")).alias("temperature_c"),
        )
        .join(assets, "asset_id", "left_semi")
    )
    return _aggregate_consecutive_days(
        anomalous_days_df,
        ["asset_id"],
        F.count_if("high_risk").alias("high_risk_days"),
        F.max("vibration_mm").alias("peak_vibration_mm"),
        F.max("temperature_c").alias("peak_temperature_c"),
    )


def stuck_sensors(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Return each run of at least ``min_days`` consecutive days on which a sensor reported a constant value."""
    if min_days < 2:
        raise ValueError("a run needs at least two days")

    def value_if_constant(sensor: str) -> Column:
        min_value = F.min(known(sensor))
        return F.when(min_value == F.max(known(sensor)), min_value).alias(sensor)

    def value_if_repeated(sensor: str) -> Column:
        asset_window = Window.partitionBy("asset_id").orderBy("date")
        adjacent_values = F.lag(sensor).over(asset_window), F.lead(sensor).over(
            asset_window
        )
        return F.when(F.col(sensor).isin(*adjacent_values), F.col(sensor))

    # Filter early: only the few days whose value matches an adjacent day can be part of a run.
    candidate_days_df = (
        filter_with_asset_and_date(readings)
        .groupBy("asset_id", "date")
        .agg(*(value_if_constant(sensor) for sensor in SENSORS))
        .withColumns({sensor: value_if_repeated(sensor) for sensor in SENSORS})
        .unpivot(["asset_id", "date"], list(SENSORS), "sensor", "stuck_value")
        .filter(F.col("stuck_value").isNotNull())
    )
    return (
        _aggregate_consecutive_days(
            candidate_days_df, ["asset_id", "sensor", "stuck_value"]
        )
        .filter(F.col("n_days") >= min_days)
        .select("asset_id", "sensor", "start_date", "end_date", "n_days", "stuck_value")
    )


def single_day_incidents(
    readings: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one single-day incident per asset and anomalous day, as input for ``merge_incidents``."""
    return (
        filter_with_asset_and_date(readings)
        .filter(is_anomalous(limits))
        .groupBy(
            "asset_id",
            F.col("date").alias("start_date"),
            F.col("date").alias("end_date"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_high_risk(limits)).alias("high_risk_readings"),
        )
    )


def merge_incidents(incidents: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each asset's incidents that overlap or are at most ``max_gap_days`` apart."""
    asset_window = Window.partitionBy("asset_id").orderBy("start_date", "end_date")
    max_previous_end = F.max("end_date").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incidents.withColumn(
            "is_new", F.datediff("start_date", max_previous_end) > max_gap_days
        )
        .withColumn("incident", F.count_if("is_new").over(asset_window))
        .groupBy("asset_id", "incident")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("high_risk_readings").alias("high_risk_readings"),
        )
        .drop("incident")
    )


def _aggregate_consecutive_days(
    daily_df: DataFrame, group_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each run of consecutive dates. Date minus row number is constant within a run."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("date"))
    return (
        daily_df.withColumn("run", F.date_sub("date", row_number))
        .groupBy(*group_cols, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            *agg_exprs,
        )
        .drop("run")
    )

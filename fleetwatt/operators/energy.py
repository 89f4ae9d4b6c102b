"""Expected output, output loss and capacity factor per asset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import DEFAULT_LIMITS, HOURS_PER_DAY, AlarmLimits
from fleetwatt.functions import season
from fleetwatt.functions.dates import month_label, month_start
from fleetwatt.functions.numeric import known
from fleetwatt.functions.risk import is_anomalous
from fleetwatt.operators.joins import lookup_join_with_counts, with_asset_columns
from fleetwatt.operators.rollup import filter_with_asset_and_date
from fleetwatt.sources.scratch import materialize

_READING_COLUMNS = ["reading_id", "received_at", "asset_id", "date"]


def seasonal_factor(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each reading of a registered asset with the seasonal factor for its asset type and date."""
    enriched_df = with_asset_columns(
        readings.select(*_READING_COLUMNS), assets, "asset_type"
    )
    return enriched_df.select(
        *_READING_COLUMNS,
        "asset_type",
        season.seasonal_factor().alias("seasonal_factor"),
    )


def expected_output(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute expected output for each reading of a registered asset from its seasonally scaled mean efficiency."""
    actual_df = readings.select(
        *_READING_COLUMNS, known("output_kw").alias("output_kw")
    )
    expected_efficiency = season.expected_efficiency(F.col("base_efficiency"))
    return lookup_join_with_counts(
        actual_df,
        materialize(_base_levels(assets, readings)),
        ["asset_id"],
        "n_readings",
    ).select(
        *actual_df.columns,
        expected_efficiency.alias("expected_efficiency"),
        (F.col("capacity_kw") * expected_efficiency).alias("expected_output_kw"),
    )


def fault_output_loss(
    assets: DataFrame, readings: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the number of anomalous days per asset, with the expected and lost energy on those days."""
    fault_days_df = (
        filter_with_asset_and_date(readings)
        .groupBy("asset_id", "date")
        .agg(
            F.avg(known("efficiency")).alias("actual"),
            F.bool_or(is_anomalous(limits)).alias("faulty"),
        )
        .filter(F.col("faulty") & F.col("actual").isNotNull())
    )
    expected_efficiency = season.expected_efficiency(F.col("base_efficiency"))
    full_day_kwh = F.col("capacity_kw") * HOURS_PER_DAY
    return (
        fault_days_df.join(_base_levels(assets, readings), "asset_id")
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("fault_days"),
            F.sum(full_day_kwh * expected_efficiency).alias("expected_kwh"),
            F.sum(
                full_day_kwh
                * F.greatest(expected_efficiency - F.col("actual"), F.lit(0.0))
            ).alias("lost_kwh"),
        )
    )


def daily_output(readings: DataFrame) -> DataFrame:
    """Return the mean ``output_kw`` per asset and day, ignoring missing values."""
    measured_df = filter_with_asset_and_date(readings).filter(
        known("output_kw").isNotNull()
    )
    return measured_df.groupBy("asset_id", "date").agg(
        F.avg("output_kw").alias("output_kw")
    )


def calendar_capacity_factor(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute monthly capacity factor as energy (24 hours per reported day) over the calendar month's rated energy."""
    calendar_days = F.dayofmonth(F.last_day("month"))
    rated_kwh = known("capacity_kw") * HOURS_PER_DAY * calendar_days
    return (
        daily_output(readings)
        .groupBy("asset_id", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("days_reported"),
            (F.sum("output_kw") * HOURS_PER_DAY).alias("energy_kwh"),
        )
        .join(assets, "asset_id")
        .select(
            "asset_id",
            month_label("month").alias("month"),
            "days_reported",
            calendar_days.alias("calendar_days"),
            "energy_kwh",
            (F.try_divide("energy_kwh", rated_kwh) * 100).alias("capacity_factor_pct"),
        )
    )


def _base_levels(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the type, capacity, overall mean efficiency and reading count of each registered asset with readings."""
    return (
        readings.groupBy("asset_id")
        .agg(
            F.avg(known("efficiency")).alias("base_efficiency"),
            F.count("*").alias("n_readings"),
        )
        .join(
            assets.select(
                "asset_id", "asset_type", known("capacity_kw").alias("capacity_kw")
            ),
            "asset_id",
        )
    )

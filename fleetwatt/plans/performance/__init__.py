"""Fleet performance queries: KPIs, trends, rankings and flags from the monthly metrics.

``start`` and ``end`` filter readings and logs to an inclusive date range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.domain import FLAG_THRESHOLD, LOW_MONTH_THRESHOLD
from fleetwatt.jobs.reports import write_flag_history
from fleetwatt.operators import performance, rollup
from fleetwatt.plans.period import END, START
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.scratch import scratch_folder


def sensor_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by asset and month, including unregistered assets."""
    return rollup.sensor_monthly(Fleet(spark, data_dir).readings)


def maintenance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate maintenance events, cost and hours by asset and month, including unregistered assets."""
    return rollup.maintenance_monthly(Fleet(spark, data_dir).logs)


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's monthly availability from its mean daily uptime."""
    return _load_sensor_metrics(spark, data_dir).select(
        "asset_id", "month", "avg_uptime", "availability_pct"
    )


def capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's monthly output as a percentage of its rated output, assuming a 30-day month."""
    columns = [
        "asset_id",
        "month",
        "total_output_kwh",
        "capacity_kw",
        "capacity_factor_pct",
    ]
    return _load_sensor_metrics(spark, data_dir).select(*columns)


def fleet_kpis(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the five fleet-level KPIs."""
    return performance.fleet_kpis(_load_monthly_metrics(spark, data_dir, start, end))


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate performance and maintenance cost by month and asset type."""
    return performance.monthly_trend(_load_monthly_metrics(spark, data_dir, start, end))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly output, efficiency and availability in long format for a chart with a metric selector."""
    return performance.trend_series(_load_sensor_metrics(spark, data_dir))


def fleet_monthly_view(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the monthly summary with asset counts and output in kWh."""
    return performance.fleet_monthly_view(
        _load_monthly_metrics(spark, data_dir, start, end)
    )


def asset_ranking(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return totals per asset in ascending order of efficiency."""
    return performance.asset_ranking(_load_monthly_metrics(spark, data_dir, start, end))


def asset_status(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FLAG_THRESHOLD,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return totals per asset with a status of critical, below threshold or OK."""
    return performance.asset_status(
        _load_monthly_metrics(spark, data_dir, start, end), threshold
    )


def underperformers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FLAG_THRESHOLD,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return assets below the efficiency threshold (78 percent by default), with their severity."""
    return performance.underperformers(
        _load_monthly_metrics(spark, data_dir, start, end), threshold
    )


def efficiency_rank_view(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rank assets by ascending efficiency within each asset type."""
    return performance.efficiency_rank_view(
        _load_monthly_metrics(spark, data_dir, start, end)
    )


def regional_comparison(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate efficiency, output and maintenance cost by region and asset type."""
    return performance.regional_comparison(
        _load_monthly_metrics(spark, data_dir, start, end)
    )


def regional_efficiency_view(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the regional comparison as exposed by the SQL view."""
    return performance.regional_efficiency_view(
        _load_monthly_metrics(spark, data_dir, start, end)
    )


def efficiency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean efficiency by region."""
    return performance.efficiency_by_region(_load_sensor_metrics(spark, data_dir))


def low_efficiency_months(
    spark: SparkSession, data_dir: str, threshold: float = LOW_MONTH_THRESHOLD
) -> DataFrame:
    """Return asset-months below the efficiency threshold (75 percent by default)."""
    return performance.low_efficiency_months(
        _load_sensor_metrics(spark, data_dir), threshold
    )


def asset_trend(
    spark: SparkSession,
    data_dir: str,
    asset: str = "WTG-001",
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the monthly history of one asset."""
    return performance.asset_trend(
        _load_sensor_metrics(spark, data_dir, start, end), asset
    )


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly output with prior-month, prior-year and year-to-date values."""
    return performance.period_comparison(_load_sensor_metrics(spark, data_dir))


def fleet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube by region, asset type and month, with all subtotals for drill-down."""
    return performance.fleet_cube(_load_monthly_metrics(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the assets and capacity flagged at each efficiency threshold from 50 to 100 percent."""
    return performance.threshold_sweep(_load_sensor_metrics(spark, data_dir))


def flag_history(
    spark: SparkSession,
    data_dir: str,
    threshold: float = FLAG_THRESHOLD,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Write month-end snapshots of each asset's flag, including when it was raised."""
    return write_flag_history(
        Fleet(spark, data_dir), scratch_folder(spark, "flags"), start, end, threshold
    )


def _load_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    fleet = Fleet(spark, data_dir, start, end)
    return rollup.monthly_asset_metrics(fleet.assets, fleet.readings, fleet.logs)


def _load_sensor_metrics(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    fleet = Fleet(spark, data_dir, start, end)
    return rollup.monthly_performance(fleet.assets, fleet.readings)

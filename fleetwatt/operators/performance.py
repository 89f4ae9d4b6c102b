"""Performance reports over the monthly metrics.

Means are unweighted means of the monthly values, never means of raw readings, so sampling frequency
does not affect an asset's weight. "ytd" covers whichever months the caller passes in.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.domain import CRITICAL_THRESHOLD, FLAG_THRESHOLD, LOW_MONTH_THRESHOLD
from fleetwatt.functions import measures
from fleetwatt.functions.measures import COMPARISON_DECIMALS
from fleetwatt.functions.numeric import (
    clamp,
    exact_mean,
    round_half_away,
    round_half_even,
    sum_or_zero,
    total_sql,
)
from fleetwatt.operators.ordering import with_rank
from fleetwatt.sources.scratch import materialize

OK = "OK"


def fleet_kpis(metrics: DataFrame) -> DataFrame:
    """Return a single row with the five fleet-level KPIs."""
    output_mwh_sql = total_sql("total_output_kwh", 1, "bround", shift=3)
    cost_sql = total_sql("total_maintenance_cost", 2, "bround")
    return metrics.agg(
        F.expr(f"coalesce({output_mwh_sql}, 0d)").alias("total_output_mwh"),
        round_half_even(exact_mean("avg_efficiency") * 100, 2).alias(
            "avg_fleet_efficiency"
        ),
        round_half_even(exact_mean("availability_pct"), 2).alias(
            "avg_availability_pct"
        ),
        F.expr(f"coalesce({cost_sql}, 0d)").alias("total_maintenance_cost"),
        F.count_distinct("asset_id").alias("total_assets"),
    )


def monthly_trend(metrics: DataFrame) -> DataFrame:
    """Return performance and maintenance cost, grouped and sorted by month and asset type."""
    return (
        metrics.groupBy("month", "asset_type")
        .agg(
            *_chart_measures(),
            F.expr(measures.CAPACITY_FACTOR_PCT).alias("capacity_factor_pct"),
            F.sum("maintenance_events").alias("maintenance_events"),
            F.expr(measures.COST_CAD).alias("maintenance_cost_cad"),
        )
        .orderBy("month", "asset_type")
    )


def trend_series(metrics: DataFrame) -> DataFrame:
    """Return monthly efficiency, output and availability in long format, for a chart with a metric selector."""
    wide_df = metrics.groupBy("month", "asset_type").agg(*_chart_measures())
    return wide_df.unpivot(["month", "asset_type"], None, "metric", "value")


def fleet_monthly_view(metrics: DataFrame) -> DataFrame:
    """Return the monthly summary for SQL users, with asset counts and output in kWh."""
    return (
        metrics.groupBy("month", "asset_type")
        .agg(
            # Metrics have one row per asset and month, so the row count equals the distinct asset count.
            F.count("*").alias("asset_count"),
            F.expr(measures.EFFICIENCY_PCT).alias("avg_efficiency_pct"),
            F.expr(measures.OUTPUT_KWH).alias("total_output_kwh"),
            F.expr(measures.AVAILABILITY_PCT).alias("avg_availability_pct"),
            F.expr(measures.CAPACITY_FACTOR_PCT).alias("avg_capacity_factor_pct"),
            F.sum("maintenance_events").alias("total_maintenance_events"),
            F.expr(measures.COST_CAD).alias("total_maintenance_cost_cad"),
        )
        .orderBy("month", "asset_type")
    )


def asset_totals(metrics: DataFrame) -> DataFrame:
    """Return unsorted totals per asset, the shared input of the ranking, flag and status reports."""
    return metrics.groupBy("asset_id", "asset_type", "region").agg(
        F.expr(measures.EFFICIENCY_PCT).alias("ytd_efficiency_pct"),
        F.expr(measures.OUTPUT_MWH).alias("ytd_output_mwh"),
        F.sum("maintenance_events").alias("ytd_maintenance_events"),
        F.expr(measures.COST_CAD).alias("ytd_cost_cad"),
        F.expr(measures.AVAILABILITY_PCT).alias("ytd_availability_pct"),
    )


def sort_by_efficiency(totals: DataFrame) -> DataFrame:
    """Sort ``asset_totals`` rows by ascending efficiency."""
    return totals.orderBy("ytd_efficiency_pct", "asset_id")


def flagged(
    totals: DataFrame,
    threshold: float = FLAG_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Return ``asset_totals`` rows with efficiency strictly below ``threshold``, adding a flag reason."""
    return totals.filter(_is_efficiency_below(threshold)).withColumn(
        "flag_reason", _flag_reason(critical)
    )


def status(
    threshold: float = FLAG_THRESHOLD, critical: float = CRITICAL_THRESHOLD
) -> Column:
    """Return the flag reason or ``OK`` based on ``ytd_efficiency_pct``, or null if the efficiency is null."""
    return F.when(_is_efficiency_below(threshold), _flag_reason(critical)).when(
        ~_is_efficiency_below(threshold), OK
    )


def asset_ranking(metrics: DataFrame) -> DataFrame:
    """Return totals per asset, sorted by ascending efficiency."""
    return sort_by_efficiency(asset_totals(metrics))


def asset_status(
    metrics: DataFrame,
    threshold: float = FLAG_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Return totals per asset with a ``status`` column."""
    return asset_totals(metrics).withColumn("status", status(threshold, critical))


def underperformers(
    metrics: DataFrame,
    threshold: float = FLAG_THRESHOLD,
    critical: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Return assets whose reported efficiency is strictly below ``threshold``, lowest first, with a flag reason."""
    return sort_by_efficiency(flagged(asset_totals(metrics), threshold, critical))


def efficiency_rank_view(metrics: DataFrame) -> DataFrame:
    """Return each asset's totals and efficiency rank within its type. Rank 1 is least efficient; ties share a rank."""
    totals = metrics.groupBy("asset_id", "asset_type", "region").agg(
        F.expr(measures.EFFICIENCY_PCT).alias("ytd_avg_efficiency_pct"),
        F.expr(measures.OUTPUT_KWH).alias("ytd_output_kwh"),
        F.sum("maintenance_events").alias("ytd_maintenance_events"),
        F.expr(measures.COST_CAD).alias("ytd_maintenance_cost_cad"),
        F.expr(measures.AVAILABILITY_PCT).alias("ytd_availability_pct"),
        F.expr(measures.EFFICIENCY_SCORE).alias("score"),
    )
    score_bucket = F.expr(measures.SCORE_BAND)
    return with_rank(
        materialize(totals),
        ["asset_type"],
        "score",
        score_bucket,
        "efficiency_rank_asc",
    ).drop("score")


def regional_comparison(metrics: DataFrame) -> DataFrame:
    """Return efficiency, output and maintenance cost per region and asset type, most efficient first."""
    return (
        metrics.groupBy("region", "asset_type")
        .agg(
            F.count_distinct("asset_id").alias("assets"),
            F.expr(measures.EFFICIENCY_PCT).alias("avg_efficiency_pct"),
            F.expr(measures.REGIONAL_OUTPUT_MWH).alias("total_output_mwh"),
            F.expr(measures.COST_CAD).alias("total_cost_cad"),
        )
        .orderBy(F.desc("avg_efficiency_pct"), "region", "asset_type")
    )


def regional_efficiency_view(metrics: DataFrame) -> DataFrame:
    """Return the regional comparison with the column names that SQL users expect."""
    return regional_comparison(metrics).withColumnRenamed("assets", "asset_count")


def efficiency_by_region(metrics: DataFrame) -> DataFrame:
    """Return the mean efficiency per region across all asset types."""
    return metrics.groupBy("region").agg(
        F.expr(measures.EFFICIENCY_PCT).alias("avg_efficiency_pct")
    )


def low_efficiency_months(
    metrics: DataFrame, threshold: float = LOW_MONTH_THRESHOLD
) -> DataFrame:
    """Return asset-months whose unrounded mean efficiency is strictly below ``threshold``, lowest first."""
    efficiency = F.col("avg_efficiency")
    return (
        metrics.filter(round_half_away(efficiency, COMPARISON_DECIMALS) < threshold)
        .orderBy(efficiency, "asset_id", "month")
        .select(
            "asset_id",
            "month",
            round_half_away(efficiency * 100, 2).alias("efficiency_pct"),
        )
    )


def asset_trend(metrics: DataFrame, asset_id: str) -> DataFrame:
    """Return the monthly history of one asset."""
    history_df = metrics.filter(F.col("asset_id") == asset_id)
    return history_df.select(
        "month", "total_output_kwh", "avg_efficiency", "availability_pct"
    ).orderBy("month")


def period_comparison(metrics: DataFrame) -> DataFrame:
    """Return monthly output per asset with previous-month, same-month-last-year and year-to-date values."""
    first_day = F.col("month").cast("date")
    monthly_df = metrics.select(
        "asset_id",
        "month",
        F.col("total_output_kwh").alias("output_kwh"),
        F.year(first_day).alias("year"),
        (F.year(first_day) * 12 + F.month(first_day)).alias("month_no"),
    )
    asset_window = Window.partitionBy("asset_id").orderBy("month_no")
    ytd_window = Window.partitionBy("asset_id", "year").orderBy("month_no")
    return monthly_df.select(
        "asset_id",
        "month",
        "output_kwh",
        F.max("output_kwh")
        .over(asset_window.rangeBetween(-1, -1))
        .alias("previous_month_kwh"),
        F.max("output_kwh")
        .over(asset_window.rangeBetween(-12, -12))
        .alias("previous_year_kwh"),
        F.sum("output_kwh").over(ytd_window).alias("year_to_date_kwh"),
    )


def fleet_cube(metrics: DataFrame) -> DataFrame:
    """Return KPIs for every combination of region, asset type and month. A null dimension marks a subtotal.

    An asset has one region and one type, so only subtotals across months could double-count it. Flagging
    its first month makes the distinct count additive, so the cube runs on a small pre-aggregated input.
    """
    dimensions = ["region", "asset_type", "month"]
    first_month = F.min("month").over(Window.partitionBy("asset_id"))
    preaggregated_df = (
        metrics.withColumn("is_first", F.col("month") == first_month)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("present"),
            F.count_if("is_first").alias("newcomers"),
            F.sum("avg_efficiency").alias("efficiency_sum"),
            F.count("avg_efficiency").alias("efficiency_count"),
            sum_or_zero("total_output_kwh").alias("output"),
            sum_or_zero("total_maintenance_cost").alias("cost"),
        )
    )
    return preaggregated_df.cube(*dimensions).agg(
        F.when(F.grouping("month") == 1, F.sum("newcomers"))
        .otherwise(F.sum("present"))
        .alias("assets"),
        (F.try_divide(F.sum("efficiency_sum"), F.sum("efficiency_count")) * 100).alias(
            "avg_efficiency_pct"
        ),
        sum_or_zero("output").alias("total_output_kwh"),
        sum_or_zero("cost").alias("total_cost_cad"),
    )


def threshold_sweep(
    metrics: DataFrame, lowest_pct: int = 50, highest_pct: int = 100
) -> DataFrame:
    """Return the asset count and capacity that each whole-percent threshold would flag, per asset type."""
    score = F.expr(measures.EFFICIENCY_PCT).alias("score")
    scores_df = metrics.groupBy("asset_id", "asset_type", "capacity_kw").agg(score)
    whole_pct = F.floor(clamp(F.col("score"), lowest_pct - 1, highest_pct))
    histogram_df = (
        scores_df.filter(F.col("score").isNotNull())
        .groupBy("asset_type", whole_pct.alias("whole_pct"))
        .agg(
            F.count("*").alias("assets"),
            sum_or_zero("capacity_kw").alias("capacity_kw"),
        )
    )
    return (
        histogram_df.withColumn(
            "threshold_pct",
            F.explode(F.sequence(F.lit(lowest_pct), F.lit(highest_pct))),
        )
        .withColumn("flagged", F.col("whole_pct") < F.col("threshold_pct"))
        .groupBy("asset_type", "threshold_pct")
        .agg(
            F.sum("assets").alias("scored_assets"),
            F.sum(F.when(F.col("flagged"), F.col("assets")).otherwise(0)).alias(
                "flagged_assets"
            ),
            sum_or_zero("if(flagged, capacity_kw, NULL)").alias("flagged_capacity_kw"),
        )
    )


def _chart_measures() -> list[Column]:
    return [
        F.expr(measures.EFFICIENCY_PCT).alias("avg_efficiency_pct"),
        F.expr(measures.OUTPUT_MWH).alias("output_mwh"),
        F.expr(measures.AVAILABILITY_PCT).alias("availability_pct"),
    ]


def _as_pct(ratio: float) -> float:
    """Convert a ratio to a percentage using Decimal, since 0.55 * 100 slightly exceeds 55 in floating point."""
    return float(Decimal(str(ratio)) * 100)


def _is_efficiency_below(ratio: float) -> Column:
    return F.col("ytd_efficiency_pct") < _as_pct(ratio)


def _flag_reason(critical: float) -> Column:
    return F.when(
        _is_efficiency_below(critical), f"Critical (<{_as_pct(critical):g}%)"
    ).otherwise("Below threshold")

"""Reliability metrics that relate failures, repairs and technicians over time.

Date range joins between events are avoided because they grow quadratically for assets with many events.
Instead, events are aggregated to one row per asset and day and compared using window functions.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.domain import DEFAULT_LIMITS, FLAG_THRESHOLD, HOURS_PER_DAY, AlarmLimits
from fleetwatt.functions.dates import (
    asset_days,
    month_label,
    month_start,
    validate_date_range,
)
from fleetwatt.functions.numeric import exact_sum, known, sum_or_zero
from fleetwatt.functions.risk import is_anomalous
from fleetwatt.functions.rules import first_matching_rule
from fleetwatt.functions.work import is_open, is_repair
from fleetwatt.operators.anomalies import high_risk_days
from fleetwatt.operators.daily import daily_efficiency
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.ordering import exact_median, with_row_number
from fleetwatt.operators.performance import underperformers
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.rollup import ASSET_DAY, filter_with_asset_and_date
from fleetwatt.operators.versions import current_jobs
from fleetwatt.sources.schemas import nan_to_null
from fleetwatt.sources.scratch import materialize

# Alarm thresholds to evaluate for each sensor, spread around the defaults.
CANDIDATE_THRESHOLDS = {
    "temperature_c": (55, 60, 65, 70, 75, 80),
    "vibration_mm": (1.0, 1.5, 2.0, 2.5, 3.0, 4.0),
}


def alert_response(
    assets: DataFrame,
    readings: DataFrame,
    logs: DataFrame,
    within_days: int = 14,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Match each high-risk day to the asset's first repair 0 to ``within_days`` days later, or nulls if none."""
    alerts = high_risk_days(readings, limits).withColumn("is_alert", F.lit(True))
    repairs = (
        filter_with_asset_and_date(current_jobs(logs, *ASSET_DAY, "maintenance_type"))
        .filter(is_repair())
        .groupBy(*ASSET_DAY)
        .agg(F.struct("date", F.min("log_id").alias("log_id")).alias("repair"))
    )
    lookahead_window = Window.partitionBy("asset_id").orderBy(F.desc("date"))
    response_days = F.datediff("response.date", "date")
    return (
        union_by_name([alerts, repairs])
        .withColumn("response", F.min("repair").over(lookahead_window))
        .filter("is_alert")
        .join(assets, "asset_id", "left_semi")
        .withColumn("response", F.when(response_days <= within_days, F.col("response")))
        .select(
            "asset_id",
            F.col("date").alias("alert_date"),
            "response.log_id",
            F.col("response.date").alias("repair_date"),
            response_days.alias("response_days"),
        )
    )


def maintenance_effect(
    assets: DataFrame, readings: DataFrame, logs: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return each current job with its asset's mean daily efficiency over the ``window_days`` before and after it."""
    jobs = materialize(
        filter_with_asset_and_date(current_jobs(logs, *ASSET_DAY, "maintenance_type"))
    )
    maintenance_days = (
        jobs.select(*ASSET_DAY).distinct().join(assets, "asset_id", "left_semi")
    )
    before_window = asset_days(-window_days, -1)
    after_window = asset_days(1, window_days)
    effects = (
        union_by_name([daily_efficiency(assets, readings), maintenance_days])
        .withColumns(
            {
                "days_before": F.count("daily_efficiency").over(before_window),
                "days_after": F.count("daily_efficiency").over(after_window),
                "efficiency_before": F.avg("daily_efficiency").over(before_window),
                "efficiency_after": F.avg("daily_efficiency").over(after_window),
            }
        )
        .filter(F.col("daily_efficiency").isNull())
        .drop("daily_efficiency")
    )
    return lookup_join(jobs, materialize(effects), ASSET_DAY).select(
        *jobs.columns, *effects.columns[2:]
    )


def reliability_by_maker(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute mean days between failures, mean repair hours and repair cost per asset, by type and manufacturer."""
    per_asset = (
        filter_with_asset_and_date(
            current_jobs(
                logs, *ASSET_DAY, "maintenance_type", "duration_hours", "cost_cad"
            )
        )
        .filter(is_repair())
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("repairs"),
            # The gaps between consecutive repair dates sum to the span from the first to the last.
            F.datediff(F.max("date"), F.min("date")).alias("span"),
            (F.count_distinct("date") - 1).alias("gaps"),
            exact_sum("duration_hours").alias("hours"),
            F.count(known("duration_hours")).alias("timed"),
            exact_sum("cost_cad").alias("cost"),
        )
    )
    return (
        assets.join(per_asset, "asset_id", "left")
        .groupBy("asset_type", "manufacturer")
        .agg(
            F.count("*").alias("assets"),
            F.coalesce(F.sum("repairs"), F.lit(0)).alias("repairs"),
            F.try_divide(F.sum("span"), F.sum("gaps")).alias("mean_days_between"),
            F.try_divide(exact_sum("hours"), F.sum("timed")).alias("mean_repair_hours"),
            (sum_or_zero("cost") / F.count("*")).alias("cost_per_asset_cad"),
        )
    )


def technician_scorecard(logs: DataFrame, follow_up_days: int = 30) -> DataFrame:
    """Compute each technician's workload, median job duration, resolution rate and jobs with a follow-up repair."""
    jobs = materialize(
        nan_to_null(
            current_jobs(
                logs,
                *ASSET_DAY,
                "maintenance_type",
                "duration_hours",
                "technician",
                "resolved",
            )
        )
    )
    days_with_follow_up = (
        filter_with_asset_and_date(jobs)
        .groupBy(*ASSET_DAY)
        .agg(F.bool_or(is_repair()).alias("repaired"))
        .select(
            *ASSET_DAY,
            F.bool_or("repaired").over(asset_days(1, follow_up_days)).alias("relapsed"),
        )
        .filter("relapsed")
    )
    assigned_jobs = jobs.filter(F.col("technician").isNotNull())
    workload = (
        lookup_join(assigned_jobs, materialize(days_with_follow_up), ASSET_DAY, "left")
        .groupBy("technician")
        .agg(
            F.count("*").alias("jobs"),
            F.count_distinct("asset_id").alias("assets_served"),
            (F.count_if("resolved") / F.count("*") * 100).alias("resolution_rate_pct"),
            F.count_if("relapsed").alias("repaired_again"),
        )
    )
    medians = exact_median(
        assigned_jobs, ["technician"], "duration_hours", "median_hours"
    )
    return workload.join(medians, "technician", "left").select(
        "technician",
        "jobs",
        "assets_served",
        "median_hours",
        "resolution_rate_pct",
        "repaired_again",
    )


def downtime_causes(
    assets: DataFrame,
    readings: DataFrame,
    logs: DataFrame,
    start: date,
    end: date,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate downtime hours and lost capacity from ``start`` to ``end`` by month, asset type and cause.

    A day's cause is the first that applies: a ``repair``, other ``work``, an ``anomaly``, or ``unexplained``.
    A day without a valid uptime value counts as neither uptime nor downtime. It is reported under its cause in
    ``unreported_days`` and ``unreported_hours``, as is every day on which a registered asset had no events.
    """
    validate_date_range(start, end)
    valid_uptime = F.when(
        F.col("uptime_hours").between(0, HOURS_PER_DAY), F.col("uptime_hours")
    )
    events = union_by_name(
        [readings, current_jobs(logs, *ASSET_DAY, "maintenance_type")]
    )
    cause_rules = {
        "repair": F.bool_or(is_repair()),
        "work": F.count("log_id") > 0,
        "anomaly": F.bool_or(is_anomalous(limits)),
        "unexplained": F.lit(True),
    }
    observed_days = (
        filter_with_asset_and_date(events)
        .filter(F.col("date").between(start, end))
        .groupBy(*ASSET_DAY)
        .agg(
            (HOURS_PER_DAY - F.avg(valid_uptime)).alias("hours"),
            first_matching_rule(cause_rules).alias("cause"),
        )
        .join(assets, "asset_id")
        .select(
            month_start("date").alias("month"),
            "asset_type",
            "cause",
            "hours",
            "capacity_kw",
            "date",
        )
    )
    # A month's missing days are its expected asset-days minus those with at least one event.
    months = F.explode(
        F.sequence(F.lit(start.replace(day=1)), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    )
    days_in_range = (
        F.datediff(
            F.least(F.last_day("month"), F.lit(end)), F.greatest("month", F.lit(start))
        )
        + 1
    )
    expected_days = assets.groupBy("asset_type").count().withColumn("month", months)
    expected_days = expected_days.withColumns(
        {"due": F.col("count") * days_in_range, "cause": F.lit("unexplained")}
    )
    missing_days = F.col("due") - F.sum("heard").over(
        Window.partitionBy("month", "asset_type")
    )
    return (
        union_by_name([observed_days, expected_days])
        .groupBy("month", "asset_type", "cause")
        .agg(
            F.count_if(F.col("hours") > 0).alias("asset_days"),
            sum_or_zero("hours").alias("downtime_hours"),
            sum_or_zero("hours * capacity_kw / 1000").alias("unavailable_mwh"),
            (F.count("date") - F.count("hours")).alias("unreported_days"),
            F.count("date").alias("heard"),
            F.sum("due").alias("due"),
        )
        .withColumn(
            "unreported_days",
            F.col("unreported_days") + F.coalesce(missing_days, F.lit(0)),
        )
        .withColumns(
            {
                "month": month_label("month"),
                "unreported_hours": F.col("unreported_days") * HOURS_PER_DAY,
            }
        )
        .filter("asset_days + unreported_days > 0")
        .drop("heard", "due")
    )


def alarm_limit_sweep(
    assets: DataFrame,
    readings: DataFrame,
    logs: DataFrame,
    end: date,
    candidate_thresholds: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS,
    warning_days: int = 7,
) -> DataFrame:
    """Backtest each sensor's candidate alarm thresholds against the repairs up to ``end``, per asset type.

    An alarm day is ``confirmed`` if a repair followed 1 to ``warning_days`` days later, and ``open`` if none has
    yet but that window extends past ``end``. ``precision_pct`` is the confirmed share of non-open alarm days.
    ``recall_pct`` is the share of ``repairs`` preceded by an alarm; an asset's repairs on the same day count once.
    """
    events = union_by_name(
        [readings, current_jobs(logs, *ASSET_DAY, "maintenance_type")]
    )
    daily_stats = (
        filter_with_asset_and_date(events)
        .filter(F.col("date") <= end)
        .groupBy(*ASSET_DAY)
        .agg(
            F.bool_or(is_repair()).alias("repaired"),
            *(F.max(known(s)).alias(s) for s in candidate_thresholds),
        )
        .join(assets.select("asset_id", "asset_type"), "asset_id")
        .withColumn(
            "failing", F.count_if("repaired").over(asset_days(1, warning_days)) > 0
        )
        .withColumns(
            {
                f"{s}_before": F.max(s).over(asset_days(-warning_days, -1))
                for s in candidate_thresholds
            }
        )
    )
    is_pending = ~F.col("failing") & (F.date_add("date", warning_days) > end)

    def evaluate_threshold(sensor: str, threshold: float) -> Column:
        is_alarm = F.col(sensor) > threshold
        n_confirmed = F.count_if(is_alarm & F.col("failing"))
        n_open = F.count_if(is_alarm & is_pending)
        n_warned = F.count_if(
            F.col("repaired") & (F.col(f"{sensor}_before") > threshold)
        )
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.lit(float(threshold)).alias("alarm_limit"),
            F.count_if(is_alarm).alias("alarm_days"),
            n_confirmed.alias("confirmed_days"),
            n_open.alias("open_days"),
            (F.try_divide(n_confirmed, F.count_if(is_alarm) - n_open) * 100).alias(
                "precision_pct"
            ),
            F.count_if("repaired").alias("repairs"),
            n_warned.alias("warned_repairs"),
            (F.try_divide(n_warned, F.count_if("repaired")) * 100).alias("recall_pct"),
        )

    evaluations = F.array(
        *(
            evaluate_threshold(sensor, value)
            for sensor, values in candidate_thresholds.items()
            for value in values
        )
    )
    return (
        daily_stats.groupBy("asset_type")
        .agg(evaluations.alias("trials"))
        .select("asset_type", F.inline("trials"))
    )


def review_worklist(
    assets: DataFrame,
    readings: DataFrame,
    logs: DataFrame,
    metrics: DataFrame,
    threshold: float = FLAG_THRESHOLD,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rank the assets that need review in each region: flagged first, then by high-risk days and open jobs."""
    issues = union_by_name(
        [
            underperformers(metrics, threshold).select(
                "asset_id", F.lit(True).alias("flag")
            ),
            high_risk_days(readings, limits).select(
                "asset_id", F.lit(True).alias("risk_day")
            ),
            current_jobs(logs, "asset_id", "resolved")
            .filter(is_open())
            .select("asset_id", "log_id"),
        ]
    )
    per_asset = issues.groupBy("asset_id").agg(
        (F.count("flag") > 0).alias("flagged"),
        F.count("risk_day").alias("high_risk_days"),
        F.count("log_id").alias("open_jobs"),
    )
    worklist = assets.select("asset_id", "region").join(per_asset, "asset_id")
    priority_order = [
        F.desc("flagged"),
        F.desc("high_risk_days"),
        F.desc("open_jobs"),
        "asset_id",
    ]
    return with_row_number(worklist, ["region"], priority_order, "priority")

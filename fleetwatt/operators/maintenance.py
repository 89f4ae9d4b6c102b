"""Maintenance activity and cost reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import COSTLIEST_LIST_SIZE
from fleetwatt.functions.dates import (
    received_date,
    month_label,
    month_start,
    validate_date_range,
)
from fleetwatt.functions.numeric import (
    exact_sum,
    known,
    round_half_away,
    rounded_total,
    sum_or_zero,
    sum_sql,
)
from fleetwatt.functions.work import is_emergency, is_open
from fleetwatt.operators.ordering import in_order
from fleetwatt.operators.versions import current_jobs, versions_by_period
from fleetwatt.sources.schemas import nan_to_null
from fleetwatt.sources.scratch import materialize


def maintenance_breakdown(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Return count, duration, cost and resolution rate per asset type and maintenance type, highest cost first."""
    return _aggregate_by_maintenance_type(assets, logs).drop(
        "avg_cost_per_event_cad", "resolved_count"
    )


def maintenance_by_type_view(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the breakdown for SQL users, with mean cost per event and the resolved count instead of a rate."""
    return _aggregate_by_maintenance_type(assets, logs).drop("resolution_rate_pct")


def costliest_maintenance(
    logs: DataFrame, list_size: int = COSTLIEST_LIST_SIZE
) -> DataFrame:
    """Return the most expensive maintenance events, with null costs sorted last."""
    return (
        nan_to_null(logs)
        .orderBy(F.desc("cost_cad"), "log_id", "received_at")
        .select("asset_id", "date", "maintenance_type", "duration_hours", "cost_cad")
        .limit(list_size)
    )


def cost_by_event_type(logs: DataFrame) -> DataFrame:
    """Return the cost per maintenance type and its share of the total cost."""
    costs_df = logs.groupBy("maintenance_type").agg(
        exact_sum("cost_cad").alias("cost"),
        rounded_total("cost_cad", 2).alias("total_cost_cad"),
    )
    grand_total = costs_df.agg(exact_sum("cost")).scalar()
    return costs_df.select(
        "maintenance_type",
        "total_cost_cad",
        round_half_away(F.try_divide("cost", grand_total) * 100, 2).alias(
            "cost_share_pct"
        ),
    )


def emergency_events(logs: DataFrame) -> DataFrame:
    """Return a single row with the number of emergency events."""
    return logs.filter(is_emergency()).agg(F.count("*").alias("emergency_events"))


def cost_concentration(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Rank assets by the cost of their current jobs and add the cumulative share of total fleet cost."""
    costs_df = materialize(
        current_jobs(logs, "asset_id", "cost_cad")
        .groupBy("asset_id")
        .agg(rounded_total("cost_cad", 2).alias("total_cost_cad"))
        .filter(F.col("total_cost_cad") > 0)
        .join(assets, "asset_id", "left_semi")
    )
    decimal_cost = F.col("total_cost_cad").cast("decimal(27,2)")
    order_by = [F.desc("total_cost_cad"), "asset_id"]
    ranked_df = in_order(
        costs_df,
        [],
        order_by,
        running={"cost_rank": F.lit(1), "running_cost_cad": decimal_cost},
    )
    running_cost = F.col("running_cost_cad").cast("double")
    grand_total = costs_df.agg(F.sum(decimal_cost).cast("double")).scalar()
    return ranked_df.withColumns(
        {
            "running_cost_cad": running_cost,
            "running_share_pct": running_cost / grand_total * 100,
        }
    )


def open_work_backlog(
    assets: DataFrame, logs: DataFrame, start: date, end: date
) -> DataFrame:
    """Summarize unresolved jobs per region as known at each month end from ``start`` to ``end``."""
    validate_date_range(start, end)
    versions_df = versions_by_period(
        logs.select(
            "log_id",
            "asset_id",
            "date",
            "maintenance_type",
            "cost_cad",
            "resolved",
            "received_at",
        ),
        "log_id",
        month_start(received_date()),
    )
    first_month = F.greatest("from_period", F.lit(start.replace(day=1)))
    last_month = F.least(F.add_months("until_period", -1), F.lit(end.replace(day=1)))
    per_asset_df = (
        versions_df.filter(is_open() & (first_month <= last_month))
        .withColumn(
            "month",
            F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy("asset_id", "month")
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(is_emergency()).alias("emergencies"),
            exact_sum("cost_cad").alias("cost"),
            F.min("date").alias("oldest"),
        )
    )
    return (
        per_asset_df.join(assets, "asset_id")
        .groupBy("month", "region")
        .agg(
            F.sum("jobs").alias("open_jobs"),
            F.sum("emergencies").alias("open_emergencies"),
            sum_or_zero("cost").alias("open_cost_cad"),
            F.min("oldest").alias("oldest_date"),
        )
        .withColumn("month", month_label("month"))
    )


def _aggregate_by_maintenance_type(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate logs by asset type and maintenance type, pre-aggregating per asset to avoid join skew."""
    per_asset_df = logs.groupBy("asset_id", "maintenance_type").agg(
        F.count("*").alias("events"),
        F.count_if("resolved").alias("resolved"),
        exact_sum("duration_hours").alias("hours"),
        F.count(known("duration_hours")).alias("timed"),
        exact_sum("cost_cad").alias("cost"),
        F.count(known("cost_cad")).alias("billed"),
    )
    event_count = F.sum("events")
    resolved_count = F.sum("resolved")
    return (
        per_asset_df.join(assets, "asset_id")
        .groupBy("asset_type", "maintenance_type")
        .agg(
            event_count.alias("event_count"),
            round_half_away(F.expr(sum_sql("hours", "sum(timed)")), 1).alias(
                "avg_duration_hrs"
            ),
            rounded_total("cost", 2).alias("total_cost_cad"),
            round_half_away(resolved_count / event_count * 100, 1).alias(
                "resolution_rate_pct"
            ),
            round_half_away(F.expr(sum_sql("cost", "sum(billed)")), 2).alias(
                "avg_cost_per_event_cad"
            ),
            resolved_count.alias("resolved_count"),
        )
        .orderBy(F.desc("total_cost_cad"), "asset_type", "maintenance_type")
    )

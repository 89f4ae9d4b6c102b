"""Survival analysis of the time between repairs (Kaplan and Meier, 1958)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.functions.work import is_repair
from fleetwatt.operators.versions import current_jobs


def repair_survival(
    assets: DataFrame, logs: DataFrame, observed_until: date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability per asset type at each observed time between repairs.

    Intervals still open on ``observed_until`` are right-censored and count as at risk for their observed duration.
    """
    repair_days = (
        current_jobs(logs, "asset_id", "date", "maintenance_type")
        .filter(is_repair() & (F.col("date") <= observed_until))
        .select("asset_id", "date")
        .distinct()
        .join(assets.select("asset_id", "asset_type"), "asset_id")
    )
    duration_days = F.datediff(F.coalesce("next_repair", F.lit(observed_until)), "date")
    duration_counts = (
        repair_days.withColumn(
            "next_repair",
            F.lead("date").over(Window.partitionBy("asset_id").orderBy("date")),
        )
        .groupBy("asset_type", duration_days.alias("spell_days"))
        .agg(F.count("*").alias("spells"), F.count("next_repair").alias("failures"))
    )
    # With one row per type and duration, window partitions are bounded by the date range, not the fleet size.
    type_window = Window.partitionBy("asset_type")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        type_window.orderBy("spell_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(type_window.orderBy(F.desc("spell_days")))
        )
        .filter(F.col("failures") > 0)
        .select(
            "asset_type",
            "spell_days",
            "at_risk",
            "failures",
            survival.alias("survival"),
        )
    )

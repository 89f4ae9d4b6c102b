"""Detection of sustained efficiency losses with a cumulative sum (CUSUM) control chart (Page, 1954)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.operators.daily import daily_efficiency
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize

# Tolerance so that floating-point error does not trigger an alarm for a sum exactly at the threshold.
_EPSILON = 1e-9


def detect_efficiency_drift(
    assets: DataFrame,
    readings: DataFrame,
    warmup_days: int = 30,
    allowance: float = 0.04,
    alarm_threshold: float = 1.5,
) -> DataFrame:
    """Return one row per alarm, with the cumulative ``shortfall`` that triggered it.

    Efficiency is measured against the daily mean for the asset type, which removes season and weather effects.
    The first ``warmup_days`` set the asset's target. After that, daily shortfalls beyond the ``allowance``
    increase the sum and better days reduce it. Exceeding ``alarm_threshold`` raises an alarm and resets the sum.
    """
    daily = materialize(daily_efficiency(assets, readings, "asset_type"))
    type_means = daily.groupBy("asset_type", "date").agg(
        F.avg("daily_efficiency").alias("usual")
    )
    daily_margin = F.struct(
        "date", (F.col("daily_efficiency") - F.col("usual")).alias("margin")
    )

    def update_cusum(state: Column, day: Column) -> Column:
        shortfall = F.greatest(
            state["shortfall"] + F.col("target") - day["margin"] - allowance, F.lit(0.0)
        )
        alarm = F.struct(day["date"].alias("date"), shortfall.alias("shortfall"))
        reset_state = _cusum_state(
            F.lit(0.0), F.concat(state["alarms"], F.array(alarm))
        )
        return F.when(shortfall > alarm_threshold + _EPSILON, reset_state).otherwise(
            _cusum_state(shortfall, state["alarms"])
        )

    warmup_period = F.slice("days", 1, warmup_days)
    monitoring_period = F.slice("days", warmup_days + 1, F.size("days"))
    initial_state = _cusum_state(
        F.lit(0.0), F.array().cast("array<struct<date: date, shortfall: double>>")
    )
    # Resets make each day depend on the previous one, so collect each asset's days (one per date) into an array.
    return (
        lookup_join(daily, materialize(type_means), ["asset_type", "date"])
        .groupBy("asset_id")
        .agg(F.sort_array(F.collect_list(daily_margin)).alias("days"))
        .withColumn(
            "target",
            F.aggregate(warmup_period, F.lit(0.0), lambda acc, day: acc + day["margin"])
            / warmup_days,
        )
        .select(
            "asset_id",
            F.posexplode(
                F.aggregate(monitoring_period, initial_state, update_cusum)["alarms"]
            ),
        )
        .select(
            "asset_id",
            "col.date",
            (F.col("pos") + 1).cast("bigint").alias("alarm_no"),
            "col.shortfall",
        )
    )


def _cusum_state(shortfall: Column, alarms: Column) -> Column:
    return F.struct(shortfall.alias("shortfall"), alarms.alias("alarms"))

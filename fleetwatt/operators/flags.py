"""Point-in-time underperformance flags as of each monthly close."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.domain import FLAG_THRESHOLD
from fleetwatt.functions.dates import (
    received_date,
    month_label,
    month_start,
    validate_date_range,
)
from fleetwatt.functions.measures import EFFICIENCY_PCT
from fleetwatt.functions.numeric import exact_sum, known, sum_sql
from fleetwatt.operators.performance import OK, status
from fleetwatt.operators.rollup import filter_with_asset_and_date

# A month closes after this many days of the following month have passed.
CLOSING_DAYS = 5


def flag_history(
    assets: DataFrame,
    readings: DataFrame,
    start: date,
    end: date,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Return each registered asset's efficiency and status as of each monthly close from ``start`` to ``end``.

    A close includes the readings for that month and earlier months received by then, so late-arriving data never
    changes it. ``flagged_since`` is the first month in the row's run of consecutive flagged months.

    Readings are scanned once: each is aggregated under the first close that includes it.
    """
    validate_date_range(start, end)
    last_close = F.lit(end.replace(day=1))
    arrival_period = month_start(F.date_sub(received_date(), CLOSING_DAYS))
    first_close = F.greatest(
        month_start("date"), arrival_period, F.lit(start.replace(day=1))
    )
    partial_sums_df = (
        filter_with_asset_and_date(readings)
        .filter(known("efficiency").isNotNull() & (first_close <= last_close))
        .groupBy(
            "asset_id",
            month_start("date").alias("measured"),
            first_close.alias("first_close"),
        )
        .agg(exact_sum("efficiency").alias("total"), F.count("*").alias("n"))
    )
    close_months = F.explode(
        F.sequence("first_close", last_close, F.expr("INTERVAL 1 MONTH"))
    )
    asset_window = Window.partitionBy("asset_id").orderBy("month")
    is_flagged = F.col("status") != OK
    flag_start_month = F.when(
        is_flagged & (F.coalesce("previous_status", F.lit(OK)) == OK), F.col("month")
    )
    return (
        # Rows per asset are now bounded by the date range, and all later steps reuse this one shuffle by asset.
        partial_sums_df.repartition("asset_id")
        .join(assets, "asset_id", "left_semi")
        .withColumn("close", close_months)
        .groupBy("asset_id", "close", "measured")
        .agg(F.expr(sum_sql("total", divisor="sum(n)")).alias("avg_efficiency"))
        .groupBy("asset_id", month_label("close").alias("month"))
        .agg(F.expr(EFFICIENCY_PCT).alias("ytd_efficiency_pct"))
        .withColumn("status", status(threshold))
        .withColumn("previous_status", F.lag("status").over(asset_window))
        .withColumn(
            "flagged_since",
            F.when(is_flagged, F.max(flag_start_month).over(asset_window)),
        )
    )

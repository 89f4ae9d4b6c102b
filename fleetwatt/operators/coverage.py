"""Daily reporting coverage and data gaps for registered assets."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.functions.dates import validate_date_range


def asset_calendar(
    assets: DataFrame, readings: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per registered asset and day from ``start`` to ``end``, with its reading count."""
    days = _reporting_intervals(assets, readings, start, end).withColumn(
        "day", F.explode(F.sequence("date", "through"))
    )
    n_readings = F.when(F.col("day") == F.col("date"), F.col("n_readings")).otherwise(0)
    return days.filter(F.col("day") >= start).select(
        "asset_id", F.col("day").alias("date"), n_readings.alias("n_readings")
    )


def reading_gaps(
    assets: DataFrame, readings: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each run of consecutive days from ``start`` to ``end`` on which a registered asset has no readings."""
    is_leading = F.col("date") < start
    is_trailing = F.col("through") == end
    gap_type = (
        F.when(is_leading & is_trailing, "silent")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return (
        _reporting_intervals(assets, readings, start, end)
        .filter(F.col("through") > F.col("date"))
        .select(
            "asset_id",
            F.date_add("date", 1).alias("gap_start"),
            F.col("through").alias("gap_end"),
            F.datediff("through", "date").cast("bigint").alias("missing_days"),
            gap_type.otherwise("outage").alias("kind"),
        )
    )


def _reporting_intervals(
    assets: DataFrame, readings: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each reported ``date`` with ``through``: the day before the asset's next reported date, or ``end``.

    Each registered asset gets a sentinel row on the day before ``start`` to open its first interval.
    This avoids shuffling a cross join of assets and days.
    """
    validate_date_range(start, end)
    sentinel_date = start - timedelta(days=1)
    daily_counts = (
        readings.filter(
            F.col("asset_id").isNotNull() & F.col("date").between(start, end)
        )
        .groupBy("asset_id", "date")
        .agg(F.count("*").alias("n_readings"))
    )
    sentinel_rows = assets.select(
        "asset_id", F.lit(sentinel_date).alias("date"), F.lit(0).alias("n_readings")
    )
    asset_window = Window.partitionBy("asset_id").orderBy("date")
    return (
        daily_counts.unionByName(sentinel_rows)
        .withColumns(
            {
                "through": F.coalesce(
                    F.date_sub(F.lead("date").over(asset_window), 1), F.lit(end)
                ),
                "registered": F.first("date").over(asset_window) == sentinel_date,
            }
        )
        .filter("registered")
    )

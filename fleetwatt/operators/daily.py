"""Daily efficiency metrics: rolling averages per asset and comparisons with peer assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.dates import asset_days, month_label, month_start
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.ordering import exact_median
from fleetwatt.operators.rollup import filter_with_asset_and_date
from fleetwatt.sources.scratch import materialize


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have an asset ID, a date and an efficiency between 0 and 1."""
    return filter_with_asset_and_date(readings).filter(
        F.col("efficiency").between(0, 1)
    )


def daily_efficiency(
    assets: DataFrame, readings: DataFrame, *asset_columns: str
) -> DataFrame:
    """Return the mean plausible efficiency per registered asset and day, joined with ``asset_columns``.

    The result has at most one row per asset and day, regardless of sampling frequency.
    """
    daily_df = (
        filter_plausible_readings(readings)
        .groupBy("asset_id", "date")
        .agg(F.avg("efficiency").alias("daily_efficiency"))
    )
    return daily_df.join(assets.select("asset_id", *asset_columns), "asset_id")


def rolling_efficiency(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Return daily efficiency with rolling averages over 7 and 30 calendar days, ignoring missing days."""
    window_7d = asset_days(-6, 0)
    window_30d = asset_days(-29, 0)
    return daily_efficiency(assets, readings).withColumns(
        {
            "efficiency_7d": F.avg("daily_efficiency").over(window_7d),
            "efficiency_30d": F.avg("daily_efficiency").over(window_30d),
            "days_30d": F.count("*").over(window_30d),
        }
    )


def peer_deviation(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each asset's monthly efficiency with the daily median for its asset type and region.

    Peers share the same season and weather, so a ratio below 1 indicates an asset-specific problem.
    """
    peer_keys = ["date", "region", "asset_type"]
    daily_df = materialize(daily_efficiency(assets, readings, "region", "asset_type"))
    medians_df = materialize(
        exact_median(daily_df, peer_keys, "daily_efficiency", "peer_median")
    )
    return (
        lookup_join(daily_df, medians_df, peer_keys)
        .groupBy("asset_id", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("days_compared"),
            F.avg("daily_efficiency").alias("own_efficiency"),
            F.avg("peer_median").alias("peer_efficiency"),
        )
        .withColumns(
            {
                "month": month_label("month"),
                "peer_ratio": F.try_divide("own_efficiency", "peer_efficiency"),
            }
        )
    )

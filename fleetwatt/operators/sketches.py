"""Aggregations based on sketches whose size does not grow with the fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.domain import DEFAULT_LIMITS, SENSORS, AlarmLimits
from fleetwatt.functions.dates import received_date, month_label, month_start
from fleetwatt.functions.numeric import known
from fleetwatt.functions.risk import is_anomalous
from fleetwatt.operators.joins import lookup_join, with_asset_columns
from fleetwatt.operators.rollup import filter_with_asset_and_date
from fleetwatt.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# Number of hash buckets per month in the first pass of ``find_heavy_hitter_assets``.
COARSE_COUNTERS = 8192


def sensor_quantiles(
    assets: DataFrame, readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate sensor percentiles per asset type and month, with a relative rank error of at most ``rank_error``."""
    sensor_values = filter_with_asset_and_date(readings).select(
        "asset_id",
        month_start("date").alias("month"),
        *(known(sensor).alias(sensor) for sensor in SENSORS),
    )
    summaries = (
        F.struct(
            F.count(sensor).alias("n_values"),
            F.percentile_approx(
                sensor, list(QUANTILES.values()), round(1 / rank_error)
            ).alias("estimates"),
        ).alias(sensor)
        for sensor in SENSORS
    )
    return (
        with_asset_columns(sensor_values, assets, "asset_type")
        .groupBy("asset_type", "month")
        .agg(*summaries)
        .unpivot(["asset_type", "month"], list(SENSORS), "sensor", "summary")
        .select(
            "asset_type",
            month_label("month").alias("month"),
            "sensor",
            "summary.n_values",
            *(
                F.col("summary.estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
        .filter(F.col("n_values") > 0)
    )


def daily_alert_summaries(
    assets: DataFrame, readings: DataFrame, limits: AlarmLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count anomalous readings per region and day, with a mergeable HyperLogLog sketch of their asset ids."""
    return (
        filter_with_asset_and_date(readings)
        .filter(is_anomalous(limits))
        .groupBy("asset_id", "date")
        .agg(F.count("*").alias("alerts"))
        .join(assets, "asset_id")
        .groupBy("region", "date")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.hll_sketch_agg("asset_id", SKETCH_BITS).alias("asset_sketch"),
        )
    )


def alerting_assets(summaries: DataFrame) -> DataFrame:
    """Compute the trailing 30-day alert count and approximate distinct asset count for each daily summary."""
    window_end_dates = F.explode(F.sequence("date", F.date_add("date", 29)))
    return (
        summaries.withColumn("span_end", window_end_dates)
        .groupBy("region", "span_end")
        .agg(
            F.max("date").alias("date"),
            F.sum("alerts").alias("alerts_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("asset_sketch")).alias("assets_30d"),
        )
        .filter(F.col("date") == F.col("span_end"))
        .drop("span_end")
    )


def find_heavy_hitter_assets(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the assets that account for at least ``min_share`` of the readings received in a month.

    Counting by asset would shuffle most of the feed, so the first pass counts by hash bucket instead.
    A heavy hitter can only be in a bucket that itself reaches ``min_share``, and each month has at most
    ``1 / min_share`` such buckets, so the second pass computes exact counts for only a few candidate assets.
    """
    bucketed_readings = readings.filter(F.col("asset_id").isNotNull()).select(
        month_start(received_date()).alias("month"),
        F.pmod(F.xxhash64("asset_id"), F.lit(COARSE_COUNTERS)).alias("bucket"),
        "asset_id",
    )
    meets_min_share = F.col("count") / F.col("month_rows") >= min_share
    # Each month has one row per hash bucket, which bounds the window partition size.
    candidate_buckets = (
        bucketed_readings.groupBy("month", "bucket")
        .count()
        .withColumn("month_rows", F.sum("count").over(Window.partitionBy("month")))
        .filter(meets_min_share)
        .drop("count")
    )
    return (
        lookup_join(
            bucketed_readings, materialize(candidate_buckets), ["month", "bucket"]
        )
        .groupBy("month", "asset_id", "month_rows")
        .count()
        .filter(meets_min_share)
        .withColumn("month", month_label("month"))
        .withColumnRenamed("count", "estimated_rows")
    )

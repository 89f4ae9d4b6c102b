"""Per-asset vibration baselines, estimated by iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.numeric import known
from fleetwatt.operators.joins import lookup_join_with_counts
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.sources.scratch import materialize, release

# Tolerance so that floating-point error does not clip a value exactly on the boundary.
_EPSILON = 1e-9


def clipped_baseline(
    assets: DataFrame, readings: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Return the sigma-clipped mean vibration and an upper alarm limit for each registered asset.

    Each iteration drops values more than ``n_sigma`` standard deviations from the mean of the remaining
    values; the ``rounds`` column counts the iterations that dropped at least one.

    Readings are pre-aggregated into counts per value, so each iteration is a single weighted aggregation
    over only the assets that have not yet converged.
    """
    if n_sigma < 1:
        raise ValueError("clipping at under one deviation could drop every value")
    values = readings.select("asset_id", known("vibration_mm").alias("value")).dropna()
    initial_state = {"centre": F.lit(0.0), "n_values": F.lit(None).cast("bigint")}
    bins = materialize(
        values.groupBy("asset_id", "value").count().withColumns(initial_state)
    )

    clip_threshold = n_sigma * F.col("deviation") + _EPSILON
    has_outliers = (
        F.greatest(F.col("highest") - F.col("mean"), F.col("mean") - F.col("lowest"))
        > clip_threshold
    )
    converged = []
    while True:
        moments = materialize(_compute_moments(bins))
        converged.append(
            moments.filter(~has_outliers).withColumn("rounds", F.lit(len(converged)))
        )
        if moments.filter(has_outliers).isEmpty():
            break
        with_moments = lookup_join_with_counts(
            bins.drop(*initial_state),
            moments.filter(has_outliers),
            ["asset_id"],
            "n_bins",
        )
        inliers = materialize(
            with_moments.filter(
                F.abs(F.col("value") - F.col("mean")) <= clip_threshold
            ).select(bins.columns)
        )
        release(bins)
        bins = inliers
    release(bins)
    return (
        union_by_name(converged)
        .join(assets, "asset_id", "left_semi")
        .select(
            "asset_id",
            "n_values",
            "n_kept",
            "rounds",
            F.col("mean").alias("baseline_mm"),
            (F.col("mean") + n_sigma * F.col("deviation")).alias("limit_mm"),
        )
    )


def _compute_moments(bins: DataFrame) -> DataFrame:
    """Compute per-asset moments, centring on the previous approximate median to avoid catastrophic cancellation."""
    n_kept = F.sum("count")
    offset = F.col("value") - F.col("centre")
    mean_offset, mean_square = (
        F.sum(F.col("count") * term) / n_kept for term in (offset, offset * offset)
    )
    variance = F.when(
        F.min("value") < F.max("value"), mean_square - mean_offset * mean_offset
    )
    return bins.groupBy("asset_id").agg(
        F.coalesce(F.max("n_values"), n_kept).alias("n_values"),
        n_kept.alias("n_kept"),
        F.count("*").alias("n_bins"),
        F.least(
            F.greatest(F.max("centre") + mean_offset, F.min("value")), F.max("value")
        ).alias("mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("deviation"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.percentile_approx("value", 0.5, 100).alias("centre"),
    )

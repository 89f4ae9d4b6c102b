"""Operating profiles: assets clustered by efficiency, temperature, vibration and uptime."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.numeric import exact_mean
from fleetwatt.session import run_concurrently
from fleetwatt.sources.scratch import materialize

# Maps each profile feature to the measure it averages.
PROFILE_FEATURES = {
    "avg_efficiency": "efficiency",
    "avg_temperature_c": "temperature_c",
    "avg_vibration_mm": "vibration_mm",
    "avg_uptime": "uptime_hours",
}


def asset_segments(
    assets: DataFrame, readings: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Assign a zero-based ``segment`` to each registered asset with a complete profile.

    k-means can converge to a poor local optimum, so it is run with ``n_init`` seeds and the lowest-cost model is used.
    """
    profiles = materialize(
        readings.groupBy("asset_id")
        .agg(
            *(
                exact_mean(measure).alias(name)
                for name, measure in PROFILE_FEATURES.items()
            )
        )
        .dropna()
        .join(assets, "asset_id", "left_semi")
    )
    scores = _z_scores(profiles)
    if not scores:
        return profiles.withColumn("segment", F.lit(0))

    points = profiles.withColumn("features", array_to_vector(F.array(*scores)))
    estimators = (
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment")
        for seed in range(n_init)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _z_scores(profiles: DataFrame) -> list[Column]:
    """Return a fleet-wide z-score expression for each non-constant profile feature."""
    feature_stats = (
        F.struct(F.min(name) < F.max(name), F.avg(name), F.stddev_pop(name))
        for name in PROFILE_FEATURES
    )
    return [
        (F.col(name) - mean) / stddev
        for name, (has_variance, mean, stddev) in zip(
            PROFILE_FEATURES, profiles.agg(*feature_stats).first(), strict=True
        )
        if has_variance
    ]

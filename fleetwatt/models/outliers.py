"""Per-asset multivariate outlier detection on efficiency, temperature and vibration."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import DEFAULT_LIMITS, AlarmLimits
from fleetwatt.functions.risk import is_anomalous
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.versions import latest_versions
from fleetwatt.sources.scratch import materialize

MEASURES = {"e": "efficiency", "t": "temperature_c", "v": "vibration_mm"}

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
SCORE_LIMIT = 16.27

# Below this determinant the measures are nearly collinear, so distances are unreliable.
MIN_DETERMINANT = 1e-6


def multivariate_anomalies(
    assets: DataFrame,
    readings: DataFrame,
    cutoff: date,
    score_limit: float = SCORE_LIMIT,
    min_history: int = 60,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return current readings on or after ``cutoff`` that are outliers relative to their asset's earlier readings.

    ``score`` is the squared Mahalanobis distance. ``over_limit`` indicates whether the reading also
    exceeds the fixed alarm limits.
    """
    current = latest_versions(
        readings, "reading_id", "asset_id", "date", *MEASURES.values()
    )
    complete = materialize(current.drop("received_at").dropna())
    baselines = _baseline_statistics(
        complete.filter(F.col("date") < cutoff), min_history
    ).join(assets, "asset_id", "left_semi")
    return (
        lookup_join(
            complete.filter(F.col("date") >= cutoff),
            materialize(baselines),
            ["asset_id"],
        )
        .select(
            "reading_id",
            "asset_id",
            "date",
            _squared_mahalanobis_distance().alias("score"),
            is_anomalous(limits).alias("over_limit"),
        )
        .filter(F.col("score") > score_limit)
    )


def _baseline_statistics(history: DataFrame, min_history: int) -> DataFrame:
    """Compute per-asset means, standard deviations and correlations. A constant measure makes the determinant null."""
    means = {key: F.avg(name) for key, name in MEASURES.items()}
    stddevs = {
        key: F.when(F.min(name) < F.max(name), F.stddev_samp(name))
        for key, name in MEASURES.items()
    }
    correlations = {
        a
        + b: F.try_divide(
            F.covar_samp(MEASURES[a], MEASURES[b]), stddevs[a] * stddevs[b]
        )
        for a, b in ("et", "ev", "tv")
    }
    et, ev, tv = (F.col(pair) for pair in correlations)
    return (
        history.groupBy("asset_id")
        .agg(
            F.count("*").alias("n"),
            *(mean.alias(f"mean_{key}") for key, mean in means.items()),
            *(stddev.alias(f"deviation_{key}") for key, stddev in stddevs.items()),
            *(correlation.alias(pair) for pair, correlation in correlations.items()),
        )
        .withColumn("determinant", 1 + 2 * et * ev * tv - et * et - ev * ev - tv * tv)
        .filter((F.col("n") >= min_history) & (F.col("determinant") >= MIN_DETERMINANT))
    )


def _squared_mahalanobis_distance() -> Column:
    """Compute the squared distance from z-scores and the inverse correlation matrix, expanded using cofactors."""
    e, t, v = (
        F.try_divide(F.col(name) - F.col(f"mean_{key}"), f"deviation_{key}")
        for key, name in MEASURES.items()
    )
    et, ev, tv = F.col("et"), F.col("ev"), F.col("tv")
    squared_terms = (
        (1 - tv * tv) * e * e + (1 - ev * ev) * t * t + (1 - et * et) * v * v
    )
    cross_terms = (
        (ev * tv - et) * e * t + (et * tv - ev) * e * v + (et * ev - tv) * t * v
    )
    return (squared_terms + 2 * cross_terms) / F.col("determinant")

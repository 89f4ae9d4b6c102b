"""Baselines, forecasts and classifiers trained on historical fleet data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.jobs.scoring import score_with_saved_model, train_and_save_risk_model
from fleetwatt.models import (
    baseline,
    costs,
    drift,
    failure,
    forecast,
    outliers,
    seasons,
    segments,
    survival,
    work_types,
)
from fleetwatt.plans.period import CUTOFF, END
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.scratch import materialize, scratch_folder


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a vibration baseline and alarm threshold for each asset."""
    fleet = Fleet(spark, data_dir)
    return baseline.clipped_baseline(fleet.assets, fleet.readings)


def base_season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly efficiency into a baseline per asset and a seasonal component per asset type."""
    fleet = Fleet(spark, data_dir)
    return seasons.decompose_efficiency(fleet.assets, fleet.readings)


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual efficiency curve for each asset."""
    fleet = Fleet(spark, data_dir)
    return seasons.fit_seasonal_curves(fleet.assets, fleet.readings)


def efficiency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained efficiency losses too small to trigger the fixed threshold."""
    fleet = Fleet(spark, data_dir)
    return drift.detect_efficiency_drift(fleet.assets, fleet.readings)


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate outliers in each asset's recent efficiency, temperature and vibration readings."""
    fleet = Fleet(spark, data_dir)
    return outliers.multivariate_anomalies(fleet.assets, fleet.readings, CUTOFF)


def repair_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival probability by asset type and days since repair."""
    fleet = Fleet(spark, data_dir)
    return survival.repair_survival(fleet.assets, fleet.logs, END)


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the failure model, then score holdout days that have a complete one-week label window."""
    fleet = Fleet(spark, data_dir)
    model_dir = scratch_folder(spark, "models")
    features_df = materialize(
        failure.build_risk_features(fleet.assets, fleet.readings, fleet.logs)
    )
    train_and_save_risk_model(features_df, model_dir, CUTOFF)
    return score_with_saved_model(
        features_df, model_dir, CUTOFF, END - timedelta(days=failure.HORIZON_DAYS)
    )


def output_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each asset's daily output for the quarter after the training period, alongside actuals."""
    fleet = Fleet(spark, data_dir)
    return forecast.output_forecast(fleet.assets, fleet.readings, CUTOFF, END)


def repair_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of each recent job to impute missing costs and flag outliers."""
    fleet = Fleet(spark, data_dir)
    return costs.repair_cost_model(fleet.assets, fleet.logs, CUTOFF)


def work_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the maintenance type of recent jobs and jobs with a missing or invalid type."""
    return work_types.work_type_classifier(Fleet(spark, data_dir).logs, CUTOFF)


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five operating profiles."""
    fleet = Fleet(spark, data_dir)
    return segments.asset_segments(fleet.assets, fleet.readings)

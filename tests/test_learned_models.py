"""Test ML models for holdout accuracy, data leakage and valid predictions on dirty data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatt import Fleet
from fleetwatt.domain import MAINTENANCE_TYPES
from fleetwatt.jobs.scoring import score_with_saved_model, train_and_save_risk_model
from fleetwatt.models.costs import repair_cost_model
from fleetwatt.models.failure import build_risk_features
from fleetwatt.models.forecast import output_forecast
from fleetwatt.models.segments import PROFILE_FEATURES, asset_segments
from fleetwatt.models.work_types import work_type_classifier
from fleetwatt.plans import models
from fleetwatt.plans.index import duckdb_sql
from fleetwatt.plans.period import CUTOFF, END
from fleetwatt.sources.schemas import ASSETS, LOGS, READINGS
from tests.support import (
    NAN,
    assert_same_rows,
    asset,
    make_dataframe,
    log,
    reading,
    collect_tuples,
    run_duckdb,
)

# Query name -> (reference SQL for the non-prediction columns, prediction column, validity predicate).
LEARNED_MODELS = {
    "failure_risk": ("repair_outcomes", "risk", lambda risk: 0 <= risk <= 1),
    "output_forecast": ("forecast_days", "forecast_kw", lambda kw: 0 <= kw < math.inf),
    "repair_cost_model": (
        "recent_bills",
        "predicted_cost_cad",
        lambda cost: 0 < cost < math.inf,
    ),
    "work_type_classifier": (
        "jobs_to_classify",
        "predicted_type",
        lambda label: label in MAINTENANCE_TYPES,
    ),
    "asset_segments": (
        "operating_profiles",
        "segment",
        lambda segment: segment in range(5),
    ),
}


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Fleet:
    return Fleet(spark, sample_dir)


@pytest.mark.parametrize("name", LEARNED_MODELS)
def test_every_dirty_row_gets_valid_prediction(spark, untidy_dir, no_broadcast, name):
    reference_query, prediction_col, is_valid = LEARNED_MODELS[name]
    result = getattr(models, name)(spark, untidy_dir)
    _, expected = run_duckdb(untidy_dir, duckdb_sql(reference_query))
    assert expected
    assert_same_rows(result.drop(prediction_col), expected)
    assert all(is_valid(value) for (value,) in collect_tuples(result, prediction_col))


def test_failure_risk_ranks_failing_days_above_healthy_days(spark, sample_dir):
    scored = models.failure_risk(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        scored.risk[scored.repaired_next_7d == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores[None, :]).mean() > 0.8
    assert scored.risk.mean() == pytest.approx(scored.repaired_next_7d.mean(), abs=0.02)


def test_failure_risk_does_not_leak_future_data(sample, tmp_path):
    end_date = date(2024, 1, 2)

    def train_and_score(readings, logs):
        features = build_risk_features(sample.assets, readings, logs)
        train_and_save_risk_model(features, str(tmp_path), CUTOFF)
        return collect_tuples(
            score_with_saved_model(features, str(tmp_path), CUTOFF, end_date),
            "asset_id",
            "date",
            "risk",
        )

    as_of_filter = F.col("date") <= end_date
    as_of_scores = train_and_score(
        sample.readings.where(as_of_filter), sample.logs.where(as_of_filter)
    )
    assert_same_rows(as_of_scores, train_and_score(sample.readings, sample.logs))


def test_forecast_outperforms_historical_mean(spark, sample_dir):
    forecasts = (
        models.output_forecast(spark, sample_dir)
        .where("actual_kw IS NOT NULL AND baseline_kw > 0")
        .toPandas()
    )
    errors = (
        forecasts[["forecast_kw", "baseline_kw"]]
        .sub(forecasts.actual_kw, axis=0)
        .abs()
        .div(forecasts.baseline_kw, axis=0)
    )
    assert errors.forecast_kw.sum() < 0.88 * errors.baseline_kw.sum()


def test_forecast_does_not_leak_holdout_data(sample):
    def run_forecast(readings):
        return output_forecast(sample.assets, readings, CUTOFF, END).drop("actual_kw")

    assert_same_rows(
        run_forecast(sample.readings.where(F.col("date") < CUTOFF)),
        run_forecast(sample.readings),
    )


def test_cost_predictions_are_accurate_without_target_leakage(sample):
    predictions = repair_cost_model(sample.assets, sample.logs, CUTOFF)
    labeled = predictions.where("cost_cad > 0").toPandas()
    assert (
        (labeled.predicted_cost_cad - labeled.cost_cad).abs() / labeled.cost_cad
    ).median() < 0.14

    masked_logs = sample.logs.withColumn(
        "cost_cad", F.when(F.col("date") < CUTOFF, F.col("cost_cad"))
    )
    assert_same_rows(
        repair_cost_model(sample.assets, masked_logs, CUTOFF).drop("cost_cad"),
        predictions.drop("cost_cad"),
    )


@pytest.mark.parametrize(
    ("earlier_bills", "predicted"), [(0, 500.0), (1, 200.0), (3, 200.0)]
)
def test_costs_are_predicted_from_little_or_no_history(spark, earlier_bills, predicted):
    training_logs = [
        log(str(n), "a", "2023-05-05", duration_hours=4.0, cost_cad=400.0)
        for n in range(earlier_bills)
    ]
    logs = make_dataframe(
        spark,
        LOGS,
        [
            *training_logs,
            log("new", "b", "2024-01-01", maintenance_type="Novel", duration_hours=2.0),
        ],
    )
    assets = make_dataframe(
        spark, ASSETS, [asset("a"), asset("b", "Battery Bank", "Nowhere")]
    )
    assert_same_rows(
        repair_cost_model(assets, logs, CUTOFF), [("new", None, predicted)]
    )


def test_work_type_classifier_is_accurate_and_case_insensitive(sample):
    predictions = work_type_classifier(sample.logs, CUTOFF)
    labeled = predictions.where("known_type IS NOT NULL").toPandas()
    assert (labeled.known_type == labeled.predicted_type).mean() > 0.85
    assert_same_rows(
        work_type_classifier(sample.logs.withColumn("notes", F.upper("notes")), CUTOFF),
        predictions,
    )


def test_work_type_classifier_uses_end_of_long_note(spark):
    training_logs = [
        log(f"{label}{n}", "a", "2023-01-01", maintenance_type=label, notes=word)
        for label, word in (("Emergency", "fire"), ("Preventive", "grease"))
        for n in range(10 if label == "Emergency" else 20)
    ]
    unlabeled_logs = [
        log("long", None, None, notes="so " * 20_000 + "fire"),
        log("blank", None, None, duration_hours=NAN),
    ]
    predictions = work_type_classifier(
        make_dataframe(spark, LOGS, training_logs + unlabeled_logs), CUTOFF
    )
    assert dict(collect_tuples(predictions, "log_id", "predicted_type")) == {
        "long": "Emergency",
        "blank": "Preventive",
    }


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    profiles = models.asset_segments(spark, sample_dir).toPandas()
    points, segments = (
        profiles[list(PROFILE_FEATURES)].to_numpy(),
        profiles.segment.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        < 0.5 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98


def test_identical_profiles_get_same_segment(spark):
    profile = {
        "efficiency": 0.1,
        "temperature_c": 40.0,
        "vibration_mm": 0.5,
        "uptime_hours": 20.0,
    }
    assets = make_dataframe(spark, ASSETS, [asset(asset_id) for asset_id in "abc"])
    readings = make_dataframe(
        spark,
        READINGS,
        [reading(asset_id, "2023-01-01", **profile) for asset_id in "abbccc"],
    )
    assert asset_segments(assets, readings).select("segment").distinct().count() == 1

"""Maintenance job cost prediction.

The hourly rate is modelled as a product of effects: maintenance type, asset type, region and job
duration (because short jobs carry fixed charges). This is fitted as a log-linear regression.
"""

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import MAINTENANCE_TYPES
from fleetwatt.functions.labels import normalize_text
from fleetwatt.functions.numeric import clamp, round_half_away
from fleetwatt.operators.joins import with_asset_columns
from fleetwatt.operators.versions import current_jobs
from fleetwatt.sources.schemas import nan_to_null
from fleetwatt.sources.scratch import materialize

# Hourly rate in dollars, used when there is no cost history to train on.
FALLBACK_RATE = 250.0

# A job with this log-scale residual in the first fit gets half weight in the second.
_OUTLIER_THRESHOLD = 0.3

_CATEGORICAL_FEATURES = ["work", "kind", "place"]
_DURATION_FEATURES = {
    work_type.lower(): f"{work_type.lower()}_length" for work_type in MAINTENANCE_TYPES
}


def repair_cost_model(assets: DataFrame, logs: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted cost for each job with a positive duration on or after ``cutoff``.

    The model is trained on earlier jobs, and predictions are rounded to the cent.
    """
    jobs = materialize(_build_job_features(assets, logs))
    training_jobs = jobs.filter((F.col("date") < cutoff) & (F.col("cost_cad") > 0))
    scoring_jobs = jobs.filter(F.col("date") >= cutoff)
    if training_jobs.isEmpty():
        predictions = scoring_jobs.withColumn(
            "prediction", F.lit(math.log(FALLBACK_RATE))
        )
    else:
        predictions = _predict_log_rate(
            training_jobs.withColumn(
                "label", F.log("cost_cad") - F.log("duration_hours")
            ),
            scoring_jobs,
        )
    predicted_cost = F.greatest(
        round_half_away(F.col("duration_hours") * F.exp("prediction"), 2), F.lit(0.01)
    )
    return predictions.select(
        "log_id", "cost_cad", predicted_cost.alias("predicted_cost_cad")
    )


def _build_job_features(assets: DataFrame, logs: DataFrame) -> DataFrame:
    jobs = nan_to_null(
        current_jobs(
            logs, "asset_id", "date", "maintenance_type", "duration_hours", "cost_cad"
        )
    )
    valid_jobs = jobs.filter(F.col("date").isNotNull() & (F.col("duration_hours") > 0))
    work_type = normalize_text("maintenance_type")
    log_duration = F.log(clamp(F.col("duration_hours"), 0.25, 250.0))
    return with_asset_columns(valid_jobs, assets, "asset_type", "region").select(
        "log_id",
        "date",
        "duration_hours",
        "cost_cad",
        F.when(work_type.isin(*_DURATION_FEATURES), work_type)
        .otherwise("other")
        .alias("work"),
        # The encoder rejects empty category names, so add a prefix to keep them non-empty.
        F.concat(F.lit("type "), normalize_text("asset_type")).alias("kind"),
        F.concat(F.lit("region "), normalize_text("region")).alias("place"),
        *(
            F.when(work_type == name, log_duration).otherwise(0.0).alias(column)
            for name, column in _DURATION_FEATURES.items()
        ),
    )


def _predict_log_rate(training_jobs: DataFrame, scoring_jobs: DataFrame) -> DataFrame:
    """Predict the log hourly rate, refitting once to downweight the cost outliers the model is meant to detect."""
    index_cols = [f"{name}_index" for name in _CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    feature_pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCols=_CATEGORICAL_FEATURES,
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *_DURATION_FEATURES.values()],
                outputCol="features",
            ),
        ]
    ).fit(training_jobs)
    examples = feature_pipeline.transform(training_jobs)
    regression = LinearRegression(regParam=1e-3, weightCol="weight")

    initial_model = regression.fit(examples.withColumn("weight", F.lit(1.0)))
    weight = 1 / (
        1 + ((F.col("label") - F.col("prediction")) / _OUTLIER_THRESHOLD) ** 2
    )
    reweighted_model = regression.fit(
        initial_model.transform(examples)
        .withColumn("weight", weight)
        .drop("prediction")
    )
    return reweighted_model.transform(feature_pipeline.transform(scoring_jobs))

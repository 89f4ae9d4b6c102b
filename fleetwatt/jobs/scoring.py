"""Jobs that save models and sketches built from the feeds, and score with the saved models."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.dates import validate_date_range
from fleetwatt.models.failure import score_risk, train_risk_model
from fleetwatt.operators.sketches import daily_alert_summaries
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.stored import overwrite


def train_and_save_risk_model(
    features: DataFrame, model_dir: str, cutoff: date
) -> None:
    """Train the failure model on ``build_risk_features`` rows before ``cutoff``, overwriting the saved model."""
    train_risk_model(features, cutoff).write().overwrite().save(
        f"{model_dir}/failure_risk"
    )


def score_with_saved_model(
    features: DataFrame, model_dir: str, start: date, end: date
) -> DataFrame:
    """Score ``build_risk_features`` rows from ``start`` to ``end``, inclusive, with the saved failure model."""
    validate_date_range(start, end)
    model = PipelineModel.load(f"{model_dir}/failure_risk")
    return score_risk(model, features.filter(F.col("date").between(start, end)))


def write_alert_summaries(fleet: Fleet, output_dir: str) -> DataFrame:
    """Overwrite ``alert_summaries`` in ``output_dir`` with one sketch per region and day, and return it."""
    return overwrite(
        daily_alert_summaries(fleet.assets, fleet.readings),
        f"{output_dir}/alert_summaries",
    )

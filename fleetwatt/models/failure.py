"""Failure prediction: the probability that an asset will need a repair within a week.

Before a failure, vibration and temperature rise and efficiency drops. Normal levels vary by asset,
so the features are each measure's deviation from the asset's own trailing baseline.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.functions.dates import asset_days
from fleetwatt.functions.numeric import round_half_away
from fleetwatt.functions.work import is_repair
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.rollup import filter_with_asset_and_date

# Prediction horizon, and the lengths of the recent and baseline trailing windows.
HORIZON_DAYS = 7
RECENT_DAYS = 3
BASELINE_DAYS = 45

# Values outside these ranges are sensor faults and are excluded.
VALID_RANGES = {
    "vibration_mm": (0, 50),
    "temperature_c": (-60, 200),
    "efficiency": (0, 1),
}

FEATURES = [
    f"{measure}_{period}" for measure in VALID_RANGES for period in ("today", "recent")
] + ["just_repaired"]


def build_risk_features(
    assets: DataFrame, readings: DataFrame, logs: DataFrame
) -> DataFrame:
    """Build the features and ``repaired_next_7d`` label for each registered asset and day with a reading.

    To avoid leakage, features only use data up to and including the row's date.
    """
    events = union_by_name(
        [
            readings.select(
                "asset_id", "date", *VALID_RANGES, F.lit(True).alias("reading")
            ),
            logs.filter(is_repair()).select(
                "asset_id", "date", F.lit(True).alias("repair")
            ),
        ]
    )
    daily = (
        filter_with_asset_and_date(events)
        .groupBy("asset_id", "date")
        .agg(
            (F.count("reading") > 0).alias("reported"),
            (F.count("repair") > 0).alias("repaired"),
            *(
                F.avg(F.when(F.col(m).between(*bounds), F.col(m))).alias(m)
                for m, bounds in VALID_RANGES.items()
            ),
        )
        .join(assets, "asset_id", "left_semi")
    )

    recent_window = asset_days(1 - RECENT_DAYS, 0)
    window_cols = {
        "repaired_next_7d": F.count_if("repaired").over(asset_days(1, HORIZON_DAYS))
        > 0,
        "just_repaired": F.bool_or("repaired").over(recent_window),
    }
    features = {"just_repaired": F.col("just_repaired").cast("double")}
    for measure in VALID_RANGES:
        window_cols |= {
            f"{measure}_normal": _trailing_mean(measure),
            f"{measure}_recent": F.avg(measure).over(recent_window),
        }
        baseline = F.col(f"{measure}_normal")
        # Mask deviations up to the day of a repair, as they do not predict the next one.
        features[f"{measure}_today"] = F.when(
            ~F.col("repaired"), F.col(measure) - baseline
        )
        features[f"{measure}_recent"] = F.when(
            ~F.col("just_repaired"), F.col(f"{measure}_recent") - baseline
        )
    return (
        daily.withColumns(window_cols)
        .withColumns(features)
        .filter("reported")
        .select("asset_id", "date", "repaired_next_7d", *FEATURES)
        .fillna(0.0, FEATURES)
    )


def train_risk_model(features: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on the rows whose prediction horizon ends before ``cutoff``."""
    history = features.filter(F.date_add("date", HORIZON_DAYS) < cutoff)
    examples = history.select(
        F.col("repaired_next_7d").cast("double").alias("label"), *FEATURES
    )
    # Add one all-zero example per class as a prior, so training succeeds with no history or no repairs.
    prior = features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(union_by_name([examples, prior]).fillna(0.0))


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each row's label and predicted repair probability."""
    # Round for reproducibility: the last digits of a fit depend on task completion order.
    risk = round_half_away(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(features).select(
        "asset_id", "date", "repaired_next_7d", risk.alias("risk")
    )


def _trailing_mean(measure: str) -> Column:
    """Compute the trailing mean as a difference of running sums. A sliding window would re-aggregate every frame."""
    running_window = asset_days(Window.unboundedPreceding, 0)
    expired_window = asset_days(Window.unboundedPreceding, -BASELINE_DAYS)
    total = F.sum(measure).over(running_window) - F.coalesce(
        F.sum(measure).over(expired_window), F.lit(0.0)
    )
    return F.try_divide(
        total,
        F.count(measure).over(running_window) - F.count(measure).over(expired_window),
    )

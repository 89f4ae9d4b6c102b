"""Maintenance type classification from a log's notes and duration."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import MAINTENANCE_TYPES
from fleetwatt.functions.numeric import known
from fleetwatt.operators.versions import current_jobs
from fleetwatt.sources.scratch import materialize

# Words are hashed into this many features, so the model's size does not depend on the vocabulary.
HASHED_FEATURES = 1 << 14

# A job gets one term for each threshold that its duration exceeds.
DURATION_THRESHOLDS_HOURS = (0, 1.5, 2, 3, 4, 6, 8, 11, 16, 22, 32)


def work_type_classifier(logs: DataFrame, cutoff: date) -> DataFrame:
    """Train on current jobs with a valid type before ``cutoff``, and predict the type of all other current jobs.

    ``known_type`` is the job's recorded type, if valid, for evaluating the prediction.
    """
    types = F.lit(list(MAINTENANCE_TYPES))
    known_type = F.when(
        F.col("maintenance_type").isin(*MAINTENANCE_TYPES), F.col("maintenance_type")
    )
    jobs = materialize(
        current_jobs(
            logs, "date", "maintenance_type", "duration_hours", "notes"
        ).select(
            "log_id",
            known_type.alias("known_type"),
            F.when(
                F.col("date") < cutoff, F.array_position(types, known_type) - 1
            ).alias("label"),
            _terms().alias("terms"),
        )
    )
    # Add one empty example per type as a prior, so the training data always contains all four classes.
    prior = logs.sparkSession.range(len(MAINTENANCE_TYPES), numPartitions=1).select(
        "id", F.array()
    )
    examples = (
        jobs.filter(F.col("label").isNotNull()).select("label", "terms").union(prior)
    )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, tol=1e-4, maxIter=30
    )
    model = regression.fit(hashing_tf.transform(examples))
    predictions = model.transform(
        hashing_tf.transform(jobs.filter(F.col("label").isNull()))
    )
    return predictions.select(
        "log_id",
        "known_type",
        types[F.col("prediction").cast("int")].alias("predicted_type"),
    )


def _terms() -> Column:
    """Return the distinct words in the notes, plus one term per duration threshold exceeded."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("notes", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    duration_terms = F.array(
        *(
            F.when(known("duration_hours") > hours, f"over {hours} h")
            for hours in DURATION_THRESHOLDS_HOURS
        )
    )
    return F.array_union(words, F.array_compact(duration_terms))

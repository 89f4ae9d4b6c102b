"""Daily output forecast: each asset's level multiplied by the seasonal factor for its type."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.functions.dates import validate_date_range
from fleetwatt.functions.labels import normalize_text
from fleetwatt.functions.numeric import clamp
from fleetwatt.models.seasons import fit_annual_harmonic, evaluate_harmonic
from fleetwatt.operators.energy import daily_output
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize

# Asset types observed on fewer distinct days of the year are forecast without seasonality.
MIN_SEASON_DAYS = 180

# Half-life of the exponential weighting for an asset's level, so the forecast tracks degradation.
HALF_LIFE_DAYS = 90


def output_forecast(
    assets: DataFrame,
    readings: DataFrame,
    start: date,
    end: date,
    min_history_days: int = 30,
) -> DataFrame:
    """Forecast daily output from ``start`` to ``end`` for each asset with enough history.

    ``forecast_kw`` is fitted only on days before ``start``. ``baseline_kw`` (the unweighted mean of those
    days) and ``actual_kw`` (where available) are included for comparison.
    """
    validate_date_range(start, end)
    asset_window = Window.partitionBy("asset_id")
    history = materialize(
        daily_output(readings.filter(F.col("date") < start))
        .join(
            assets.select("asset_id", normalize_text("asset_type").alias("kind")),
            "asset_id",
        )
        .withColumns(
            {
                "baseline_kw": F.avg("output_kw").over(asset_window),
                "days": F.count("*").over(asset_window),
            }
        )
        .filter(F.col("days") >= min_history_days)
    )
    relative_output = history.filter(F.col("baseline_kw") > 0).withColumn(
        "share", F.try_divide("output_kw", "baseline_kw")
    )
    harmonics = fit_annual_harmonic(relative_output, "kind", "share").filter(
        F.col("days_of_year") >= MIN_SEASON_DAYS
    )

    weight = F.pow(0.5, F.datediff(F.lit(start), "date") / HALF_LIFE_DAYS)
    levels = (
        lookup_join(history, materialize(harmonics), ["kind"], "left")
        .groupBy("asset_id", "baseline_kw", "level", "cosine", "sine")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("output_kw")), F.sum(weight * _seasonal_factor())
            ).alias("level_kw")
        )
    )
    actual = daily_output(readings.filter(F.col("date").between(start, end)))
    return (
        levels.withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(actual, ["asset_id", "date"], "left")
        .select(
            "asset_id",
            "date",
            "baseline_kw",
            F.col("output_kw").alias("actual_kw"),
            F.greatest(F.col("level_kw") * _seasonal_factor(), F.lit(0.0)).alias(
                "forecast_kw"
            ),
        )
    )


def _seasonal_factor() -> Column:
    return F.coalesce(clamp(evaluate_harmonic("date"), 0.05, 3.0), F.lit(1.0))

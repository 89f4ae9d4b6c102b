"""Seasonal patterns fitted to the readings, as an alternative to the standard curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.dates import month_label, month_start
from fleetwatt.functions.season import year_angle
from fleetwatt.operators.daily import daily_efficiency, filter_plausible_readings
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize, release


def fit_annual_harmonic(daily: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Fit ``level + cosine * cos(angle) + sine * sin(angle)`` to ``value_col`` by least squares, per key.

    Solved from variances and covariances, so it takes one aggregation regardless of the rows per key. Also
    returns ``n_days``, ``days_of_year`` (the number of distinct days of the year observed) and ``rmse``.
    """
    cos = F.col("cos")
    sin = F.col("sin")
    y = F.col(value_col)
    moments = (
        daily.withColumns(
            {"cos": F.cos(year_angle("date")), "sin": F.sin(year_angle("date"))}
        )
        .groupBy(key_col)
        .agg(
            F.count("*").alias("n_days"),
            _count_distinct_days_of_year().alias("days_of_year"),
            F.avg(cos).alias("c"),
            F.avg(sin).alias("s"),
            F.avg(y).alias("y"),
            F.var_pop(cos).alias("cc"),
            F.var_pop(sin).alias("ss"),
            F.var_pop(y).alias("yy"),
            F.covar_pop(cos, sin).alias("cs"),
            F.covar_pop(cos, y).alias("cy"),
            F.covar_pop(sin, y).alias("sy"),
        )
    )
    cc, ss, yy, cs, cy, sy = (
        F.col(name) for name in ("cc", "ss", "yy", "cs", "cy", "sy")
    )
    cosine = F.try_divide(cy * ss - sy * cs, cc * ss - cs * cs)
    sine = F.try_divide(sy * cc - cy * cs, cc * ss - cs * cs)
    return moments.select(
        key_col,
        "n_days",
        "days_of_year",
        (F.col("y") - cosine * F.col("c") - sine * F.col("s")).alias("level"),
        cosine.alias("cosine"),
        sine.alias("sine"),
        F.sqrt(F.greatest(yy - cosine * cy - sine * sy, F.lit(0.0))).alias("rmse"),
    )


def evaluate_harmonic(day: Column | str) -> Column:
    """Evaluate the harmonic on ``day``, using the row's coefficients from ``fit_annual_harmonic``."""
    return (
        F.col("level")
        + F.col("cosine") * F.cos(year_angle(day))
        + F.col("sine") * F.sin(year_angle(day))
    )


def fit_seasonal_curves(
    assets: DataFrame, readings: DataFrame, min_days_of_year: int = 90
) -> DataFrame:
    """Fit an annual efficiency curve for each asset that reported on enough distinct days of the year."""
    harmonics = fit_annual_harmonic(
        daily_efficiency(assets, readings), "asset_id", "daily_efficiency"
    )
    amplitude = F.hypot("cosine", "sine")
    return harmonics.filter(F.col("days_of_year") >= min_days_of_year).select(
        "asset_id",
        "n_days",
        F.col("level").alias("base_efficiency"),
        (F.col("level") + amplitude).alias("peak_efficiency"),
        (F.col("level") - amplitude).alias("trough_efficiency"),
        "rmse",
    )


def decompose_efficiency(
    assets: DataFrame, readings: DataFrame, passes: int = 10
) -> DataFrame:
    """Decompose monthly efficiency into a base level per asset times a seasonal factor per asset type and month.

    Fitted by alternating least squares. Each asset's months are collected into one row, so computing its
    base level needs no shuffle, and each pass only shuffles partial sums per type and month.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    histories = materialize(
        filter_plausible_readings(readings)
        .groupBy("asset_id", month_start("date").alias("month"))
        .agg(F.avg("efficiency").alias("avg_efficiency"))
        .groupBy("asset_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "avg_efficiency"))).alias(
                "months"
            )
        )
        .join(assets.select("asset_id", "asset_type"), "asset_id")
    )
    with_factors = histories.withColumn(
        "factors", F.lit(None).cast("map<date, double>")
    )
    base_level = _fit_base_level()
    materialized_factors = []
    for _ in range(passes):
        with_base = with_factors.withColumn("base_efficiency", base_level).drop(
            "factors"
        )
        factors = materialize(_fit_seasonal_factors(with_base))
        with_factors = lookup_join(histories, factors, ["asset_type"])
        materialized_factors.append(factors)
        release(*materialized_factors[:-2])
    return (
        lookup_join(with_base, factors, ["asset_type"])
        .select("*", F.inline("months"))
        .select(
            "asset_id",
            month_label("month").alias("month"),
            "avg_efficiency",
            "base_efficiency",
            F.element_at("factors", F.col("month")).alias("season_factor"),
        )
    )


def _fit_base_level() -> Column:
    """Return the least-squares base level for a row's ``months`` given its ``factors``, which are initially 1."""

    def get_factor(entry: Column) -> Column:
        return F.coalesce(F.element_at("factors", entry["month"]), F.lit(1.0))

    sum_products = F.aggregate(
        "months", F.lit(0.0), lambda acc, m: acc + m["avg_efficiency"] * get_factor(m)
    )
    sum_squares = F.aggregate(
        "months", F.lit(0.0), lambda acc, m: acc + get_factor(m) ** 2
    )
    return _ratio_or_zero(sum_products, sum_squares)


def _fit_seasonal_factors(with_base: DataFrame) -> DataFrame:
    base = F.col("base_efficiency")
    return (
        with_base.select("asset_type", base, F.inline("months"))
        .groupBy("asset_type", "month")
        .agg(
            _ratio_or_zero(
                F.sum(F.col("avg_efficiency") * base), F.sum(base * base)
            ).alias("factor")
        )
        .groupBy("asset_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "factor"))).alias(
                "factors"
            )
        )
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _count_distinct_days_of_year() -> Column:
    """Return an exact distinct-count aggregate, using a bitmap of six 64-bit words to avoid a second shuffle."""
    day = F.dayofyear("date")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), day % 64)
    return sum(
        F.bit_count(F.bit_or(F.when(F.floor(day / 64) == word, bit).otherwise(0)))
        for word in range(6)
    )

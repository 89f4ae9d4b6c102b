"""Compare sums and rounding with exact rational arithmetic."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetwatt.functions.numeric import (
    clamp,
    exact_mean,
    exact_sum,
    round_half_away,
    round_half_even,
    rounded_total,
    sum_or_zero,
)
from fleetwatt.operators import performance
from fleetwatt.sources.schemas import METRICS
from tests.support import NAN, make_dataframe, collect_tuples


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**places


@pytest.mark.parametrize(
    ("value", "places", "away", "even"),
    [
        (1.005, 2, 1.01, 1.0),
        (1.015, 2, 1.02, 1.02),
        (-2.675, 2, -2.68, -2.68),
        (-0.125, 2, -0.13, -0.12),
        (2.5, 0, 3.0, 2.0),
        (0.12499999999, 2, 0.12, 0.12),
        (0.12500000001, 2, 0.13, 0.13),
        (98765432101.245, 2, 98765432101.25, 98765432101.24),
        (7e14, 2, 7e14, 7e14),
        (12345678901234.56, 2, 12345678901234.56, 12345678901234.56),
        (6000000000000.49, 0, 6e12, 6e12),
        (1e303, 2, 1e303, 1e303),
        (None, 2, None, None),
    ],
)
def test_rounding_doubles_uses_decimal_semantics(spark, value, places, away, even):
    value_col = F.lit(value).cast("double")
    assert collect_tuples(
        spark.range(1).select(
            round_half_away(value_col, places), round_half_even(value_col, places)
        )
    ) == [(away, even)]


def test_rounding_never_returns_negative_zero(spark):
    ((rounded,),) = collect_tuples(
        spark.range(1).select(round_half_away(F.lit(-0.001), 2))
    )
    assert str(rounded) == "0.0"


@pytest.mark.parametrize("partitions", [1, 7])
def test_aggregates_match_exact_arithmetic_in_any_row_order(spark, partitions):
    rng = random.Random(3)
    groups = [
        [
            Fraction(rng.randrange(-bound // 4, bound), 1000)
            for _ in range(rng.choice([1, 2, 4, 10, 30]))
        ]
        for bound in (100, 24_000, 10**9)
        for _ in range(700)
    ]
    df = spark.createDataFrame(
        [(key, float(v)) for key, group in enumerate(groups) for v in group],
        ["key", "x"],
    )
    result = (
        df.repartition(partitions)
        .groupBy("key")
        .agg(
            exact_sum("x"),
            round_half_away(exact_sum("x"), 2),
            round_half_away(exact_mean("x"), 3),
            round_half_even(exact_mean("x") / 24 * 100, 3),
        )
    )
    for key, *actual in result.collect():
        total = sum(groups[key])
        mean = total / len(groups[key])
        assert actual == [
            float(total),
            round_half_away_from_zero(total, 2),
            round_half_away_from_zero(mean, 3),
            float(round(mean / 24 * 100, 3)),
        ]


def test_exact_sum_does_not_accumulate_floating_point_error(spark):
    df = spark.range(3_000_000).select((F.col("id") * 0 + 20000.1).alias("x"))
    assert collect_tuples(df.agg(exact_sum("x"))) == [(60_000_300_000.0,)]


def test_exact_sum_preserves_very_small_and_very_large_values(spark):
    df = spark.createDataFrame(
        [(1, 1e-12), (1, 2e-12), (2, 1e40), (2, 3e40), (3, 1 / 3), (3, 1 / 7)],
        ["key", "x"],
    )
    totals = dict(collect_tuples(df.groupBy("key").agg(exact_sum("x"))))
    assert totals == pytest.approx({1: 3e-12, 2: 4e40, 3: 10 / 21}, rel=1e-14, abs=0)


def test_sums_of_very_large_values_do_not_overflow(spark):
    df = spark.createDataFrame([(1e303,), (0.5,), (NAN,)], "x double")
    assert df.agg(exact_sum("x"), rounded_total("x", 2)).first() == pytest.approx(
        (1e303, 1e303)
    )


@pytest.mark.parametrize(
    ("rest_kwh", "whole_kwh", "mwh_to_even", "mwh_away"),
    [
        (0.49, 10_000_000_000_000, 10_000_000_000.0, 10_000_000_000.0),
        (149.99, 10_000_000_000_150, 10_000_000_000.1, 10_000_000_000.1),
        (250.0, 10_000_000_000_250, 10_000_000_000.2, 10_000_000_000.3),
        (250.0001, 10_000_000_000_250, 10_000_000_000.3, 10_000_000_000.3),
    ],
)
def test_reports_round_very_large_totals_without_precision_loss(
    spark, rest_kwh, whole_kwh, mwh_to_even, mwh_away
):
    metrics = make_dataframe(
        spark,
        METRICS,
        [{"total_output_kwh": kwh} for kwh in [*[1e10] * 1000, rest_kwh]],
    )
    assert performance.fleet_monthly_view(metrics).first().total_output_kwh == whole_kwh
    assert performance.fleet_kpis(metrics).first().total_output_mwh == mwh_to_even
    assert performance.regional_comparison(metrics).first().total_output_mwh == mwh_away


def test_aggregates_skip_null_and_nan(spark):
    df = spark.createDataFrame(
        [(1, NAN), (1, None), (2, NAN), (2, 4.0)], "key int, x double"
    )
    result = (
        df.groupBy("key")
        .agg(exact_sum("x"), sum_or_zero("x"), exact_mean("x"))
        .orderBy("key")
    )
    assert collect_tuples(result) == [(1, None, 0.0, None), (2, 4.0, 4.0, 4.0)]


def test_clamp_preserves_null(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.5,), (2.0,)], "x double")
    assert collect_tuples(df.select(clamp(F.col("x"), 0.1, 1.0))) == [
        (None,),
        (0.1,),
        (0.5,),
        (1.0,),
    ]

"""Test sketch-based estimates against exact results."""

from datetime import timedelta

import numpy as np
import pytest

from fleetwatt import Fleet
from fleetwatt.operators import sketches
from fleetwatt.operators.sketches import QUANTILES
from tests.support import collect_tuples


@pytest.fixture(params=["untidy", "large"])
def tables(request, spark, untidy_dir):
    """Return assets and readings from the dirty dataset, or from a synthetic one too large for sketches to be exact."""
    if request.param == "untidy":
        fleet = Fleet(spark, untidy_dir)
        return fleet.assets, fleet.readings
    assets = spark.range(60_000).selectExpr(
        "string(id) AS asset_id", "'Substation' AS asset_type", "'North' AS region"
    )
    readings = spark.range(200_000, numPartitions=16).selectExpr(
        "string(pmod(hash(id), 60000)) AS asset_id",
        "date_add(DATE '2023-01-01', int(id % 20) * 2) AS date",
        "double(id) AS temperature_c",
        "exp(pmod(hash(id, 1), 100000) / 20000) AS vibration_mm",
    )
    return assets, readings


@pytest.fixture
def dated(tables):
    assets, readings = tables
    return (
        readings.join(assets, "asset_id")
        .where("date IS NOT NULL")
        .toArrow()
        .to_pandas()
    )


def test_quantiles_are_within_rank_error_bound(tables, dated):
    dated["month"] = [f"{reading_date:%Y-%m}" for reading_date in dated.date]
    values = dated.melt(
        ["asset_type", "month"], ["temperature_c", "vibration_mm"]
    ).dropna()
    groups = {
        key: np.sort(group.value)
        for key, group in values.groupby(["asset_type", "month", "variable"])
    }
    estimates = {
        (row.asset_type, row.month, row.sensor): row
        for row in sketches.sensor_quantiles(*tables).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, sorted_values in groups.items():
        assert estimates[key].n_values == len(sorted_values)
        rank_tolerance = 0.001 * len(sorted_values) + 1
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(sorted_values == estimates[key][name]) + 1
            assert np.abs(ranks - quantile * len(sorted_values)).min() <= rank_tolerance


def test_distinct_alerting_asset_estimates_are_within_three_percent(tables, dated):
    alerts = dated[(dated.vibration_mm > 2.5) | (dated.temperature_c > 70)]
    summaries_df = sketches.daily_alert_summaries(*tables)
    assert all(
        len(sketch) < 20_000
        for (sketch,) in collect_tuples(summaries_df, "asset_sketch")
    )

    estimates = sketches.alerting_assets(summaries_df).collect()
    assert {(row.region, row.date) for row in estimates} == set(
        zip(alerts.region, alerts.date, strict=True)
    )
    for row in estimates:
        window = alerts[
            (alerts.region == row.region)
            & alerts.date.between(row.date - timedelta(days=29), row.date)
        ]
        assert row.alerts_30d == len(window)
        assert row.assets_30d == pytest.approx(window.asset_id.nunique(), rel=0.03)


def test_heavy_hitter_threshold_is_inclusive_with_high_cardinality(spark):
    readings = spark.range(100_000).selectExpr(
        "CASE WHEN id < 1000 THEN 'on the line' WHEN id < 1999 THEN 'just under' ELSE string(id) END AS asset_id",
        "TIMESTAMP_NTZ '2023-01-31 23:59:59' AS received_at",
    )
    assert collect_tuples(sketches.find_heavy_hitter_assets(readings)) == [
        ("2023-01", "on the line", 100_000, 1000)
    ]

"""Test that reports are consistent with each other and independent of input row order."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt import Fleet
from fleetwatt.operators import (
    coverage,
    maintenance,
    performance,
    quality,
    reconciliation,
)
from fleetwatt.operators.rollup import ASSET_MONTH, monthly_asset_metrics
from fleetwatt.plans.period import END, START
from fleetwatt.sources.scratch import materialize
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def fleet(spark, sample_dir) -> Fleet:
    return Fleet(spark, sample_dir)


@pytest.fixture(scope="module")
def metrics(fleet) -> DataFrame:
    return materialize(monthly_asset_metrics(fleet.assets, fleet.readings, fleet.logs))


def total(df: DataFrame, column: str) -> float:
    return round(df.agg(F.sum(column)).first()[0], 2)


def test_metrics_are_identical_regardless_of_row_order(fleet, metrics):
    shuffled_dfs = (
        df.repartition(13).sortWithinPartitions(F.rand(1))
        for df in (fleet.readings, fleet.logs)
    )
    assert set(
        collect_tuples(monthly_asset_metrics(fleet.assets, *shuffled_dfs))
    ) == set(collect_tuples(metrics))


def test_metrics_have_no_duplicate_keys_or_unregistered_assets(fleet, metrics):
    assert quality.find_duplicate_keys(metrics, ASSET_MONTH).isEmpty()
    assert quality.unregistered(metrics, fleet.assets).isEmpty()


def test_total_cost_matches_across_metrics_reports(fleet, metrics):
    buckets_df = reconciliation.cost_reconciliation(
        fleet.assets, fleet.readings, fleet.logs
    )
    grand_total_df = performance.fleet_cube(metrics).filter(
        "coalesce(region, asset_type, month) IS NULL"
    )
    costs = {
        total(performance.fleet_kpis(metrics), "total_maintenance_cost"),
        total(performance.monthly_trend(metrics), "maintenance_cost_cad"),
        total(performance.asset_ranking(metrics), "ytd_cost_cad"),
        total(performance.regional_comparison(metrics), "total_cost_cad"),
        total(grand_total_df, "total_cost_cad"),
        total(buckets_df.filter("bucket = 'counted'"), "total_cost_cad"),
    }
    assert len(costs) == 1


def test_breakdown_includes_undated_logs_and_months_without_readings(fleet):
    buckets_df = reconciliation.cost_reconciliation(
        fleet.assets, fleet.readings, fleet.logs
    )
    known_asset_costs_df = buckets_df.filter(
        "bucket IN ('no_date', 'no_readings', 'counted')"
    )
    breakdown_df = maintenance.maintenance_breakdown(fleet.assets, fleet.logs)
    assert total(breakdown_df, "total_cost_cad") == total(
        known_asset_costs_df, "total_cost_cad"
    )


def test_flagged_assets_match_sweep_and_grow_monotonically_with_threshold(metrics):
    sweep_df = (
        performance.threshold_sweep(metrics)
        .groupBy("threshold_pct")
        .sum("flagged_assets")
    )
    expected_counts = dict(collect_tuples(sweep_df))
    previously_flagged = set()
    for threshold_pct in (65, 78, 90):
        flagged = set(
            collect_tuples(performance.underperformers(metrics, threshold_pct / 100))
        )
        assert len(flagged) == expected_counts[threshold_pct]
        assert flagged >= previously_flagged
        previously_flagged = flagged


def test_gap_days_match_calendar_days_without_readings(fleet):
    coverage_args = fleet.assets, fleet.readings, START, END
    n_missing_days = (
        coverage.asset_calendar(*coverage_args).filter("n_readings = 0").count()
    )
    assert (
        total(coverage.reading_gaps(*coverage_args), "missing_days") == n_missing_days
    )

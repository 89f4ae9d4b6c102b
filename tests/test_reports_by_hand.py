"""Test the standard reports against hand-calculated results for a small fleet."""

import pytest

from fleetwatt.domain import TRUE_DAILY_ENERGY, AlarmLimits
from fleetwatt.operators import (
    anomalies,
    coverage,
    maintenance,
    performance,
    reconciliation,
)
from fleetwatt.operators.rollup import monthly_asset_metrics
from tests.support import assert_same_rows, day, collect_tuples


@pytest.fixture(scope="module")
def metrics(small_fleet):
    return monthly_asset_metrics(
        small_fleet.assets, small_fleet.readings, small_fleet.logs
    )


def test_monthly_metrics(metrics):
    assert_same_rows(
        metrics.drop("asset_type", "region", "capacity_kw"),
        [
            ("sun1", "2023-01", 0.70, 180.0, 18.0, 180.0, 1, 400.0, 4.0, 75.0, 0.05),
            ("sun2", "2023-01", 0.60, 0.0, 6.0, None, 0, 0.0, 0.0, 25.0, 0.0),
            ("wind1", "2023-01", 0.90, 1440.0, 21.0, 840.0, 2, 300.5, 4.5, 87.5, 0.2),
            ("wind1", "2023-02", 0.66, 360.0, 12.0, 360.0, 0, 0.0, 0.0, 50.0, 0.05),
            ("wind2", "2023-01", 0.78, 1440.0, 24.0, 1440.0, 0, 0.0, 0.0, 100.0, 0.1),
            ("wind3", "2023-01", 0.95, 900.0, 21.0, 900.0, 0, 0.0, 0.0, 87.5, 0.12),
        ],
    )


def test_monthly_metrics_with_true_daily_energy(small_fleet):
    metrics_df = monthly_asset_metrics(
        small_fleet.assets, small_fleet.readings, small_fleet.logs, TRUE_DAILY_ENERGY
    )
    february_df = metrics_df.filter("month = '2023-02'")
    assert collect_tuples(february_df, "total_output_kwh", "capacity_factor_pct") == [
        (8640.0, 1.29)
    ]


def test_kpis_exclude_maintenance_in_months_without_readings(metrics):
    assert collect_tuples(performance.fleet_kpis(metrics)) == [
        (4.3, 76.5, 70.83, 700.5, 5)
    ]


def test_ranking_averages_months_not_readings(metrics):
    ranking = collect_tuples(
        performance.asset_ranking(metrics), "asset_id", "ytd_efficiency_pct"
    )
    assert ranking == [
        ("sun2", 60.0),
        ("sun1", 70.0),
        ("wind1", 78.0),
        ("wind2", 78.0),
        ("wind3", 95.0),
    ]


@pytest.mark.parametrize(
    ("threshold", "flagged"),
    [
        (0.60, []),
        (0.78, [("sun2", "Critical (<70%)"), ("sun1", "Below threshold")]),
        (0.65, [("sun2", "Critical (<70%)")]),
    ],
)
def test_flag_thresholds_are_exclusive(metrics, threshold, flagged):
    assert (
        collect_tuples(
            performance.underperformers(metrics, threshold), "asset_id", "flag_reason"
        )
        == flagged
    )


def test_threshold_scaling_avoids_floating_point_error(metrics):
    at_threshold_df = metrics.replace(0.6, 0.55, "avg_efficiency")
    assert performance.underperformers(at_threshold_df, 0.55).isEmpty()


def test_tied_assets_share_a_rank(metrics):
    ranks = dict(
        collect_tuples(
            performance.efficiency_rank_view(metrics), "asset_id", "efficiency_rank_asc"
        )
    )
    assert ranks == {"wind1": 1, "wind2": 1, "wind3": 3, "sun2": 1, "sun1": 2}


def test_low_efficiency_months(metrics):
    assert collect_tuples(performance.low_efficiency_months(metrics)) == [
        ("sun2", "2023-01", 60.0),
        ("wind1", "2023-02", 66.0),
        ("sun1", "2023-01", 70.0),
    ]


def test_maintenance_breakdown(small_fleet):
    assert collect_tuples(
        maintenance.maintenance_breakdown(small_fleet.assets, small_fleet.logs)
    ) == [
        ("Wind Turbine", "Emergency", 1, 10.0, 1000.0, 100.0),
        ("Solar Array", "Corrective", 1, 4.0, 400.0, 0.0),
        ("Wind Turbine", "Preventive", 2, 2.3, 300.5, 50.0),
        ("Substation", "Inspection", 1, 1.0, 50.0, 100.0),
    ]


def test_costliest_events(small_fleet):
    assert collect_tuples(
        maintenance.costliest_maintenance(small_fleet.logs, 2), "cost_cad"
    ) == [(1000.0,), (400.0,)]


def test_anomalies_exclude_values_at_limit_and_unknown_assets(small_fleet):
    anomalies_df = anomalies.sensor_anomalies(small_fleet.assets, small_fleet.readings)
    assert collect_tuples(anomalies_df, "asset_id", "date", "risk_level") == [
        ("wind1", day("2023-02-01"), "Medium Risk"),
        ("wind1", day("2023-01-31"), "High Risk"),
        ("wind2", day("2023-01-15"), "Medium Risk"),
    ]


def test_anomaly_summary_reports_listed_and_total_counts(small_fleet):
    assert collect_tuples(
        anomalies.anomaly_summary(small_fleet.assets, small_fleet.readings, list_size=1)
    ) == [(1, 0, 3, 1)]


def test_alarm_limits_are_configurable(small_fleet):
    strict_limits = AlarmLimits(vibration_mm=0.15, temperature_c=20)
    anomalies_df = anomalies.sensor_anomalies(
        small_fleet.assets, small_fleet.readings, strict_limits, list_size=None
    )
    assert dict(collect_tuples(anomalies_df.groupBy("risk_level").count())) == {
        "High Risk": 4,
        "Medium Risk": 2,
    }


def test_reconciliation_splits_counted_and_excluded_costs(small_fleet):
    buckets_df = reconciliation.cost_reconciliation(
        small_fleet.assets, small_fleet.readings, small_fleet.logs
    )
    assert_same_rows(
        buckets_df,
        [
            ("no_asset", 0, 0.0),
            ("unknown_asset", 0, 0.0),
            ("no_date", 0, 0.0),
            ("no_readings", 2, 1050.0),
            ("counted", 3, 700.5),
        ],
    )


def test_reading_gaps_detects_all_gap_types(small_fleet):
    gaps_df = coverage.reading_gaps(
        small_fleet.assets, small_fleet.readings, day("2022-12-30"), day("2023-02-02")
    )
    assert_same_rows(
        gaps_df.filter("asset_id IN ('wind1', 'sub1')"),
        [
            ("wind1", day("2022-12-30"), day("2022-12-31"), 2, "leading"),
            ("wind1", day("2023-01-02"), day("2023-01-30"), 29, "outage"),
            ("wind1", day("2023-02-02"), day("2023-02-02"), 1, "trailing"),
            ("sub1", day("2022-12-30"), day("2023-02-02"), 35, "silent"),
        ],
    )


def test_calendar_rejects_start_after_end(small_fleet):
    with pytest.raises(ValueError, match="later than"):
        coverage.asset_calendar(
            small_fleet.assets,
            small_fleet.readings,
            day("2023-02-02"),
            day("2023-02-01"),
        )

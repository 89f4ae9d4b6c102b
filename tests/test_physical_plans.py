"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from fleetwatt.operators.rollup import monthly_asset_metrics
from fleetwatt.plans.index import named_queries

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, small_fleet, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_fleet.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "sensor_anomalies",
            "Or(GreaterThan(vibration_mm,2.5),GreaterThan(temperature_c,70.0))",
        ),
        ("alert_response", "GreaterThan(vibration_mm,2.5)"),
        ("asset_trend", "IsNotNull(date), EqualTo(asset_id,WTG-001)"),
        ("emergency_events", "EqualTo(maintenance_type,Emergency)"),
        ("rolling_efficiency", "LessThanOrEqual(efficiency,1.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in line
        for line in plan_of(name).splitlines()
        if line.startswith("PushedFilters")
    )


def test_report_prunes_unused_tables_and_columns(plan_of):
    assert sorted(re.findall(r"ReadSchema: (.*)", plan_of("efficiency_by_region"))) == [
        "struct<asset_id:string,date:date,efficiency:double>",
        "struct<asset_id:string,region:string>",
    ]


def test_monthly_metrics_shuffle_each_fact_table_once(small_fleet, capsys):
    monthly_asset_metrics(
        small_fleet.assets, small_fleet.readings, small_fleet.logs
    ).explain("formatted")
    assert len(re.findall(r"\(\d+\) Exchange", capsys.readouterr().out)) == 2


@pytest.mark.parametrize(
    "name",
    ["underperformers", "anomaly_summary", "cost_by_event_type", "asset_calendar"],
)
def test_reports_avoid_python_udfs_and_non_equi_joins(plan_of, name):
    assert not re.findall("Python|Pandas|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["sensor_anomalies", "costliest_maintenance"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["efficiency_rank_view", "cost_concentration"])
def test_global_rankings_use_partitioned_windows(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows
    assert all("_slice" in window for window in windows)


@pytest.mark.parametrize("name", ["number_events", "review_worklist"])
def test_sorted_rows_are_numbered_without_window_or_extra_shuffle(plan_of, name):
    assert not re.findall(r"\(\d+\) (?:Window|Exchange)", plan_of(name))


@pytest.mark.parametrize(
    "name", ["seasonal_factor", "expected_output", "orphan_rows", "standard_notes"]
)
def test_row_level_joins_are_salted_when_register_is_too_large_to_broadcast(
    plan_of, no_broadcast, name
):
    plan = plan_of(name)
    assert "Broadcast" not in plan
    assert all(
        "_salt" in keys for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    )

"""Test parameterized query requests, persistent views, flag history and orphan record recovery."""

import pytest

from fleetwatt import Fleet
from fleetwatt.errors import InvalidQueryError, InvalidLocationError
from fleetwatt.jobs import catalog
from fleetwatt.jobs.build import load_tables
from fleetwatt.jobs.recovery import recover_orphans
from fleetwatt.operators import performance
from fleetwatt.operators.flags import flag_history
from fleetwatt.operators.maintenance import maintenance_by_type_view
from fleetwatt.plans.requests import run_request
from fleetwatt.sources.schemas import ASSETS, METRICS, READINGS
from tests.support import (
    assert_same_rows,
    asset,
    at,
    day,
    make_dataframe,
    log,
    reading,
    collect_tuples,
    write_fleet,
)


@pytest.fixture(scope="module")
def warehouse(small_fleet, tmp_path_factory) -> str:
    return load_tables(small_fleet, str(tmp_path_factory.mktemp("warehouse"))).folder


@pytest.mark.parametrize(
    ("name", "parameters", "first_column"),
    [
        ("asset_trend", {"asset": "wind1"}, ["2023-01", "2023-02"]),
        ("asset_trend", {"asset": "wind1", "end": "2023-01-31"}, ["2023-01"]),
        ("underperformers", {"threshold": "0.65"}, ["sun2"]),
        ("underperformers", {"start": "2023-02-01", "end": "2023-02-01"}, ["wind1"]),
        ("costliest_maintenance", {"size": "2"}, ["sun1", "wind1"]),
    ],
)
def test_request_writes_full_result(
    spark, warehouse, tmp_path, name, parameters, first_column
):
    result = run_request(spark, name, parameters, warehouse, str(tmp_path))
    assert (
        sorted(row[0] for row in spark.read.parquet(result.location).collect())
        == first_column
    )
    assert result.n_rows == len(first_column)


@pytest.mark.parametrize(
    ("name", "parameters", "reason"),
    [
        ("overperformers", {}, "no query named"),
        ("underperformers", {"limit": "3"}, "takes threshold, start, end, not limit"),
        ("underperformers", {"threshold": "high"}, "threshold must be a number"),
        ("underperformers", {"threshold": "nan"}, "threshold must be a number"),
        ("underperformers", {"start": "2023-02-30"}, "start must be a day"),
        ("costliest_maintenance", {"size": "-1"}, "positive whole number"),
        ("reading_gaps", {"start": "2025-01-01"}, "later than end"),
    ],
)
def test_invalid_request_raises_and_writes_nothing(
    spark, warehouse, tmp_path, name, parameters, reason
):
    with pytest.raises(InvalidQueryError, match=reason):
        run_request(spark, name, parameters, warehouse, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_persistent_views_match_reports_after_reload(
    spark, small_fleet, untidy_dir, tmp_path
):
    catalog.publish_database(small_fleet, "published", str(tmp_path))
    assert spark.newSession().table("published.v_fleet_monthly").count() == 3
    catalog.publish_database(Fleet(spark, untidy_dir), "published", str(tmp_path))

    published_fleet = Fleet(spark, str(tmp_path))
    reader_session = spark.newSession()
    reports = {
        "v_fleet_monthly": performance.fleet_monthly_view(
            published_fleet.read(METRICS)
        ),
        "v_asset_efficiency_rank": performance.efficiency_rank_view(
            published_fleet.read(METRICS)
        ),
        "v_maintenance_by_type": maintenance_by_type_view(
            published_fleet.assets, published_fleet.logs
        ),
        "v_regional_efficiency": performance.regional_efficiency_view(
            published_fleet.read(METRICS)
        ),
    }
    for name, report_df in reports.items():
        assert reader_session.table(f"published.{name}").dtypes == report_df.dtypes
        assert_same_rows(reader_session.table(f"published.{name}"), report_df)


def test_publish_rejects_sql_injection_in_database_name(small_fleet, tmp_path):
    # Simulated SQL injection attempt.
    with pytest.raises(InvalidLocationError, match="not a database name"):
        catalog.publish_database(small_fleet, "x; DROP DATABASE fleet", str(tmp_path))


def test_flag_history_tracks_transitions_using_point_in_time_data(spark):
    readings = [
        reading("a", "2023-01-10", "2023-02-05T23:59:59", efficiency=0.75),
        reading("a", "2023-01-11", "2023-02-06", efficiency=0.55),
        reading("a", "2023-03-10", efficiency=0.95),
        reading("a", "2023-04-10", efficiency=0.68),
        reading("ghost", "2023-01-10", efficiency=0.1),
    ]
    tables = make_dataframe(
        spark, ASSETS, [asset("a"), asset("silent")]
    ), make_dataframe(spark, READINGS, readings)
    assert_same_rows(
        flag_history(*tables, day("2023-01-01"), day("2023-04-30")),
        [
            ("a", "2023-01", 75.0, "Below threshold", None, "2023-01"),
            ("a", "2023-02", 65.0, "Critical (<70%)", "Below threshold", "2023-01"),
            ("a", "2023-03", 80.0, "OK", "Critical (<70%)", None),
            ("a", "2023-04", 76.0, "Below threshold", "OK", "2023-04"),
        ],
    )


def test_all_orphans_are_recovered_or_quarantined(spark, tmp_path):
    asset_ids = {
        "fine": "WTG-001",
        "new": "WTG-002",
        "padded": " wtg-001 ",
        "tab": "\tWTG-001",
        "WTG-002-7": None,
    }
    input_dir = write_fleet(
        tmp_path / "inputs",
        assets=[asset("WTG-001")],
        turbine_register=[
            {
                "unit_no": 2,
                "region": "North",
                "capacity_kw": 5.0,
                "received_at": at("2023-01-01"),
            }
        ],
        sensor_readings=[
            reading(asset_id, "2023-01-05", reading_id=key, output_kw=1.0)
            for key, asset_id in asset_ids.items()
        ],
        maintenance_logs=[log("WTG-001-1", None, "2023-01-05")],
    )
    recovered_fleet = Fleet(spark, f"{tmp_path}/mended")
    recover_orphans(Fleet(spark, input_dir), recovered_fleet)
    assert_same_rows(
        recover_orphans(Fleet(spark, input_dir), recovered_fleet).select(
            "row_id", "remedy", "recovered_asset_id"
        ),
        [
            ("new", "filed", "WTG-002"),
            ("padded", "respelled", "WTG-001"),
            ("WTG-002-7", "from_reading_id", "WTG-002"),
            ("tab", "unmatched", None),
            ("WTG-001-1", "unmatched", None),
        ],
    )
    assert collect_tuples(
        spark.read.parquet(f"{recovered_fleet.folder}/quarantine/sensor_readings"),
        "reading_id",
    ) == [("tab",)]
    assert_same_rows(
        recovered_fleet.read(METRICS).select("asset_id", "total_output_kwh"),
        [("WTG-001", 2.0), ("WTG-002", 2.0)],
    )

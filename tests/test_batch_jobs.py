"""Test batch job outputs, reruns and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetwatt import Fleet
from fleetwatt.errors import InvalidLocationError
from fleetwatt.jobs import build, catalog, dashboard
from fleetwatt.jobs.build import build_warehouse, load_tables, open_warehouse
from fleetwatt.jobs.loading import quarantine_readings
from fleetwatt.jobs.refresh import scheduled_refresh
from fleetwatt.jobs.reports import REPORT_COST_COLUMNS, describe_reports, run_reports
from fleetwatt.sources.filesystem import Journal
from fleetwatt.sources.schemas import METRICS
from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_csv_text,
    collect_tuples,
    stopping,
    write_fleet,
)

ROW_COUNTS = [
    ("assets", 6, 6),
    ("sensor_readings", 8, 8),
    ("maintenance_logs", 5, 5),
    ("efficiency_metrics", 6, 6),
]


@pytest.fixture(scope="module")
def warehouse(spark, small_fleet, tmp_path_factory) -> Fleet:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert_same_rows(
        build_warehouse(spark, small_fleet.folder, warehouse_dir), ROW_COUNTS
    )
    return open_warehouse(spark, warehouse_dir)


def data_files(data_dir: Path) -> set[Path]:
    return set(data_dir.rglob("part-*"))


def test_warehouse_converts_nan_to_null_and_preserves_null_strings(warehouse):
    assert collect_tuples(
        warehouse.readings.filter("asset_id = 'sun2'"), "output_kw", "vibration_mm"
    ) == [(None, None)]
    assert dict(
        collect_tuples(
            warehouse.logs.filter("log_id IN ('L3', 'L4')"), "log_id", "notes"
        )
    ) == {"L3": None, "L4": ""}


def test_csv_exports_can_be_used_as_inputs(spark, warehouse):
    csv_fleet = Fleet(spark, f"{warehouse.folder}/csv")
    assert_same_rows(csv_fleet.assets, warehouse.assets)
    assert_same_rows(csv_fleet.readings, warehouse.readings)
    assert_same_rows(csv_fleet.read(METRICS), warehouse.read(METRICS))


@pytest.mark.parametrize(
    "step", [(Fleet, "write"), (build, "write_csv")], ids=["storing", "exporting"]
)
def test_interrupted_build_blocks_reports_and_recovers_on_rerun(
    spark, small_fleet, tmp_path, step
):
    build_warehouse(spark, small_fleet.folder, str(tmp_path))
    with stopping(*step, on_call=2):
        build_warehouse(spark, small_fleet.folder, str(tmp_path))
    with pytest.raises(InvalidLocationError, match="no finished warehouse"):
        run_reports(spark, str(tmp_path), f"{tmp_path}/reports")
    assert_same_rows(
        build_warehouse(spark, small_fleet.folder, str(tmp_path)), ROW_COUNTS
    )


def test_build_refuses_to_overwrite_inputs(spark, small_fleet):
    with pytest.raises(InvalidLocationError, match="holds the inputs"):
        build_warehouse(spark, small_fleet.folder, f"file:{small_fleet.folder}/")


def test_reports_are_sorted_and_quoted(spark, warehouse, tmp_path):
    assert collect_tuples(run_reports(spark, warehouse.folder, str(tmp_path))) == [
        (4.3, 76.5, 70.83, 700.5, 5, 2, 3, 1)
    ]
    assert read_csv_text(tmp_path / "report_regional") == (
        "region,asset_type,assets,avg_efficiency_pct,total_output_mwh,total_cost_cad\n"
        "South,Wind Turbine,1,95.0,0.9,0.0\n"
        "North,Wind Turbine,2,78.0,3.2,300.5\n"
        "South,Solar Array,1,70.0,0.2,400.0\n"
        '"Far, ""Dry"" South",Solar Array,1,60.0,0.0,0.0\n'
    )
    assert [
        record["asset_id"] for record in read_csv_records(tmp_path / "report_flags")
    ] == ["sun2", "sun1"]
    assert collect_tuples(spark.read.text(f"{tmp_path}/flag_notice"))[1] == (
        "sun1 (Solar Array; South) at 70.00%: Below threshold",
    )


def test_report_run_without_flags_writes_notice_and_overwrites_previous_flags(
    spark, warehouse, tmp_path
):
    run_reports(spark, warehouse.folder, str(tmp_path))
    run_reports(spark, warehouse.folder, str(tmp_path), threshold=0.1)
    assert ("report_flags", 0, 9, 0.0) in collect_tuples(
        describe_reports(spark, str(tmp_path))
    )
    assert collect_tuples(spark.read.text(f"{tmp_path}/flag_notice")) == [
        ("No asset is under the threshold.",)
    ]


@pytest.fixture(scope="module")
def unbroken_refresh(spark, small_fleet, tmp_path_factory) -> tuple[Path, list[tuple]]:
    output_dir = tmp_path_factory.mktemp("unbroken")
    return output_dir, collect_tuples(
        scheduled_refresh(spark, small_fleet.folder, str(output_dir), "monday")
    )


@pytest.mark.parametrize("finished_stages", range(5))
def test_interrupted_refresh_resumes(
    spark, small_fleet, tmp_path, unbroken_refresh, finished_stages
):
    with stopping(Journal, "append", on_call=finished_stages + 2):
        scheduled_refresh(spark, small_fleet.folder, str(tmp_path), "monday")
    finished_tables = [
        "assets",
        "sensor_readings",
        "maintenance_logs",
        "efficiency_metrics",
    ][:finished_stages]
    finished_files = {
        path
        for table in finished_tables
        for path in data_files(tmp_path / f"{table}.parquet")
    }

    baseline_dir, baseline_summary = unbroken_refresh
    assert (
        collect_tuples(
            scheduled_refresh(spark, small_fleet.folder, str(tmp_path), "monday")
        )
        == baseline_summary
    )
    assert finished_files <= data_files(tmp_path)
    for report in REPORT_COST_COLUMNS:
        assert read_csv_text(tmp_path / "reports" / report) == read_csv_text(
            baseline_dir / "reports" / report
        )


def test_refresh_runs_once_per_run_id(spark, small_fleet, unbroken_refresh):
    output_dir, _ = unbroken_refresh
    first_run_files = data_files(output_dir)
    scheduled_refresh(spark, small_fleet.folder, str(output_dir), "monday")
    assert data_files(output_dir) == first_run_files
    scheduled_refresh(spark, small_fleet.folder, str(output_dir), "tuesday")
    assert not data_files(output_dir) & first_run_files


def test_refresh_quarantines_rows_with_rejection_reason(spark, unbroken_refresh):
    output_dir, _ = unbroken_refresh
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/sensor_readings")
    assert collect_tuples(quarantine_df, "asset_id", "output_kw", "reason") == [
        ("ghost", 100.0, "unknown_asset")
    ]


def test_refresh_rejects_inputs_with_missing_column(spark, tmp_path):
    input_dir = write_fleet(tmp_path / "inputs")
    path = f"{input_dir}/maintenance_logs.parquet"
    pq.write_table(pq.read_table(path).drop_columns("cost_cad"), path)
    with pytest.raises(
        InvalidLocationError, match="maintenance_logs lacks declared columns: cost_cad"
    ):
        scheduled_refresh(spark, input_dir, f"{tmp_path}/warehouse", "monday")
    assert not (tmp_path / "warehouse").exists()


def test_validation_deduplicates_readings_without_data_loss(
    spark, untidy_dir, tmp_path
):
    source = Fleet(spark, untidy_dir)
    target = Fleet(spark, str(tmp_path))
    quarantine_readings(source, target)
    rejected_df = quarantine_readings(source, target)
    accepted_df = target.readings
    assert accepted_df.count() == accepted_df.select("reading_id").distinct().count()
    assert (
        accepted_df.count() == accepted_df.select("asset_id", "date").distinct().count()
    )
    key_columns = ["reading_id", "received_at"]
    assert_same_rows(
        accepted_df.select(key_columns).union(rejected_df.select(key_columns)),
        source.readings.select(key_columns).distinct(),
    )


def test_dashboard_panels_are_consistent(spark, untidy_dir, tmp_path):
    panels = dashboard.publish_dashboard(Fleet(spark, untidy_dir), str(tmp_path))
    assert_same_rows(
        panels["underperformers"], panels["asset_status"].filter("status <> 'OK'")
    )


def test_interrupted_publish_blocks_panel_reads_until_rerun(
    spark, small_fleet, tmp_path
):
    with stopping(dashboard, "overwrite", on_call=3):
        dashboard.publish_dashboard(small_fleet, str(tmp_path))
    with pytest.raises(InvalidLocationError, match="no finished dashboard"):
        dashboard.read_panel(spark, str(tmp_path), "fleet_kpis")
    dashboard.publish_dashboard(small_fleet, str(tmp_path))
    assert collect_tuples(
        dashboard.read_panel(spark, str(tmp_path), "fleet_kpis"), "total_assets"
    ) == [(5,)]


def test_catalog_tables_reflect_rebuilt_warehouse(spark, small_fleet, tmp_path):
    for input_dir, n_metrics in (
        (small_fleet.folder, 6),
        (write_fleet(tmp_path / "empty"), 0),
    ):
        catalog.register_database(
            load_tables(Fleet(spark, input_dir), f"{tmp_path}/warehouse"), "fleet"
        )
        assert spark.table("fleet.efficiency_metrics").count() == n_metrics
    assert (
        spark.table("fleet.efficiency_metrics").select(METRICS.columns).schema
        == METRICS.schema
    )


def test_parameter_binding_prevents_sql_injection(spark, warehouse):
    for _ in range(2):
        catalog.register_tables(warehouse)
        catalog.register_views(spark)
    statement = "SELECT asset_id FROM v_asset_efficiency_rank WHERE region = ? AND efficiency_rank_asc = ?"
    assert collect_tuples(
        catalog.run_sql(spark, statement, ['Far, "Dry" South', 1])
    ) == [("sun2",)]
    # Simulate a SQL injection attempt.
    assert catalog.run_sql(spark, statement, ["x' OR '1'='1", 1]).isEmpty()

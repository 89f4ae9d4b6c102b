"""Test CLI commands end to end, from arguments to stdout and output files."""

import pytest

from fleetwatt.cli import main
from tests.support import read_csv_records


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_build_report_and_sql(run, small_fleet, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    assert "efficiency_metrics" in run("build", small_fleet.folder, warehouse_dir)

    stdout = run("report", warehouse_dir, tmp_path / "reports", "--threshold", 0.65)
    assert "76.5" in stdout
    assert "sun2" in stdout
    assert "sun1" not in stdout
    assert f"1 of 1 rows are shown. All are in {tmp_path}/reports/flag_notice" in stdout

    statement = "SELECT log_id FROM maintenance_logs WHERE asset_id = ? AND cost_cad >= ? ORDER BY 1"
    run(
        "sql",
        warehouse_dir,
        statement,
        "--param",
        "wind1",
        "--param",
        200.5,
        "--csv",
        tmp_path / "answer",
    )
    assert read_csv_records(tmp_path / "answer") == [{"log_id": "L2"}, {"log_id": "L3"}]


@pytest.mark.parametrize(
    ("command", "options", "printed"),
    [
        ("refresh", ["--run-id", "monday"], "2023-02"),
        ("dashboard", [], "trend_series"),
        ("merge", [], "|6 "),
    ],
)
def test_jobs_print_output_summary(
    run, small_fleet, tmp_path, command, options, printed
):
    assert printed in run(command, small_fleet.folder, tmp_path, *options)


@pytest.mark.parametrize(
    ("command", "outcome"),
    [
        ("load-lines readings", "bad_date"),
        ("load-lines logs", "bad_boolean"),
        ("screen", "superseded"),
        ("register", "inserted"),
        ("recover", "unmatched"),
    ],
)
def test_load_commands_print_outcomes_and_write_quarantine_files(
    run, untidy_dir, tmp_path, command, outcome
):
    assert outcome in run(*command.split(), untidy_dir, tmp_path)
    assert list((tmp_path / "quarantine").rglob("*.parquet"))


def test_stream_processes_available_data_and_terminates(run, small_fleet, tmp_path):
    small_fleet.readings.write.parquet(f"{tmp_path}/landing/sensor_readings.parquet")
    assert "ghost" in run(
        "stream", "fault_sessions", tmp_path / "landing", tmp_path / "incidents"
    )


def test_named_queries_are_listed_and_run(run, spark, small_fleet, tmp_path):
    assert "underperformers" in run("list")
    run("query", "underperformers", small_fleet.folder, "--parquet", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/underperformers.parquet").count() == 2


def test_named_query_accepts_and_validates_parameters(run, small_fleet):
    assert "2023-02" in run(
        "query", "asset_trend", small_fleet.folder, "--set", "asset=wind1"
    )
    with pytest.raises(SystemExit, match="threshold must be a number"):
        run("query", "underperformers", small_fleet.folder, "--set", "threshold=high")


def test_truncated_result_shows_total_row_count(run, small_fleet):
    assert "50 of 2736 rows are shown" in run(
        "query", "asset_calendar", small_fleet.folder
    )


def test_csv_files_are_loaded_by_path(run, tmp_path):
    # Synthetic file with one malformed line.
    (tmp_path / "sent.csv").write_text("r,a,2023-01-01,1,1,1,1,1\njunk\n")
    stdout = run("load", "readings", tmp_path / "sent.csv", tmp_path / "loaded")
    assert "loaded" in stdout
    assert "bad_shape" in stdout


def test_unknown_query_is_rejected(run, small_fleet):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", small_fleet.folder)


def test_missing_table_exits_with_one_line_error(run, tmp_path):
    with pytest.raises(
        SystemExit, match="fleetwatt build: .* holds neither assets.parquet"
    ):
        run("build", tmp_path, tmp_path / "warehouse")

"""Test how streaming jobs handle restarts, replayed batches and late-arriving data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetwatt import Fleet
from fleetwatt.plans.index import duckdb_sql
from fleetwatt.sources.filesystem import Journal
from fleetwatt.sources.schemas import LOGS, READINGS
from fleetwatt.streaming import alerts, backfill, repairs, rollups
from fleetwatt.streaming.catalog import STREAMS
from fleetwatt.streaming.feeds import replay
from tests.support import (
    LandingZone,
    assert_same_rows,
    day,
    log,
    reading,
    collect_tuples,
    run_duckdb,
    stopping,
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_after_restart_and_batch_replay(
    spark, untidy_dir, landing, output_dir, name
):
    job = STREAMS[name]
    fleet = Fleet(spark, untidy_dir)

    def add_data_and_run(*split_indices: int) -> None:
        for table in job.streamed:
            rows = pq.read_table(fleet.locate(table)).to_pylist()
            for split_index in split_indices:
                landing.drop(table, rows[split_index::3])
        job.start(fleet, landing.stream, output_dir).awaitTermination()

    add_data_and_run(2, 1)
    delete_last_commit(output_dir)
    add_data_and_run(0)
    assert_same_rows(
        job.read(spark, output_dir),
        run_duckdb(untidy_dir, duckdb_sql(f"stream_{name}"))[1],
    )


def test_late_reading_merges_incidents_across_month_boundary(
    spark, landing, output_dir
):
    def add_data_and_run(*dates: str) -> list[tuple]:
        landing.drop(READINGS, [reading("a", date, vibration_mm=3.0) for date in dates])
        alerts.start_fault_sessions(
            landing.stream(READINGS), output_dir
        ).awaitTermination()
        return collect_tuples(
            alerts.read_incidents(spark, output_dir),
            "start_date",
            "end_date",
            "n_readings",
        )

    assert len(add_data_and_run("2023-01-30", "2023-02-05")) == 2
    assert len(add_data_and_run()) == 2
    assert add_data_and_run("2023-02-02") == [(day("2023-01-30"), day("2023-02-05"), 3)]


@pytest.mark.parametrize("first", [READINGS, LOGS], ids=["alert first", "repair first"])
def test_alert_joins_repair_across_batches_and_month_boundary(
    spark, landing, output_dir, first
):
    rows_by_table = {
        READINGS.name: [
            reading("a", "2023-01-25", vibration_mm=3.0, temperature_c=80.0)
        ],
        LOGS.name: [
            log(date, "a", date, maintenance_type="Emergency")
            for date in ("2023-02-01", "2023-02-02")
        ],
    }
    for tables_with_data in ([first], [READINGS, LOGS]):
        for table in (READINGS, LOGS):
            landing.drop(
                table, rows_by_table[table.name] if table in tables_with_data else []
            )
        repairs.start_alert_repairs(
            landing.stream(READINGS), landing.stream(LOGS), output_dir
        ).awaitTermination()
    assert collect_tuples(
        repairs.read_links(spark, output_dir), "repair_date", "lead_days"
    ) == [(day("2023-02-01"), 7)]


@pytest.mark.parametrize("step", [1, 2])
def test_updated_log_is_retracted_from_old_month_despite_batch_failure(
    spark, landing, output_dir, step
):
    def run_stream() -> None:
        rollups.start_maintenance_monthly(
            landing.stream(LOGS), output_dir
        ).awaitTermination()

    landing.drop(LOGS, [log("job", "a", "2023-01-05", cost_cad=0.1, resolved=False)])
    run_stream()
    landing.drop(LOGS, [log("job", "a", "2023-02-05", cost_cad=0.2, resolved=True)])
    with stopping(Journal, "append", on_call=step):
        run_stream()
    run_stream()
    assert collect_tuples(rollups.read_monthly(spark, output_dir)) == [
        ("a", "2023-02", 1, 0, 0.2, 0.0)
    ]


def test_late_readings_are_stored_as_full_records(
    spark, small_fleet, landing, output_dir
):
    on_time_reading = reading("wind1", "2023-01-01", "2023-01-08T23:59:59.999999")
    late_reading = reading("wind2", "2023-01-01", "2023-01-09", output_kw=5.0)
    landing.drop(
        READINGS,
        [on_time_reading, late_reading, reading("ghost", "2023-01-01", "2023-06-01")],
    )
    rollups.start_regional_windows(
        small_fleet.assets, landing.stream(READINGS), output_dir
    ).awaitTermination()
    assert collect_tuples(
        rollups.read_late_readings(spark, output_dir), "asset_id", "output_kw"
    ) == [("wind2", 5.0)]
    assert (
        collect_tuples(
            rollups.read_windows(spark, output_dir), "timely_readings", "late_readings"
        )
        == [(1, 1)] * 7
    )


def test_backfill_preserves_feed_rows_and_quarantines_invalid_lines(
    spark, untidy_dir, output_dir
):
    fleet = Fleet(spark, untidy_dir)
    STREAMS["logger_backfill"].start(
        fleet, lambda table: replay(fleet, table), output_dir
    ).awaitTermination()

    feed_df = (
        backfill.read_backfilled(spark, output_dir)
        .filter("line_id IS NULL")
        .drop("line_id")
    )
    assert feed_df.count() == fleet.readings.count()
    assert feed_df.exceptAll(fleet.readings).isEmpty()
    rejected_sql = f"SELECT line_id, status FROM ({duckdb_sql('readings_csv_load')}) WHERE status <> 'ok'"
    quarantine_df = backfill.read_quarantine(spark, output_dir)
    assert_same_rows(
        quarantine_df.select("line_id", "status"),
        run_duckdb(untidy_dir, rejected_sql)[1],
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(
    spark, untidy_dir, tmp_path, output_dir, files
):
    readings = Fleet(spark, untidy_dir).readings
    readings.repartition(files).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    writer = replay(Fleet(spark, str(tmp_path)), READINGS).writeStream.trigger(
        availableNow=True
    )
    query = writer.format("noop").start(checkpointLocation=output_dir)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == readings.count()


def test_job_with_trigger_interval_keeps_running(spark, landing, output_dir):
    landing.drop(READINGS, [reading("a", "2023-01-01")])
    query = rollups.start_sensor_monthly(
        landing.stream(READINGS), output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        landing.drop(READINGS, [reading("a", "2023-01-02")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        rollups.read_monthly(spark, output_dir), "month", "n_readings"
    ) == [("2023-01", 2)]

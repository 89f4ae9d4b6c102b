"""Performance tests for scan and shuffle volume, which correctness tests do not cover."""

import random

import pytest
from pyspark.sql import functions as F

from fleetwatt import Fleet
from fleetwatt.jobs import catalog, merging
from fleetwatt.jobs.build import load_tables
from fleetwatt.jobs.incremental import IncrementalMetrics
from fleetwatt.jobs.loading import ReadingsByMonth, quarantine_readings
from fleetwatt.jobs.merging import CurrentJobs, CurrentReadings
from fleetwatt.jobs.reports import run_reports
from fleetwatt.plans.index import named_queries
from fleetwatt.session import SMALL_SPLIT_BYTES, small_splits, using_settings
from fleetwatt.sources.schemas import ASSETS, LOGS, READING_LINES, READINGS
from fleetwatt.sources.scratch import materialize
from fleetwatt.streaming.catalog import STREAMS
from tests.event_log import recording
from tests.support import (
    LandingZone,
    assert_same_rows,
    asset,
    day,
    make_dataframe,
    log,
    reading,
    write_fleet,
)

QUERIES = named_queries()

# Large enough to distinguish processing every asset from processing a small batch.
N_ASSETS = 4000
ASSET_IDS = [f"WTG-{number:04}" for number in range(N_ASSETS)]
HIGH_RISK = {"vibration_mm": 3.0, "temperature_c": 80.0}
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def make_varied_readings(*dates: str) -> list[dict]:
    """Return one valid reading per asset and date, with random measurements that compress poorly."""
    rng = random.Random(1)
    measure_columns = READINGS.columns[3:-1]
    return [
        reading(asset_id, date, **{name: rng.random() for name in measure_columns})
        for date in dates
        for asset_id in ASSET_IDS
    ]


@pytest.fixture(autouse=True)
def whole_descriptions(spark):
    plan_string_limits = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with using_settings(spark, plan_string_limits):
        yield


@pytest.fixture(scope="module")
def warehouse(small_fleet, tmp_path_factory) -> Fleet:
    return load_tables(small_fleet, str(tmp_path_factory.mktemp("warehouse")))


@pytest.mark.parametrize(
    ("name", "most_scans"),
    [
        ("readings_quarantine", 3),
        ("expected_output", 2),
        ("anomaly_summary", 1),
        ("sensor_anomalies", 1),
    ],
)
def test_salts_skewed_keys_within_scan_limit(
    spark, untidy_dir, no_broadcast, name, most_scans
):
    with recording(spark) as event_log:
        QUERIES[name](spark, untidy_dir).collect()
    assert 1 <= len(event_log.scans_of(READINGS.name)) <= most_scans
    assert any("_salt" in exchange for exchange in event_log.nodes("Exchange"))


@pytest.mark.parametrize(
    "name",
    [
        "number_events",
        "review_worklist",
        "cost_concentration",
        "efficiency_rank_view",
        "peer_deviation",
    ],
)
def test_global_ordering_partitions_every_window_by_slice(spark, small_fleet, name):
    with recording(spark) as event_log:
        QUERIES[name](spark, small_fleet.folder).collect()
    assert event_log.nodes("Window")
    assert all("_slice" in window for window in event_log.nodes("Window"))


def test_clipped_baseline_avoids_python_udfs_and_collect_list(spark, small_fleet):
    with recording(spark) as event_log:
        QUERIES["clipped_baseline"](spark, small_fleet.folder).collect()
    assert not [
        node
        for node in event_log.nodes("")
        if "Python" in node or "Pandas" in node or "collect_list" in node
    ]


def test_run_reports_aggregates_assets_once_and_scans_readings_once(
    spark, warehouse, tmp_path
):
    with recording(spark) as event_log:
        run_reports(spark, warehouse.folder, str(tmp_path)).collect()
    assert len(event_log.scans_of(READINGS.name)) == 1
    assert (
        len(
            [
                shuffle
                for shuffle in event_log.nodes("Exchange")
                if "(asset_id" in shuffle and "region" in shuffle
            ]
        )
        == 1
    )


@pytest.mark.parametrize("table", ["v_fleet_monthly", "sensor_readings"])
def test_month_filter_prunes_warehouse_partitions(spark, warehouse, table):
    catalog.register_tables(warehouse)
    catalog.register_views(spark)
    with recording(spark) as event_log:
        assert (
            len(
                catalog.run_sql(
                    spark, f"SELECT * FROM {table} WHERE month = ?", ["2023-02"]
                ).collect()
            )
            == 1
        )
    assert all(
        "PartitionFilters: [isnotnull(month" in scan
        for scan in event_log.nodes("Scan parquet")
    )
    assert event_log.rows("Input Metrics", "Records Read") == 1


def test_reload_pushes_down_date_filter_for_affected_months(
    spark, small_fleet, tmp_path
):
    with recording(spark) as event_log:
        assert ReadingsByMonth(spark, str(tmp_path)).reload(
            small_fleet.readings, day("2023-02-02")
        ) == ["2023-02"]
    assert any(
        "GreaterThanOrEqual(date,2023-02-01), LessThan(date,2023-03-01)" in scan
        for scan in event_log.nodes("Scan")
    )


def test_quarantine_of_mostly_valid_feed_shuffles_less_than_full_repartition(
    spark, no_broadcast, tmp_path
):
    valid_rows = make_varied_readings("2023-01-05", "2023-01-06", "2023-02-05")
    bad_rows = [
        valid_rows[0],
        reading(ASSET_IDS[0], "2023-01-05", "2023-03-01"),
        reading(ASSET_IDS[1], "2023-01-05", "2023-01-05", reading_id="early"),
        reading(ASSET_IDS[2], "2023-01-07", efficiency=1.5),
        reading(ASSET_IDS[3], None),
        reading("stranger", "2023-01-05"),
    ]
    input_dir = write_fleet(
        tmp_path / "in",
        assets=list(map(asset, ASSET_IDS)),
        sensor_readings=valid_rows + bad_rows,
    )
    output_fleet = Fleet(spark, str(tmp_path / "out"))
    with recording(spark) as event_log:
        rejected_df = quarantine_readings(Fleet(spark, input_dir), output_fleet)
    with recording(spark) as full_shuffle_log:
        Fleet(spark, input_dir).readings.repartition("reading_id").write.save(
            format="noop", mode="overwrite"
        )
    assert event_log.bytes_shuffled < full_shuffle_log.bytes_shuffled
    assert output_fleet.readings.count() == len(valid_rows)
    assert_same_rows(
        rejected_df.select("reading_id", "reason", "n_copies"),
        [
            ("WTG-0000-20230105", "superseded", 2),
            ("early", "duplicate_day", 1),
            ("WTG-0002-20230107", "bad_efficiency", 1),
            ("WTG-0003-", "missing_required", 1),
            ("stranger-20230105", "unknown_asset", 1),
        ],
    )


@pytest.mark.parametrize(
    ("own", "within"), [("1g", str(SMALL_SPLIT_BYTES)), ("1m", "1m")]
)
def test_small_splits_caps_split_size_and_restores_it_on_exit(spark, own, within):
    with using_settings(spark, {SPLIT_SETTING: own}):
        with small_splits(spark):
            with small_splits(spark):
                assert spark.conf.get(SPLIT_SETTING) == within
            assert spark.conf.get(SPLIT_SETTING) == within
        assert spark.conf.get(SPLIT_SETTING) == own


def test_merge_shuffle_volume_is_close_to_batch_size(spark, no_broadcast, tmp_path):
    target = CurrentReadings(spark, str(tmp_path))
    target.apply(
        make_dataframe(
            spark, READINGS, [reading(asset_id, "2023-01-05") for asset_id in ASSET_IDS]
        )
    )
    batch_rows = [
        reading(ASSET_IDS[0], "2023-01-05", "2023-02-01", output_kw=1.0),
        reading(ASSET_IDS[0], "2023-01-06"),
    ]
    with recording(spark) as event_log:
        target.apply(make_dataframe(spark, READINGS, batch_rows))
    assert event_log.rows_shuffled < N_ASSETS / 20
    assert target.read().agg(F.count("*"), F.sum("output_kw")).first() == (
        N_ASSETS + 1,
        1.0,
    )


@pytest.mark.parametrize(
    ("kind", "table"), [(CurrentReadings, READINGS), (CurrentJobs, LOGS)]
)
def test_load_shuffles_once_and_deduplicates_hot_key_map_side(
    spark, tmp_path, kind, table
):
    rows = [
        reading(asset_id, "2023-01-05", log_id=f"MNT-{number}")
        for number, asset_id in enumerate(ASSET_IDS)
    ]
    hot_key_rows = [rows[0]] * N_ASSETS + [
        rows[0] | log("MNT-0", "moved", "2023-01-05", "2023-02-01")
    ]
    target = kind(spark, str(tmp_path))
    with recording(spark) as event_log:
        target.apply(make_dataframe(spark, table, rows + hot_key_rows))
    assert event_log.rows_shuffled < 1.1 * N_ASSETS
    assert_same_rows(
        target.read().select("asset_id"),
        [(asset_id,) for asset_id in ["moved", *ASSET_IDS[1:]]],
    )


def test_large_load_uses_more_tasks_than_session_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "ROWS_PER_TASK", N_ASSETS // 10)
    target = CurrentReadings(spark, str(tmp_path))
    target.apply(make_dataframe(spark, READINGS, make_varied_readings("2023-01-05")))
    assert (len(target.read().inputFiles()), target.read().count()) == (10, N_ASSETS)


def test_initial_load_scans_twice_and_sorts_once(spark, tmp_path):
    target = CurrentReadings(spark, str(tmp_path))
    input_df = materialize(
        make_dataframe(spark, READINGS, make_varied_readings("2023-01-05"))
    )
    with recording(spark) as event_log:
        target.apply(input_df)
    assert (
        event_log.rows_read,
        len(event_log.nodes("Sort")) - len(event_log.nodes("SortAggregate")),
    ) == (2 * N_ASSETS, 1)
    *_, write_plan = (
        event["physicalPlanDescription"]
        for event in event_log.events
        if "SQLExecutionStart" in event["Event"]
    )
    # Each row's partition is computed once, and partition sizes are parsed at planning time.
    assert (write_plan.count("crc32("), write_plan.count("from_json")) == (1, 0)
    assert_same_rows(target.read(), input_df)


def test_merge_scans_existing_week_partitions_once(spark, tmp_path):
    target = CurrentReadings(spark, str(tmp_path))
    target.apply(make_dataframe(spark, READINGS, make_varied_readings("2023-01-05")))
    with recording(spark) as event_log:
        target.apply(
            make_dataframe(
                spark, READINGS, [reading(ASSET_IDS[0], "2023-01-05", "2023-02-01")]
            )
        )
    assert N_ASSETS <= event_log.rows_read < 1.1 * N_ASSETS
    assert target.read().agg(F.count("*"), F.count("output_kw")).first() == (
        N_ASSETS,
        N_ASSETS - 1,
    )


def test_load_balances_tasks_when_skewed_to_one_asset_and_week(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "ROWS_PER_TASK", N_ASSETS)
    skewed_rows = [
        reading("WTG-1", "2023-01-12", reading_id=f"WTG-1-20230112-{n}")
        for n in range(3 * N_ASSETS)
    ]
    input_df = make_dataframe(
        spark, READINGS, make_varied_readings("2023-01-05") + skewed_rows
    )
    with recording(spark) as event_log:
        CurrentReadings(spark, str(tmp_path)).apply(input_df)
    task_metrics = [
        event["Task Metrics"] for event in event_log.events if event.get("Task Metrics")
    ]
    rows_written = [
        metrics["Output Metrics"]["Records Written"] for metrics in task_metrics
    ]
    assert sum(rows_written) == 4 * N_ASSETS
    assert max(rows_written) < 1.3 * N_ASSETS


def test_incremental_metrics_ingests_readings_with_one_shuffle_and_small_splits(
    spark, tmp_path, monkeypatch
):
    def apply_and_record_split_size(batch_df):
        original_apply(batch_df)
        split_sizes.append(spark.conf.get(SPLIT_SETTING))

    target = IncrementalMetrics(spark, str(tmp_path))
    split_sizes = []
    original_apply = target.readings.apply
    monkeypatch.setattr(target.readings, "apply", apply_and_record_split_size)
    rows = [
        reading("a", "2023-01-05", reading_id=f"{asset_id}-20230105", output_kw=1.0)
        for asset_id in ASSET_IDS
    ]
    with recording(spark) as event_log:
        target.apply(
            make_dataframe(spark, ASSETS, [asset("a")]),
            make_dataframe(spark, READINGS, rows),
            make_dataframe(spark, LOGS, []),
        )
    assert event_log.rows_shuffled < 1.1 * len(rows)
    assert split_sizes == [str(SMALL_SPLIT_BYTES)]
    assert_same_rows(
        target.metrics.read().select("month", "total_output_kwh"),
        [("2023-01", float(len(rows)))],
    )


def test_refresh_scans_stored_readings_once_to_merge_and_once_to_aggregate(
    spark, tmp_path
):
    target = IncrementalMetrics(spark, str(tmp_path))
    assets_df = make_dataframe(spark, ASSETS, [asset(ASSET_IDS[0])])
    logs_df = make_dataframe(spark, LOGS, [])
    target.apply(
        assets_df,
        make_dataframe(spark, READINGS, make_varied_readings("2023-01-05")),
        logs_df,
    )
    correction_df = make_dataframe(
        spark,
        READINGS,
        [reading(ASSET_IDS[0], "2023-01-05", "2023-02-01", output_kw=7.0)],
    )
    with recording(spark) as event_log:
        target.apply(assets_df, correction_df, logs_df)
    assert event_log.rows_read < 2.2 * N_ASSETS
    assert_same_rows(
        target.metrics.read().select("month", "total_output_kwh"), [("2023-01", 7.0)]
    )


def test_refresh_scans_stale_months_and_skips_months_between_them(spark, tmp_path):
    target = IncrementalMetrics(spark, str(tmp_path))
    dates = ["2023-01-05", "2023-03-05", "2023-05-05"]
    assets_df = make_dataframe(spark, ASSETS, [asset("WTG-001")])
    logs_df = make_dataframe(spark, LOGS, [])
    target.apply(
        assets_df,
        make_dataframe(spark, READINGS, [reading("WTG-001", date) for date in dates]),
        logs_df,
    )
    with recording(spark) as event_log:
        target.apply(
            assets_df,
            make_dataframe(
                spark,
                READINGS,
                [reading("WTG-001", date, "2024-01-01") for date in dates[::2]],
            ),
            logs_df,
        )
    expected_filter = (
        "LessThan(date,2023-02-01)),And(GreaterThanOrEqual(date,2023-05-01)"
    )
    assert any(expected_filter in scan for scan in event_log.nodes("Scan"))


@pytest.mark.parametrize(
    "name", ["anomaly_alerts", "fault_sessions", "alert_repairs", "logger_backfill"]
)
def test_single_asset_batch_does_not_shuffle_history_of_other_assets(
    spark, no_broadcast, tmp_path, name
):
    def make_feeds(asset_ids: list[str], date: str) -> dict[str, list[dict]]:
        csv_lines = [
            f"{asset_id}-{date.replace('-', '')}-2,{asset_id},{date},1,1,1,1,1"
            for asset_id in asset_ids
        ]
        return {
            READINGS.name: [
                reading(asset_id, date, **HIGH_RISK) for asset_id in asset_ids
            ],
            LOGS.name: [
                log(f"{asset_id}-{date}", asset_id, date, maintenance_type="Emergency")
                for asset_id in asset_ids
            ],
            READING_LINES.name: [
                {"line_id": n, "file_name": date, "line": line}
                for n, line in enumerate(csv_lines)
            ],
        }

    def run_batch(rows_by_table: dict[str, list[dict]]) -> int:
        for table in job.streamed:
            landing.drop(table, rows_by_table[table.name])
        job.start(fleet, landing.stream, f"{tmp_path}/output").awaitTermination()
        return job.read(spark, f"{tmp_path}/output").count()

    job = STREAMS[name]
    landing = LandingZone(spark, tmp_path / "landing")
    history = make_feeds(ASSET_IDS, "2023-01-02")
    fleet = Fleet(
        spark,
        write_fleet(tmp_path / "all", assets=list(map(asset, ASSET_IDS)), **history),
    )
    assert run_batch(history) == N_ASSETS
    # The assets table is not history, so reduce it to one row to keep it from inflating the shuffle count.
    fleet = Fleet(spark, write_fleet(tmp_path / "one", assets=[asset(ASSET_IDS[0])]))
    with recording(spark) as event_log:
        assert run_batch(make_feeds(ASSET_IDS[:1], "2023-01-07")) > N_ASSETS
    assert event_log.rows_shuffled < N_ASSETS / 10

"""Test asset time-series operators with small datasets covering window boundaries."""

import pytest

from fleetwatt.models.survival import repair_survival
from fleetwatt.operators import (
    daily,
    episodes,
    labelling,
    maintenance,
    reconciliation,
    register,
    reliability,
)
from fleetwatt.operators.pools import service_pools
from fleetwatt.operators.rollup import monthly_performance
from fleetwatt.sources.schemas import ASSETS, LOGS, READINGS, SOLAR_FILINGS
from tests.support import (
    NAN,
    assert_same_rows,
    asset,
    at,
    day,
    make_dataframe,
    log,
    reading,
    collect_tuples,
)

HIGH_RISK = {"vibration_mm": 3.0, "temperature_c": 80.0}


@pytest.fixture
def assets(spark):
    return make_dataframe(
        spark, ASSETS, [asset(asset_id) for asset_id in ("a", "b", "c", "SPV-007")]
    )


@pytest.fixture
def readings(spark):
    return lambda *rows: make_dataframe(spark, READINGS, rows)


@pytest.fixture
def logs(spark):
    return lambda *rows: make_dataframe(spark, LOGS, rows)


def repair(log_id: str, asset_id: str, date: str, **fields) -> dict:
    return log(log_id, asset_id, date, maintenance_type="Corrective", **fields)


def test_fault_episode_ends_on_normal_or_missing_day(assets, readings):
    readings_df = readings(
        reading("a", "2023-01-31", **HIGH_RISK),
        reading("a", "2023-02-01", vibration_mm=4.0, temperature_c=NAN),
        reading("a", "2023-02-03", temperature_c=71.0),
        reading("a", "2023-02-04", vibration_mm=2.5),
    )
    assert_same_rows(
        episodes.fault_episodes(assets, readings_df),
        [
            ("a", day("2023-01-31"), day("2023-02-01"), 2, 1, 4.0, 80.0),
            ("a", day("2023-02-03"), day("2023-02-03"), 1, 0, None, 71.0),
        ],
    )


def test_stuck_sensor_run_ends_on_single_different_value(readings):
    constant_rows = [
        reading("a", f"2023-01-0{n}", temperature_c=40.0) for n in range(1, 9)
    ]
    stuck_df = episodes.stuck_sensors(
        readings(*constant_rows, reading("a", "2023-01-06", temperature_c=40.1))
    )
    assert collect_tuples(stuck_df) == [
        ("a", "temperature_c", day("2023-01-01"), day("2023-01-05"), 5, 40.0)
    ]


def test_rolling_means_use_equally_weighted_calendar_days(assets, readings):
    samples = [
        ("2023-01-01", 0.2),
        ("2023-01-02", 0.3),
        ("2023-01-02", 0.5),
        ("2023-01-08", 0.9),
        ("2023-01-08", 7.0),
    ]
    rolling_df = daily.rolling_efficiency(
        assets, readings(*(reading("a", date, efficiency=x) for date, x in samples))
    )
    assert_same_rows(
        rolling_df.filter("date = '2023-01-08'"),
        [("a", day("2023-01-08"), 0.9, 0.65, 0.5, 3)],
    )


def test_alert_matches_first_current_repair_within_two_weeks(assets, readings, logs):
    alerts_df = readings(
        *(
            reading("a", date, **HIGH_RISK)
            for date in ("2023-01-01", "2023-01-02", "2023-01-16")
        )
    )
    logs_df = logs(
        repair("second", "a", "2023-01-16"),
        repair("first", "a", "2023-01-16"),
        repair("retyped", "a", "2023-01-03"),
        log("retyped", "a", "2023-01-03", "2023-02-01", maintenance_type="Inspection"),
    )
    assert_same_rows(
        reliability.alert_response(assets, alerts_df, logs_df).select(
            "alert_date", "log_id", "response_days"
        ),
        [
            (day("2023-01-01"), None, None),
            (day("2023-01-02"), "first", 14),
            (day("2023-01-16"), "first", 0),
        ],
    )


def test_maintenance_effect_windows_exclude_maintenance_date(assets, readings, logs):
    samples = {
        "2023-01-02": 0.1,
        "2023-01-03": 0.6,
        "2023-01-10": 0.2,
        "2023-01-17": 0.9,
        "2023-01-18": 0.3,
    }
    readings_df = readings(
        *(reading("a", date, efficiency=x) for date, x in samples.items())
    )
    effect_df = reliability.maintenance_effect(
        assets, readings_df, logs(log("job", "a", "2023-01-10"))
    )
    assert collect_tuples(effect_df) == [
        ("job", "a", day("2023-01-10"), None, 1, 1, 0.6, 0.9)
    ]


def test_backlog_uses_job_status_as_of_month_end(assets, logs):
    versions_df = logs(
        log("job", "a", "2023-01-10", "2023-01-31T23:59:59", resolved=None),
        log("job", "a", "2023-01-10", "2023-03-01", resolved=True),
        log("job", "a", "2023-01-10", "2023-05-20", resolved=False),
    )
    backlog_df = maintenance.open_work_backlog(
        assets, versions_df, day("2023-01-01"), day("2023-06-30")
    )
    assert sorted(row.month for row in backlog_df.collect()) == [
        "2023-01",
        "2023-02",
        "2023-05",
        "2023-06",
    ]


def test_reading_redated_after_month_close_restates_both_months(assets, readings):
    versions_df = readings(
        reading(
            "a", "2023-01-20", "2023-02-05T23:59:59", reading_id="r", output_kw=1.0
        ),
        reading("a", "2022-12-20", "2023-02-06", reading_id="r", output_kw=2.0),
    )
    assert_same_rows(
        reconciliation.late_restatements(assets, versions_df).drop("asset_type"),
        [("2023-01", 1, 0, 1.0, 0.0), ("2022-12", 0, 1, 0.0, 2.0)],
    )


def test_survival_keeps_assets_in_risk_set_until_censored(assets, logs):
    logs_df = logs(
        repair("1", "a", "2023-01-01"),
        repair("2", "a", "2023-01-11"),
        repair("3", "b", "2023-01-01"),
        repair("4", "c", "2023-01-12"),
    )
    assert_same_rows(
        repair_survival(assets, logs_df, day("2023-01-21")),
        [("Wind Turbine", 10, 3, 1, 2 / 3)],
    )


def test_service_pools_distinguish_technician_and_asset_with_same_name(assets, logs):
    logs_df = logs(
        *(
            log(name, name, None, technician=technician)
            for name, technician in (("a", "c"), ("b", "c"), ("c", "other"))
        )
    )
    assert_same_rows(
        service_pools(assets, logs_df),
        [
            ("a", "a", 2, 1),
            ("b", "a", 2, 1),
            ("c", "c", 1, 1),
            ("SPV-007", "SPV-007", 1, 0),
        ],
    )


def test_events_are_numbered_in_lexicographic_order_with_nulls_last(logs):
    logs_df = logs(
        log("x", None, None),
        log("y", "WTG-101", "2023-01-01"),
        log("z", "WTG-1000", None),
    )
    new_log_ids = dict(
        collect_tuples(labelling.number_events(logs_df), "log_id", "new_log_id")
    )
    assert new_log_ids == {"z": "MNT-0001", "y": "MNT-0002", "x": "MNT-0003"}


def test_only_region_or_capacity_change_creates_version_and_affects_metrics(
    spark, assets, readings
):
    filings = [
        {
            "unit_no": 7,
            "region": "West",
            "capacity_kw": kw,
            "install_year": year,
            "received_at": at(received_at),
        }
        for received_at, kw, year in [
            ("2023-02-28", 500.0, 2020),
            ("2023-03-01", 500.0, 2021),
            ("2023-03-02", None, 2021),
            ("2023-04-01", 250.0, 2021),
        ]
    ]
    history_df = register.register_history(
        register.build_asset_register(
            {"Solar Array": make_dataframe(spark, SOLAR_FILINGS, filings)}
        )
    )
    assert_same_rows(
        history_df.select("asset_id", "version_no", "valid_from", "valid_to"),
        [
            ("SPV-007", 1, at("2023-02-28"), at("2023-04-01")),
            ("SPV-007", 2, at("2023-04-01"), None),
        ],
    )

    readings_df = readings(
        *(reading("SPV-007", f"2023-0{n}-15", output_kw=7200.0) for n in range(1, 5))
    )
    metrics_df = register.metrics_as_filed(
        monthly_performance(assets, readings_df), history_df
    ).orderBy("month")
    assert collect_tuples(metrics_df, "version_no", "capacity_factor_pct") == [
        (None, 1.0),
        (1, 2.0),
        (1, 2.0),
        (2, 4.0),
    ]

"""Test named queries against hand-calculated values and column types."""

import math

import pytest

from fleetwatt.plans.index import named_queries
from tests.support import (
    NAN,
    assert_same_rows,
    asset,
    at,
    day,
    log,
    reading,
    collect_tuples,
    write_fleet,
)

QUERIES = named_queries()
WIND, SOLAR = "Wind Turbine", "Solar Array"
HIGH_RISK = {"vibration_mm": 3.0, "temperature_c": 71.0}

# The wind seasonal factor peaks on day 30 of the year; the solar factor crosses its mean on day 80.
ASSETS = [
    asset("W1", manufacturer="Acme"),
    asset("W2", capacity_kw=2000.0, manufacturer="Acme"),
    asset("S1", SOLAR, "South", 500.0, rated_wind_speed_ms=9.0),
    asset("X1", "wind turbine", "South", NAN, rated_wind_speed_ms=NAN),
]
READINGS = [
    reading(
        "W1",
        "2023-01-30",
        output_kw=720.0,
        efficiency=0.6,
        uptime_hours=18.0,
        **HIGH_RISK,
    ),
    reading(
        "W2",
        "2023-01-30",
        output_kw=1000.25,
        efficiency=0.9,
        uptime_hours=24.0,
        vibration_mm=2.5,
    ),
    reading(
        "W2",
        "2023-01-30",
        "2023-02-03",
        reading_id="W2-20230130-2",
        output_kw=440.25,
        efficiency=0.9,
    ),
    reading("W2", "2023-03-01", output_kw=144.0, efficiency=1.2, uptime_hours=12.0),
    reading(
        "S1",
        "2023-03-21",
        output_kw=NAN,
        efficiency=0.8,
        temperature_c=70.5,
        vibration_mm=NAN,
    ),
    reading("w1", "2023-01-05", reading_id="W1-20230105"),
    reading(None, None, reading_id="lost"),
]
LOGS = [
    log(
        "L1",
        "W1",
        "2023-01-10",
        maintenance_type="Preventive",
        duration_hours=1.0,
        cost_cad=50.0,
        technician="T1",
    ),
    log(
        "L1",
        "W1",
        "2023-01-10",
        "2023-01-20",
        maintenance_type="Preventive",
        duration_hours=2.5,
        cost_cad=100.0,
    )
    | {"technician": "T1", "resolved": True},
    log(
        "L2",
        "W1",
        "2023-02-02",
        maintenance_type="Emergency",
        duration_hours=6.0,
        cost_cad=500.0,
        technician="T1",
    ),
    log(
        "L3",
        "W1",
        "2023-02-12",
        maintenance_type="Corrective",
        duration_hours=NAN,
        technician="T2",
        resolved=True,
    ),
    log("L4", "S1", None, duration_hours=4.0, cost_cad=200.0, resolved=False),
    log(
        "L5",
        "ghost",
        "2023-01-10",
        maintenance_type="emergency",
        cost_cad=150.0,
        resolved=True,
    ),
]

# Query name -> (schema of the compared columns, expected rows).
EXPECTED = {
    "fleet_monthly_view": (
        "month string, asset_type string, asset_count bigint, avg_efficiency_pct double, total_output_kwh double, "
        "avg_availability_pct double, avg_capacity_factor_pct double, total_maintenance_events bigint, "
        "total_maintenance_cost_cad double",
        [
            ("2023-01", WIND, 2, 75.0, 2161.0, 87.5, 0.1, 2, 150.0),
            ("2023-03", SOLAR, 1, 80.0, 0.0, None, 0.0, 0, 0.0),
            ("2023-03", WIND, 1, 120.0, 144.0, 50.0, 0.01, 0, 0.0),
        ],
    ),
    "maintenance_by_type_view": (
        "asset_type string, maintenance_type string, event_count bigint, avg_duration_hrs double, "
        "total_cost_cad double, avg_cost_per_event_cad double, resolved_count bigint",
        [
            (WIND, "Emergency", 1, 6.0, 500.0, 500.0, 0),
            (SOLAR, None, 1, 4.0, 200.0, 200.0, 0),
            (WIND, "Preventive", 2, 1.8, 150.0, 75.0, 1),
            (WIND, "Corrective", 1, None, None, None, 1),
        ],
    ),
    "trend_series": (
        "month string, asset_type string, metric string, value double",
        [
            (month, asset_type, metric, value)
            for month, asset_type, *values in [
                ("2023-01", WIND, 75.0, 2.16, 87.5),
                ("2023-03", WIND, 120.0, 0.14, 50.0),
                ("2023-03", SOLAR, 80.0, 0.0, None),
            ]
            for metric, value in zip(
                ["avg_efficiency_pct", "output_mwh", "availability_pct"],
                values,
                strict=True,
            )
        ],
    ),
    "cost_by_event_type": (
        "maintenance_type string, total_cost_cad double, cost_share_pct double",
        [
            ("Preventive", 150.0, 15.0),
            ("Emergency", 500.0, 50.0),
            ("Corrective", None, None),
        ]
        + [(None, 200.0, 20.0), ("emergency", 150.0, 15.0)],
    ),
    "efficiency_by_region": (
        "region string, avg_efficiency_pct double",
        [("North", 90.0), ("South", 80.0)],
    ),
    "emergency_events": ("emergency_events bigint", [(1,)]),
    "risk_levels": (
        "asset_id string, risk_level string",
        [
            ("W1", "High Risk"),
            ("S1", "Medium Risk"),
            *((asset_id, "Low Risk") for asset_id in ("W2", "W2", "W2", "w1", None)),
        ],
    ),
    "duplicate_keys": (
        "rule string, key_value string, key_date date, n_rows bigint",
        [
            ("maintenance_logs.log_id", "L1", None, 2),
            ("sensor_readings.asset_day", "W2", day("2023-01-30"), 2),
        ],
    ),
    "missing_required": (
        "table_name string, column_name string, n_null bigint",
        [
            (table, column, n_null)
            for table, counts in {
                "assets": {
                    "asset_id": 0,
                    "asset_type": 0,
                    "region": 0,
                    "capacity_kw": 1,
                },
                "sensor_readings": {"reading_id": 0, "asset_id": 1, "date": 1},
                "maintenance_logs": {"log_id": 0, "asset_id": 0, "date": 1},
            }.items()
            for column, n_null in counts.items()
        ],
    ),
    "orphan_rows": (
        "table_name string, row_id string, asset_id string, received_at timestamp_ntz",
        [
            ("sensor_readings", "W1-20230105", "w1", at("2023-01-06")),
            ("maintenance_logs", "L5", "ghost", at("2023-01-11")),
        ],
    ),
    "domain_violations": (
        "rule string, n_rows bigint",
        [
            ("asset_type", 1),
            ("maintenance_type", 1),
            ("efficiency_range", 1),
            ("wind_speed_non_turbine", 1),
        ],
    ),
    "seasonal_factor": (
        "asset_id string, seasonal_factor double",
        [
            ("W1", 1.15),
            ("W2", 1.15),
            ("W2", 1.15),
            ("W2", 1 + 0.15 * math.cos(2 * math.pi * 30 / 365)),
            ("S1", 1.0),
        ],
    ),
    "expected_output": (
        "asset_id string, output_kw double, expected_efficiency double, expected_output_kw double",
        [("W1", 720.0, 0.69, 690.0), ("S1", None, 0.8, 400.0)]
        + [("W2", output, 1.0, 2000.0) for output in (1000.25, 440.25, 144.0)],
    ),
    "standard_notes": (
        "log_id string, standard_note string",
        [("L1", "Preventive work on W1 — Wind Turbine")] * 2
        + [
            ("L2", "Emergency work on W1 — Wind Turbine"),
            ("L3", "Corrective work on W1 — Wind Turbine"),
        ]
        + [("L4", None), ("L5", None)],
    ),
    "reading_id_audit": (
        "reading_id string, derived_id string, finding string",
        [
            ("W2-20230130-2", "W2-20230130", "suffixed"),
            ("W1-20230105", "w1-20230105", "different"),
            ("lost", None, "underivable"),
        ],
    ),
    "fault_output_loss": (
        "asset_id string, fault_days bigint, expected_kwh double, lost_kwh double",
        [("W1", 1, 16560.0, 2160.0), ("S1", 1, 9600.0, 0.0)],
    ),
    "calendar_capacity_factor": (
        "asset_id string, month string, calendar_days int, energy_kwh double, capacity_factor_pct double",
        [
            ("W1", "2023-01", 31, 17280.0, 72 / 31),
            ("W2", "2023-01", 31, 17286.0, 36.0125 / 31),
            ("W2", "2023-03", 31, 3456.0, 7.2 / 31),
        ],
    ),
    "period_comparison": (
        "asset_id string, month string, output_kwh double, previous_month_kwh double, year_to_date_kwh double",
        [
            ("W1", "2023-01", 720.0, None, 720.0),
            ("W2", "2023-01", 1440.5, None, 1440.5),
            ("W2", "2023-03", 144.0, None, 1584.5),
            ("S1", "2023-03", 0.0, None, 0.0),
        ],
    ),
    "peer_deviation": (
        "asset_id string, days_compared bigint, own_efficiency double, peer_efficiency double, peer_ratio double",
        [
            ("W1", 1, 0.6, 0.75, 0.8),
            ("W2", 1, 0.9, 0.75, 1.2),
            ("S1", 1, 0.8, 0.8, 1.0),
        ],
    ),
    "cost_concentration": (
        "asset_id string, total_cost_cad double, cost_rank bigint, running_cost_cad double, running_share_pct double",
        [("W1", 600.0, 1, 600.0, 75.0), ("S1", 200.0, 2, 800.0, 100.0)],
    ),
    "reliability_by_maker": (
        "asset_type string, manufacturer string, assets bigint, repairs bigint, mean_days_between double, "
        "mean_repair_hours double, cost_per_asset_cad double",
        [(WIND, "Acme", 2, 2, 10.0, 6.0, 250.0)]
        + [
            (asset_type, None, 1, 0, None, None, 0.0)
            for asset_type in (SOLAR, "wind turbine")
        ],
    ),
    "technician_scorecard": (
        "technician string, jobs bigint, assets_served bigint, median_hours double, resolution_rate_pct double, "
        "repaired_again bigint",
        [("T1", 2, 1, 4.25, 50.0, 2), ("T2", 1, 1, None, 100.0, 0)],
    ),
    "review_worklist": (
        "asset_id string, region string, flagged boolean, high_risk_days bigint, open_jobs bigint, priority bigint",
        [("W1", "North", True, 1, 1, 1), ("S1", "South", False, 0, 1, 1)],
    ),
    "delivery_delays": (
        "table_name string, delay_days int, n_records bigint, arrived_pct double",
        [
            ("sensor_readings", 1, 5, 500 / 6),
            ("sensor_readings", 4, 1, 100.0),
            ("maintenance_logs", 1, 4, 100.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    filings = [
        {"unit_no": unit_no, "received_at": at("2023-01-01")} for unit_no in (7, 12345)
    ]
    tables = {
        "assets": ASSETS,
        "sensor_readings": READINGS,
        "maintenance_logs": LOGS,
        "solar_register": filings,
    }
    data_dir = write_fleet(tmp_path_factory.mktemp("by_hand"), **tables)
    return lambda name, **parameters: QUERIES[name](spark, data_dir, **parameters)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_and_types(run, name):
    schema, expected_rows = EXPECTED[name]
    expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
    result = run(name).select([column for column, _ in expected_dtypes])
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def test_asset_trend_filters_to_requested_asset(run):
    assert collect_tuples(run("asset_trend", asset="W2")) == [
        ("2023-01", 1440.5, 0.9, 100.0),
        ("2023-03", 144.0, 1.2, 50.0),
    ]


def test_labels_pad_unit_numbers_without_truncating(run):
    labels = dict(collect_tuples(run("record_labels"), "record_id", "label"))
    assert (
        labels.items()
        >= {
            "7": "SPV-007",
            "12345": "SPV-12345",
            "W1-20230105": "w1-20230105",
            "lost": None,
        }.items()
    )


def test_downtime_counts_days_without_readings_as_unreported(run):
    assert_same_rows(
        run("downtime_causes", start=day("2023-01-30"), end=day("2023-02-02")).filter(
            f"asset_type = '{WIND}'"
        ),
        [
            ("2023-01", WIND, "anomaly", 1, 6.0, 6.0, 0, 0),
            ("2023-01", WIND, "unexplained", 0, 0.0, 0.0, 2, 48),
            ("2023-02", WIND, "repair", 0, 0.0, 0.0, 1, 24),
            ("2023-02", WIND, "unexplained", 0, 0.0, 0.0, 3, 72),
        ],
    )


@pytest.mark.parametrize(
    ("end", "expected"),
    [
        ("2023-02-01", (1, 0, 1, None, 0, 0, None)),
        ("2023-02-02", (1, 1, 0, 100.0, 1, 1, 100.0)),
        ("2023-03-31", (1, 1, 0, 100.0, 2, 1, 50.0)),
    ],
    ids=[
        "alarm still open",
        "one alarm before one repair",
        "a second repair without warning",
    ],
)
def test_recall_counts_repairs_preceded_by_alarm(run, end, expected):
    sweep_df = run("alarm_limit_sweep", end=day(end)).filter(
        f"asset_type = '{WIND}' AND alarm_limit = 2.5"
    )
    assert collect_tuples(sweep_df) == [(WIND, "vibration_mm", 2.5, *expected)]

"""Generate a fleet dataset of a few thousand rows covering dirty data, ties and boundary cases.

All data, including the malformed CSV lines, is synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.support import NAN, asset, write_fleet

ASSETS = [
    asset("WTG-001", manufacturer="Gale"),
    asset("WTG-002", capacity_kw=2000.0, manufacturer="Gale", rated_wind_speed_ms=12.0),
    asset("WTG-101", region="Côte, Sud", rated_wind_speed_ms=NAN),
    asset("WTG-1000", capacity_kw=0.0),
    asset("WTG-005", "wind turbine", " North", rated_wind_speed_ms=11.0),
    asset("SPV-001", "Solar Array", 'The "Flats"', 500.0, install_year=2020),
    asset("SPV-002", "Solar Array", "Côte, Sud", NAN),
    asset("SUB-001", "Substation", "", 10000.0),
    asset("SUB-002", "Substation"),
    asset("é-😀", "", "South"),
    asset("é-￿", "Battery Bank", "South"),
]
ASSETS_WITHOUT_READINGS = [asset("WTG-900"), asset("SUB-900", "Substation", "East")]
ASSETS_WITHOUT_EFFICIENCY = [asset("WTG-800"), asset("WTG-801")]
SOURCE_ASSET_IDS = (
    [row["asset_id"] for row in ASSETS]
    + ["WTG-001"] * 6
    + ["wtg-001", "WTG-001 ", "", None]
)

MAINTENANCE_TYPES = ["Preventive", "Corrective", "Emergency", "Inspection"] * 3 + [
    "emergency",
    "Corrective ",
    "",
    None,
]
NOTES = [
    'a "b", c',
    "back\\slash\\",
    'end\\"',
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "",
    None,
    "点検 🔑",
    "#1",
]

# Dates near the reporting period boundaries, month ends, the year boundary and the leap day.
ANCHOR_DATES = [
    date(2022, 12, 28),
    date(2023, 1, 24),
    date(2023, 12, 22),
    date(2024, 2, 22),
    date(2024, 3, 22),
]


def write_untidy_fleet(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_fleet(
        output_dir,
        assets=ASSETS + ASSETS_WITHOUT_READINGS + ASSETS_WITHOUT_EFFICIENCY,
        sensor_readings=_make_feed(
            rng,
            "reading_id",
            [_random_reading(rng) for _ in range(1500)] + _stuck_sensor_readings(),
        ),
        maintenance_logs=_make_feed(
            rng, "log_id", [_random_log(rng) for _ in range(500)]
        ),
        turbine_register=_random_filings(rng),
        solar_register=_random_filings(rng),
        substation_register=_random_filings(rng),
        reading_lines=_make_csv_lines(
            rng, "reading_id", [_random_reading_fields(rng) for _ in range(400)]
        ),
        log_lines=_make_csv_lines(
            rng, "log_id", [_random_log_fields(rng) for _ in range(400)]
        ),
    )


def _make_feed(rng: random.Random, id_column: str, rows: list[dict]) -> list[dict]:
    """Deduplicate rows by ID and arrival time, then add exact duplicates and randomize the order."""
    versions = list(
        {(row[id_column], row["received_at"]): row for row in rows}.values()
    )
    versions += rng.choices(versions, k=len(versions) // 10)
    rng.shuffle(versions)
    return versions


def _random_date(rng: random.Random) -> date:
    return rng.choice(ANCHOR_DATES) + timedelta(days=rng.randrange(16))


def _random_arrival_time(rng: random.Random, event_date: date) -> datetime:
    midnight = datetime.combine(
        event_date + timedelta(days=rng.choice([0, 1, 1, 6, 7, 8, 9, 40, -40])), time()
    )
    return midnight + timedelta(microseconds=rng.choice([0, 0, -1, 1]))


def _random_measure(rng: random.Random, *values: float) -> float | None:
    return rng.choice([*values, *values, None, NAN])


def _random_reading_id(
    rng: random.Random, asset_id: str | None, event_date: date
) -> str:
    standard_id = f"{asset_id}-{event_date:%Y%m%d}"
    return rng.choice(
        [standard_id] * 3
        + [f"{standard_id}-1", f"{standard_id}1", f"moved {rng.randrange(40)}"]
    )


def _random_reading(rng: random.Random) -> dict:
    asset_id = rng.choice(SOURCE_ASSET_IDS)
    event_date = _random_date(rng)
    return {
        "reading_id": _random_reading_id(rng, asset_id, event_date),
        "asset_id": asset_id,
        "date": event_date if rng.random() > 0.04 else None,
        "output_kw": _random_measure(rng, 900.0, 36.0, 1005.0, 0.1, 1234.56, -5.0),
        "efficiency": _random_measure(
            rng, 0.0, 0.7, 0.75, 0.78, 0.7801, 0.8, 0.9, 1.0, 1.0, 1.5, -0.05
        ),
        "temperature_c": _random_measure(rng, 30.0, 40.0, 70.0, 70.1, -999.0),
        "vibration_mm": _random_measure(rng, 0.5, 1.0, 2.5, 2.501, 8.0),
        "uptime_hours": _random_measure(rng, 24.0, 20.1, 21.3, 18.0),
        "received_at": _random_arrival_time(rng, event_date),
    }


def _stuck_sensor_readings() -> list[dict]:
    """Return readings with no efficiency and with sensor values stuck for runs of four, five and more days."""
    dates = [
        date(2023, 5, 25) + timedelta(days=offset)
        for offset in range(30)
        if offset not in (4, 10)
    ]
    return [
        {
            "reading_id": f"{row['asset_id']}-{event_date:%Y%m%d}",
            "asset_id": row["asset_id"],
            "date": event_date,
            "temperature_c": 71.0,
            "vibration_mm": float(event_date.day // 12),
            "received_at": datetime.combine(event_date, time(23)),
        }
        for row in ASSETS_WITHOUT_EFFICIENCY
        for event_date in dates
    ]


def _random_log(rng: random.Random) -> dict:
    asset_id = rng.choice(SOURCE_ASSET_IDS)
    event_date = _random_date(rng)
    return {
        "log_id": rng.choice(
            [f"MNT-{rng.randrange(150) * 997:04d}", f"job {rng.randrange(100)}x"]
        ),
        "asset_id": asset_id,
        "date": rng.choice([event_date] * 10 + [None, date(2023, 8, 8)]),
        "maintenance_type": rng.choice(MAINTENANCE_TYPES),
        "duration_hours": _random_measure(rng, 2.0, 2.5, 0.1, 0.0, 47.3),
        "cost_cad": _random_measure(
            rng, 1000.0, 999.99, 0.005, 95000.0, -95000.0, 200.5
        ),
        "technician": rng.choice(
            [f"crew {str(asset_id)[:3]}", f"crew {str(asset_id)[-2:]}", asset_id, None]
        ),
        "resolved": rng.choice([True, True, False, None]),
        "notes": rng.choice(NOTES),
        "received_at": _random_arrival_time(rng, event_date),
    }


def _random_filings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "unit_no": rng.choice([0, 1, 1, 1, 2, 900, 1000, 123456789012]),
            "region": rng.choice(["North", "North", "North", "NORTH", None]),
            "capacity_kw": _random_measure(rng, 1000.0, 1000.0, 1000.0, 500.0),
            "install_year": rng.choice([None, None, None, 2020]),
            "rated_wind_speed_ms": rng.choice([None, NAN, NAN, 12.0]),
            "received_at": _random_arrival_time(rng, _random_date(rng)),
        }
        for _ in range(60)
    ]
    return _make_feed(rng, "unit_no", rows)


def _random_date_text(rng: random.Random) -> str:
    invalid_dates = [
        "2023-02-29",
        "2023-1-05",
        "20230105",
        "2023-01-05 ",
        "2023-01-05T00:00",
        "05/01/2023",
        "",
    ]
    return (
        rng.choice(invalid_dates)
        if rng.random() < 0.1
        else _random_date(rng).isoformat()
    )


def _random_number_text(rng: random.Random) -> str:
    invalid_numbers = ["1,5", " 1", "1d", "0x10", "Infinity", "nan", "--", "1e", "."]
    return rng.choice(
        invalid_numbers
        if rng.random() < 0.04
        else ["1", "-2.50", "+3.", ".5", "1E3", "2.5e-1", "NaN", ""]
    )


def _random_reading_fields(rng: random.Random) -> list[str]:
    asset_id = rng.choice(SOURCE_ASSET_IDS) or ""
    return [
        _random_reading_id(rng, asset_id, _random_date(rng)),
        asset_id,
        _random_date_text(rng),
        *(_random_number_text(rng) for _ in range(5)),
    ]


def _random_log_fields(rng: random.Random) -> list[str]:
    return [
        rng.choice(["MNT-0001", "MNT-0002", "NaN", "log_id2"] * 3 + [""]),
        rng.choice(SOURCE_ASSET_IDS) or "",
        _random_date_text(rng),
        rng.choice(MAINTENANCE_TYPES) or "",
        _random_number_text(rng),
        _random_number_text(rng),
        rng.choice(["crew", "", "NaN"]),
        rng.choice(["1", "0", "True", "tRUE", "FALSE", ""] * 3 + ["yes", " 1", "t"]),
        rng.choice(NOTES) or "",
    ]


def _make_csv_lines(
    rng: random.Random, id_column: str, records: list[list[str]]
) -> list[dict]:
    def format_field(text: str) -> str:
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def format_line(fields: list[str]) -> str:
        suffix = rng.choice(
            [""] * 20 + [",2023-01", ",", ",,", ',"open', ',stray"quote', ',"a"b']
        )
        return (
            ",".join(
                format_field(text) for text in fields[: rng.choice([None] * 20 + [-1])]
            )
            + suffix
        )

    lines = [
        f"{id_column},asset_id",
        f'"{id_column}","asset_id"',
        None,
        "",
        " ",
        ",",
    ] + [format_line(row) for row in records]
    rows = [
        {"line_id": line_id, "file_name": f"{line_id % 3}.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows

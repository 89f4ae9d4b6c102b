"""Six synthetic assets whose readings and logs cover the reports' threshold boundaries and rounding ties."""

from tests.support import NAN, asset, log, reading

ASSETS = [
    asset("wind1"),
    asset("wind2", capacity_kw=2000.0),
    asset("wind3", region="South"),
    asset("sun1", "Solar Array", "South", 500.0),
    asset("sun2", "Solar Array", 'Far, "Dry" South', 500.0),
    asset("sub1", "Substation", capacity_kw=10000.0),
]

_MEASURES = ("output_kw", "efficiency", "temperature_c", "vibration_mm", "uptime_hours")
READINGS = [
    reading(asset_id, event_date, **dict(zip(_MEASURES, values, strict=True)))
    for asset_id, event_date, *values in [
        ("wind1", "2023-01-01", 600.0, 0.90, 70.0, 2.5, 24.0),
        ("wind1", "2023-01-31", 840.0, 0.90, 71.0, 2.6, 18.0),
        ("wind1", "2023-02-01", 360.0, 0.66, 40.0, 3.0, 12.0),
        ("wind2", "2023-01-15", 1440.0, 0.78, 75.0, None, 24.0),
        ("wind3", "2023-01-15", 900.0, 0.95, 30.0, 0.2, 21.0),
        ("sun1", "2023-01-15", 180.0, 0.70, 30.0, 0.1, 18.0),
        ("sun2", "2023-01-15", NAN, 0.60, None, NAN, 6.0),
        ("ghost", "2023-01-15", 100.0, 0.50, 99.0, 9.0, 24.0),
    ]
]

_DETAILS = ("maintenance_type", "duration_hours", "cost_cad", "resolved", "notes")
LOGS = [
    log(log_id, asset_id, event_date, **dict(zip(_DETAILS, values, strict=True)))
    for log_id, asset_id, event_date, *values in [
        (
            "L1",
            "wind1",
            "2023-01-10",
            "Preventive",
            2.0,
            100.0,
            True,
            'said "fine", left',
        ),
        ("L2", "wind1", "2023-01-20", "Preventive", 2.5, 200.5, False, "two\nlines"),
        ("L3", "wind1", "2023-03-05", "Emergency", 10.0, 1000.0, True, None),
        ("L4", "sun1", "2023-01-16", "Corrective", 4.0, 400.0, None, ""),
        ("L5", "sub1", "2023-01-02", "Inspection", 1.0, 50.0, True, "clé — ok"),
    ]
]

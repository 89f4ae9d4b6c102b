"""Fleet domain constants and default report thresholds."""

from dataclasses import dataclass

# Asset types and their asset id prefixes.
WIND_TURBINE = "Wind Turbine"
SOLAR_ARRAY = "Solar Array"
SUBSTATION = "Substation"
ID_PREFIXES = {WIND_TURBINE: "WTG", SOLAR_ARRAY: "SPV", SUBSTATION: "SUB"}
ASSET_TYPES = tuple(ID_PREFIXES)

# Maintenance types. The two unplanned types count as repairs.
MAINTENANCE_TYPES = ("Preventive", "Corrective", "Emergency", "Inspection")
REPAIR_TYPES = ("Corrective", "Emergency")
EMERGENCY = "Emergency"

# Sensor columns that have an alarm limit.
SENSORS = ("temperature_c", "vibration_mm")

# Efficiency ratios below which an asset is flagged, an asset is critical and a month is reported as low.
FLAG_THRESHOLD = 0.78
CRITICAL_THRESHOLD = 0.70
LOW_MONTH_THRESHOLD = 0.75

# Row limits for the two top-k reports.
ANOMALY_LIST_SIZE = 500
COSTLIEST_LIST_SIZE = 5

HOURS_PER_DAY = 24


@dataclass(frozen=True)
class AlarmLimits:
    """Sensor values above which a reading is anomalous. A value equal to the limit is normal."""

    vibration_mm: float = 2.5
    temperature_c: float = 70.0


DEFAULT_LIMITS = AlarmLimits()


@dataclass(frozen=True)
class EnergyConvention:
    """Hours per reading and days per month used to compute energy. None means the actual month length."""

    hours_per_reading: float
    days_per_month: int | None


# The standard reports sum readings unscaled and assume 30-day months. With one reading per day,
# this gives 1/24 of the true energy.
REPORTED_ENERGY = EnergyConvention(hours_per_reading=1, days_per_month=30)
TRUE_DAILY_ENERGY = EnergyConvention(
    hours_per_reading=HOURS_PER_DAY, days_per_month=None
)

"""The standard seasonal curves: wind peaks at the end of January, solar at the end of June."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatt.domain import SOLAR_ARRAY, WIND_TURBINE
from fleetwatt.functions.numeric import clamp

# Length of the seasonal cycle in days, including in leap years.
YEAR_DAYS = 365

# Per asset type: wave function, amplitude and phase offset (the day of the year at which the angle is zero).
SEASONAL_WAVES = {
    WIND_TURBINE: (F.cos, 0.15, 30),
    SOLAR_ARRAY: (F.sin, 0.25, 80),
}

# Lower and upper bounds on an asset's expected efficiency.
EXPECTED_EFFICIENCY_RANGE = (0.1, 1.0)


def year_angle(date_col: Column | str, offset_days: int = 0) -> Column:
    """Return the date's phase angle in the annual cycle, in radians from day ``offset_days`` of the year."""
    return math.tau * (F.dayofyear(date_col) - offset_days) / YEAR_DAYS


def seasonal_factor() -> Column:
    """Return the seasonal multiplier for a row's ``asset_type`` and ``date``, or 1 for non-seasonal types."""
    factor = F.lit(1.0)
    for asset_type, (wave_fn, amplitude, offset_days) in SEASONAL_WAVES.items():
        adjustment = amplitude * wave_fn(year_angle("date", offset_days))
        factor = F.when(F.col("asset_type") == asset_type, 1 + adjustment).otherwise(
            factor
        )
    return factor


def expected_efficiency(base_efficiency: Column) -> Column:
    """Return the seasonally adjusted ``base_efficiency``, or null if it or the seasonal factor is null."""
    return clamp(base_efficiency * seasonal_factor(), *EXPECTED_EFFICIENCY_RANGE)

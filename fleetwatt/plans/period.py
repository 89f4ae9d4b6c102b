"""Default reporting period for the named queries."""

from datetime import date

START = date(2023, 1, 1)
END = date(2024, 3, 31)

# Exclusive end of the historical period: initial loads cover rows received before it; models train on earlier days.
CUTOFF = date(2024, 1, 1)

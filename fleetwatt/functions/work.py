"""Predicates for maintenance log records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatt.domain import EMERGENCY, REPAIR_TYPES


def is_repair() -> Column:
    """Check whether the maintenance job was an unplanned repair."""
    return F.col("maintenance_type").isin(*REPAIR_TYPES)


def is_emergency() -> Column:
    """Check whether the maintenance job was an emergency."""
    return F.col("maintenance_type") == EMERGENCY


def is_open() -> Column:
    """Check whether the maintenance job is open, meaning ``resolved`` is false or null."""
    return ~F.col("resolved").eqNullSafe(True)

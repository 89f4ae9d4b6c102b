"""Row-level validation predicates and a helper to identify the first matching rule."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatt.functions.numeric import known


def is_efficiency_out_of_range() -> Column:
    """Check whether the reading's efficiency is outside [0, 1]. Null and NaN evaluate to null."""
    return ~known("efficiency").between(0, 1)


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))

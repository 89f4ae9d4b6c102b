"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, which is cheaper to group and shuffle on than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format the month as ``yyyy-MM``, which sorts chronologically as a string."""
    return F.date_format(date_col, "yyyy-MM")


def in_months(month_starts: Iterable[date | None]) -> Column:
    """Check whether ``date`` is in one of the given months; None matches null dates. Supports Parquet pushdown."""
    date_col = F.col("date")
    month_starts = set(month_starts)
    starts = month_starts - {None}
    ends = {(start + timedelta(days=31)).replace(day=1) for start in starts}
    # Merge consecutive months into a single range.
    ranges = zip(sorted(starts - ends), sorted(ends - starts), strict=True)
    null_date_filter = date_col.isNull() if None in month_starts else F.lit(False)
    return reduce(
        or_,
        ((date_col >= start) & (date_col < end) for start, end in ranges),
        null_date_filter,
    )


def received_date() -> Column:
    """Return the date part of ``received_at``."""
    return F.col("received_at").cast("date")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal for comparison with ``received_at``."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def asset_days(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-asset range window from ``start_offset`` to ``end_offset`` days relative to the current row.

    Intended for DataFrames with one row per asset and day, where the number of days bounds the partition size.
    """
    return (
        Window.partitionBy("asset_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def validate_date_range(start: date, end: date) -> None:
    """Raise ``ValueError`` if ``start`` is after ``end``."""
    if start > end:
        raise ValueError(f"start {start} is later than end {end}")

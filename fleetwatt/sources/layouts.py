"""Partitioning schemes for stored tables.

In a table that is merged by id, every version of an id must be in the same partition, so the partition
key can depend only on the id. Hash partitioning would work, but each batch would then rewrite the whole
table. These schemes colocate recent ids instead, and fall back to hashing only for nonstandard ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

# Number of hash partitions for ids with a nonstandard format.
NONSTANDARD_ID_PARTITIONS = 16


def month_of_date() -> Column:
    """Return the month of the ``date`` column, or ``undated`` if it is null."""
    return F.coalesce(F.substring(F.col("date").cast("string"), 1, 7), F.lit(UNDATED))


def week_start(date_column: Column | str) -> Column:
    """Return the Monday of the date's week as a string."""
    return F.trunc(date_column, "week").cast("string")


def week_in_id(id_column: str) -> Column:
    """The week of the day that an id such as ``WTG-007-20230131`` was issued for."""
    digits = F.regexp_extract(id_column, r"\d-(20\d{6})(?:-|$)", 1)
    id_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    ).try_cast("date")
    return F.coalesce(week_start(id_date), _nonstandard_id_partition(id_column))


def serial_block(id_column: str) -> Column:
    """Return the range bucket for the trailing serial number of an id such as ``MNT-0042``.

    Bucket width starts at 10,000 and grows to about 1% of the serial number, so a table of a trillion
    rows has about 1,400 buckets, and no table has more than 3,000.
    """
    serial = F.regexp_extract(id_column, r"(\d{1,18})$", 1).try_cast("bigint")
    return F.coalesce(
        F.floor(100 * F.log1p(serial / 1e6)).cast("string"),
        _nonstandard_id_partition(id_column),
    )


def _nonstandard_id_partition(id_column: str) -> Column:
    return F.concat(F.lit("odd"), F.crc32(id_column) % NONSTANDARD_ID_PARTITIONS)

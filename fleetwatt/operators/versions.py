"""Deduplication of versioned feeds, where a later row supersedes earlier rows with the same id.

Versions are selected with an aggregation rather than a window function. Partial aggregation keeps one
candidate per id in each task before the shuffle, so heavily duplicated ids do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    rows: DataFrame,
    key_columns: list[str],
    order_by: Column | str,
    by_hash: bool = True,
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value for each key.

    Rows from one CSV file share an arrival time, so ties are broken by the remaining columns, highest first.
    With ``by_hash=False``, each task processes its rows in key order, which compresses better.
    """
    value_columns = [name for name in rows.columns if name not in key_columns]
    sort_struct = F.struct(order_by, F.struct(*value_columns).alias("_row"))
    # Spark uses a sort-based aggregation here. Ids share a prefix, so a leading hash speeds up the sort.
    group_columns = [F.xxhash64(*key_columns), *key_columns] if by_hash else key_columns
    deduplicated_df = rows.groupBy(*group_columns).agg(
        F.max(sort_struct)["_row"].alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in key_columns else f"_row.{name}" for name in rows.columns)
    )


def latest_versions(
    rows: DataFrame, id_column: str, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each id. Pass ``columns`` to prune other columns before the shuffle.

    ``within`` lists columns that are functionally dependent on the id. Input already partitioned by those
    columns and the id needs no shuffle, and each task's output is sorted by those columns and the id.
    """
    if columns:
        rows = rows.select(*within, id_column, *columns, "received_at")
    return deduplicate_by_key(
        rows, [*within, id_column], "received_at", by_hash=not within
    )


def current_jobs(logs: DataFrame, *columns: str) -> DataFrame:
    """Return ``log_id`` and the given columns from the latest version of each maintenance job."""
    return latest_versions(logs, "log_id", *columns).drop("received_at")


def versions_by_period(
    rows: DataFrame, id_column: str, arrival_period: Column
) -> DataFrame:
    """Return the latest version of each id in each ``arrival_period``, with its validity range.

    A version is valid from the end of ``from_period`` (inclusive) to the end of ``until_period`` (exclusive).
    ``until_period`` is null for the current version.
    """
    latest_per_period_df = deduplicate_by_key(
        rows.withColumn("from_period", arrival_period),
        [id_column, "from_period"],
        "received_at",
    )
    period_window = Window.partitionBy(id_column).orderBy("from_period")
    return latest_per_period_df.withColumn(
        "until_period", F.lead("from_period").over(period_window)
    )

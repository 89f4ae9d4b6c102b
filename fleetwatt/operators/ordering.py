"""Row numbers, ranks, running totals and medians over groups too large for one task.

A standard window processes each group in a single task, or the whole table if there is no partition key.
These operators first split each group into range partitions. Window functions run within each partition,
and a one-row summary per partition propagates values across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.sources.scratch import materialize

# Tied rows are salted into this many buckets to avoid skew when their ranks are joined back.
TIE_SALT_BUCKETS = 1024

_GROUP = "_group"
_PARTITION_ID = "_slice"
_ROW_INDEX = "_place"
_HELPER_COLUMNS = (_GROUP, _PARTITION_ID, _ROW_INDEX)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``. The input is shuffled only once."""
    partitioned_df = range_partition_and_sort(df, group_cols, order_by)
    preceding_row_count = F.sum("_rows").over(
        Window.partitionBy(_GROUP).orderBy(_PARTITION_ID)
    ) - F.col("_rows")
    offsets_df = (
        partitioned_df.groupBy(_GROUP, _PARTITION_ID)
        .agg(F.count("*").alias("_rows"), F.min(_ROW_INDEX).alias("_first"))
        .select(
            _GROUP,
            _PARTITION_ID,
            (preceding_row_count - F.col("_first") + 1).alias(output_col),
        )
    )
    joined_df = partitioned_df.join(materialize(offsets_df), [_GROUP, _PARTITION_ID])
    return joined_df.withColumn(output_col, F.col(output_col) + F.col(_ROW_INDEX)).drop(
        *_HELPER_COLUMNS
    )


def in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns within each group, ordered by ``order_by``, which must have no ties.

    Each mapping is from an output column name to an expression. ``running`` computes a cumulative sum
    including the current row, so summing 1 gives row numbers. ``previous`` (lag) and ``following`` (lead)
    return the value from the adjacent row, or null at group boundaries.
    """
    partitioned_df = range_partition_and_sort(df, group_cols, order_by)
    return window_across_partitions(
        partitioned_df, running=running, previous=previous, following=following
    ).drop(*_HELPER_COLUMNS)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    score_bucket: Column,
    output_col: str,
) -> DataFrame:
    """Add the rank of ``score_col`` within each group: ascending, nulls first, with gaps after ties.

    ``score_bucket`` partitions the scores into ranges and must be non-null and non-decreasing in the score. Tied
    scores are counted rather than sorted. ``df`` is scanned twice, so materialize it if it is expensive to compute.
    """
    salt = F.pmod(F.hash(*df.columns), F.lit(TIE_SALT_BUCKETS))
    salted_df = df.withColumn(
        "_level", F.struct(*group_cols, score_col, salt.alias("_lot"))
    )
    tie_counts_df = (
        salted_df.groupBy("_level")
        .agg(F.count("*").alias("_tied"))
        .select("*", "_level.*")
    )
    partitioned_df = tie_counts_df.withColumns(
        {
            _GROUP: _group_key(group_cols),
            _PARTITION_ID: score_bucket,
            _ROW_INDEX: F.col(score_col),
        }
    )
    rank = F.min(F.col("_through") - F.col("_tied") + 1).over(
        Window.partitionBy(*_HELPER_COLUMNS)
    )
    ranks_df = window_across_partitions(
        partitioned_df, running={"_through": F.col("_tied")}
    ).select("_level", rank.alias(output_col))
    return salted_df.join(ranks_df, "_level").drop("_level")


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group's non-null values, averaging the middle two for even counts."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_n"))
    )
    n = F.col("_n")
    cumulative_df = window_across_partitions(
        range_partition_and_sort(counts_df, group_cols, [value_col]),
        running={"_through": n},
        total={"_size": n},
    )
    contains_midpoint = (F.col("_size") / 2).between(
        F.col("_through") - n, F.col("_through")
    )
    return (
        cumulative_df.filter(contains_midpoint)
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )


def range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into evenly sized range partitions, with consecutive row indexes within each partition."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    helper_cols = {
        _GROUP: _group_key(group_cols),
        _PARTITION_ID: F.spark_partition_id(),
        _ROW_INDEX: F.monotonically_increasing_id(),
    }
    # Range boundaries are nondeterministic, so materialize to give all downstream steps the same partitions.
    return materialize(sorted_df.withColumns(helper_cols))


def window_across_partitions(
    partitioned_df: DataFrame,
    *,
    running: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the window columns described in ``in_order`` to the output of ``range_partition_and_sort``.

    The helper columns are preserved. ``total`` sums an expression over the whole group.
    """
    summary_window = Window.partitionBy(_GROUP).orderBy(_PARTITION_ID)
    local_window = Window.partitionBy(_GROUP, _PARTITION_ID).orderBy(_ROW_INDEX)
    preceding_partitions_window = summary_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # For each output column: the per-partition aggregate, the carry-over from other partitions, and the row result.
    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, expr in (total or {}).items():
        summary_exprs[name] = F.sum(expr)
        carry_exprs[name] = F.sum(name).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
    for name, expr in (running or {}).items():
        summary_exprs[name] = F.sum(expr)
        carry_exprs[name] = F.coalesce(
            F.sum(name).over(preceding_partitions_window), F.lit(0)
        )
        result_exprs[name] = F.col(name) + F.sum(expr).over(running_window)
    for offset_exprs, boundary_agg, offset_fn in (
        (previous, F.max_by, F.lag),
        (following, F.min_by, F.lead),
    ):
        for name, expr in (offset_exprs or {}).items():
            summary_exprs[name] = boundary_agg(expr, _ROW_INDEX)
            carry_exprs[name] = offset_fn(name).over(summary_window)
            is_boundary_row = offset_fn(_ROW_INDEX).over(local_window).isNull()
            result_exprs[name] = F.when(is_boundary_row, F.col(name)).otherwise(
                offset_fn(expr).over(local_window)
            )

    carry_df = (
        partitioned_df.groupBy(_GROUP, _PARTITION_ID)
        .agg(*(expr.alias(name) for name, expr in summary_exprs.items()))
        .withColumns(carry_exprs)
    )
    return partitioned_df.join(carry_df, [_GROUP, _PARTITION_ID]).withColumns(
        result_exprs
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the group columns into one join key. A struct is never null, so groups with null columns still join."""
    return F.struct(*group_cols) if group_cols else F.lit(0)

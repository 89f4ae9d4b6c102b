"""Skew-aware joins that broadcast small lookup tables and otherwise salt hot keys."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Salt bucket size as a fraction of an average task, small enough for hash partitioning to balance the load.
SALT_BUCKET_TASK_FRACTION = 1 / 8

# Minimum and maximum number of counters in the frequent-items sketch. The maximum is Spark's limit.
SKETCH_SIZE_BOUNDS = (10_000, 1_000_000)

# Exceeds the partition count of every layout; the largest has 100 years of weekly partitions.
MAX_GROUPS = 10_000

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise both sides are
    shuffled, with hot keys salted across tasks. ``how`` is inner, left, left_semi or left_anti.
    Prune unused columns from ``df`` first, because salting hashes every column.

    Hot key detection scans the join keys of ``df``. If those are expensive to compute, pass
    a cheaper DataFrame with a similar key distribution as ``keys_like``.
    """
    return lookup_join_all(df, [(lookup_df, on)], how, keys_like)


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    how: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply a ``lookup_join`` for each (table, join keys) pair in order, detecting all hot keys in one pass."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    shuffle_keys = {
        tuple(on): _key_hash(df, on)
        for lookup_df, on in lookups
        if not fits_broadcast(lookup_df)
    }
    hot_keys = dict(
        zip(
            shuffle_keys,
            _find_hot_keys(
                df if keys_like is None else keys_like, list(shuffle_keys.values())
            ),
            strict=True,
        )
    )
    for lookup_df, on in lookups:
        if tuple(on) in hot_keys:
            df = _salted_join(df, lookup_df, on, how, hot_keys[tuple(on)])
        else:
            df = df.join(F.broadcast(lookup_df), on, how)
    return df


def lookup_join_with_counts(
    df: DataFrame, lookup_df: DataFrame, on: list[str], count_col: str
) -> DataFrame:
    """Run an inner ``lookup_join`` using the lookup's per-key row counts (``count_col``), so ``df`` is scanned once."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on)
    n_rows = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    hot_key_counts = (
        lookup_df.filter(F.col(count_col) > n_rows / _total_salt_buckets(df))
        .select(_key_hash(df, on), count_col)
        .collect()
    )
    return _salted_join(
        df, lookup_df, on, "inner", _salt_buckets_per_key(df, n_rows, hot_key_counts)
    )


def with_asset_columns(df: DataFrame, assets: DataFrame, *columns: str) -> DataFrame:
    """Filter ``df`` to registered assets and add the given columns from the asset register."""
    return lookup_join(
        df,
        assets.select("asset_id", *columns),
        ["asset_id"],
        "inner" if columns else "left_semi",
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size comes from the files read. Filters and aggregations do not lower it until they are materialized.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def count_and_find_hot_keys(
    df: DataFrame, on: list[str], per: str
) -> tuple[dict[str, int], Column]:
    """Return row counts grouped by ``per`` and a predicate matching rows with hot keys, computed in one pass.

    Column ``per`` may have up to ``MAX_GROUPS`` distinct values. Each gets its own counter, so the counts are exact.
    """
    key_hash = _key_hash(df, on)
    group_counts_expr = F.call_function(
        "approx_top_k", F.col(per), F.lit(MAX_GROUPS), F.lit(MAX_GROUPS)
    )
    n_rows, key_counts, group_counts = _sketch_key_frequencies(
        df, [key_hash], group_counts_expr
    )
    hot_keys = _salt_buckets_per_key(df, n_rows, key_counts)
    return dict(group_counts), key_hash.isin(*hot_keys) if hot_keys else F.lit(False)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    buckets_by_key: dict[int, int],
) -> DataFrame:
    """Join after splitting each hot key's rows into salt buckets and replicating its lookup row once per bucket."""
    if not buckets_by_key:
        return df.join(lookup_df, on, how)
    # Sending thousands of literals to the JVM in one SQL string is much faster than sending them individually.
    keys_sql, counts_sql = (
        ", ".join(f"{value}L" for value in values)
        for values in (buckets_by_key, buckets_by_key.values())
    )
    n_buckets = F.expr(
        f"if({_SALT} IN ({keys_sql}), map_from_arrays(array({keys_sql}), array({counts_sql}))[{_SALT}], 1)"
    )
    # Hashing the input partition ID spreads duplicate rows. Unlike rand(), it is stable across task retries.
    key_hash = _key_hash(df, on)
    salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), n_buckets)
    salted_df = df.withColumn(_SALT, key_hash).withColumn(_SALT, salt)
    replicated_df = lookup_df.withColumn(_SALT, key_hash).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def _key_hash(df: DataFrame, on: list[str]) -> Column:
    """Hash the join key after casting to the types in ``df``, so both sides match even if their types differ."""
    return F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType.simpleString()) for name in on)
    )


def _find_hot_keys(df: DataFrame, keys: list[Column]) -> list[dict[int, int]]:
    """Map the hot values of each key to their salt bucket counts, estimated with a frequent-items sketch."""
    if not keys:
        return []
    n_rows, *frequent_items = _sketch_key_frequencies(df, keys)
    return [
        _salt_buckets_per_key(df, n_rows, key_counts) for key_counts in frequent_items
    ]


def _sketch_key_frequencies(
    df: DataFrame, keys: list[Column], *extra_aggs: Column
) -> Row:
    """Return the row count, each key's most frequent values with their counts, and any extra aggregates, in order.

    The sketch is sized by the total number of salt buckets, which is an upper bound on the number of hot keys.
    """
    n_counters = min(
        max(4 * _total_salt_buckets(df), SKETCH_SIZE_BOUNDS[0]), SKETCH_SIZE_BOUNDS[1]
    )
    sketch_args = F.lit(min(_total_salt_buckets(df), n_counters)), F.lit(n_counters)
    return df.agg(
        F.count("*"),
        *(F.call_function("approx_top_k", key, *sketch_args) for key in keys),
        *extra_aggs,
    ).first()


def _total_salt_buckets(df: DataFrame) -> int:
    return math.ceil(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / SALT_BUCKET_TASK_FRACTION
    )


def _salt_buckets_per_key(
    df: DataFrame, n_rows: int, key_counts: Iterable[tuple[int, int]]
) -> dict[int, int]:
    rows_per_bucket = max(1, n_rows / _total_salt_buckets(df))
    return {
        key_hash: math.ceil(count / rows_per_bucket)
        for key_hash, count in key_counts
        if count > rows_per_bucket
    }

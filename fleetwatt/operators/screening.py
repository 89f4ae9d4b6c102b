"""Validate feed rows before they are loaded into the warehouse.

Each validator returns every row it checked, with a rejection ``reason`` that is null for accepted rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.functions.rules import first_matching_rule, is_efficiency_out_of_range
from fleetwatt.operators.joins import lookup_join, lookup_join_all
from fleetwatt.operators.rollup import ASSET_DAY
from fleetwatt.operators.versions import latest_versions
from fleetwatt.sources.scratch import materialize, release


def validate_latest_versions(
    assets: DataFrame, df: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest version of each id, marked as rejected unless it has a date and a registered asset."""
    latest = lookup_join(
        latest_versions(df, id_column),
        _registered_asset_ids(assets),
        ["asset_id"],
        "left",
        keys_like=df,
    )
    return latest.select(
        *df.columns, first_matching_rule(_asset_and_date_rules()).alias("reason")
    )


def validate_readings(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Validate each distinct reading against all declared constraints and count its occurrences in ``n_copies``.

    Accepted readings are unique by id and by asset-day. Among valid readings for the same asset-day, the
    last received is kept, with ties broken by the highest id. A valid reading with a unique id and asset-day
    is accepted without being shuffled. Only the remaining rows are shuffled, and their results are
    materialized, so the output does not need to be cached.
    """
    hashed_readings = readings.withColumns(
        {"id_hash": F.xxhash64("reading_id"), "day_hash": F.xxhash64(*ASSET_DAY)}
    )
    needs_full_check = _is_invalid() | _may_have_conflict_or_unknown_asset(
        assets, hashed_readings
    )
    candidates = materialize(
        hashed_readings.filter(needs_full_check).select(*readings.columns)
    )
    resolved = _resolve_conflicts(assets, candidates)
    release(candidates)
    accepted_columns = {
        "n_copies": F.lit(1).cast("bigint"),
        "reason": F.lit(None).cast("string"),
    }
    return (
        hashed_readings.filter(~needs_full_check)
        .select(*readings.columns)
        .withColumns(accepted_columns)
        .unionByName(resolved)
    )


def _may_have_conflict_or_unknown_asset(
    assets: DataFrame, hashed_readings: DataFrame
) -> Column:
    """Return a Bloom filter condition matching every reading with a duplicate id or asset-day, or an unknown asset.

    Ids and asset-days are counted by hash to reduce shuffle size. Collisions only add false positives.
    """
    keys = ["id_hash", "day_hash", "asset_id"]
    counts = hashed_readings.groupingSets([[key] for key in keys], *keys).agg(
        F.count("*").alias("n_rows")
    )
    filter_keys = materialize(
        counts.filter("n_rows > 1 OR asset_id IS NOT NULL").select(*keys)
    )
    n_ids, n_days, n_assets = filter_keys.agg(*map(F.count, keys)).first()
    duplicate_ids, duplicate_days, referenced_assets = (
        filter_keys.select(key).filter(F.col(key).isNotNull()) for key in keys
    )
    return (
        bloom_might_contain(duplicate_ids, ["id_hash"], n_ids)
        | bloom_might_contain(duplicate_days, ["day_hash"], n_days)
        | bloom_might_contain(
            referenced_assets.join(assets, "asset_id", "left_anti"),
            ["asset_id"],
            n_assets,
        )
    )


def _resolve_conflicts(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Materialize validation results for ``readings``, which must include all rows that conflict with any of them.

    The first pass resolves id and asset-day conflicts, and the second joins the results back. A third detects
    hot keys if a lookup table is too large to broadcast.
    """
    version = F.struct(
        "received_at", *(name for name in readings.columns if name != "received_at")
    )
    rejection_rules = {
        "superseded": version < F.col("newest"),
        **_asset_and_date_rules(),
        "bad_efficiency": is_efficiency_out_of_range(),
        "duplicate_day": F.col("reading_id") != F.col("winner"),
    }
    conflicts = materialize(_find_conflict_winners(readings, version))
    lookups = [
        (
            conflicts.filter("reading_id IS NOT NULL").select("reading_id", "newest"),
            ["reading_id"],
        ),
        (
            conflicts.filter("reading_id IS NULL").select(*ASSET_DAY, "winner"),
            ASSET_DAY,
        ),
        (_registered_asset_ids(assets), ["asset_id"]),
    ]
    deduplicated = readings.groupBy(*readings.columns).agg(
        F.count("*").alias("n_copies")
    )
    joined = lookup_join_all(deduplicated, lookups, "left", keys_like=readings)
    resolved = materialize(
        joined.select(
            *readings.columns,
            "n_copies",
            first_matching_rule(rejection_rules).alias("reason"),
        )
    )
    release(conflicts)
    return resolved


def _find_conflict_winners(readings: DataFrame, version: Column) -> DataFrame:
    """Return the ``newest`` version of each revised id, and the ``winner`` id of each asset-day with multiple ids."""
    latest_by_id = readings.groupBy("reading_id").agg(
        F.max(version).alias("newest"),
        (F.min(F.xxhash64(version)) < F.max(F.xxhash64(version))).alias("revised"),
    )
    # All readings for an asset-day have the same registration status, so the register is not needed here.
    is_valid = ~_is_invalid()
    is_id_conflict = F.col("contest") == "id"
    conflict_types = F.array_compact(
        F.array(F.when(F.col("revised"), "id"), F.when(is_valid, "day"))
    )
    return (
        latest_by_id.select("newest.*", "newest", "revised")
        .withColumn("contest", F.explode(conflict_types))
        .groupBy(
            F.when(is_id_conflict, F.col("reading_id")).alias("contested_id"),
            *(F.when(~is_id_conflict, F.col(name)).alias(name) for name in ASSET_DAY),
        )
        .agg(
            F.max(F.when(is_id_conflict, F.col("newest"))).alias("newest"),
            F.max(F.struct("received_at", "reading_id"))["reading_id"].alias("winner"),
            F.count("*").alias("entrants"),
        )
        .filter("contested_id IS NOT NULL OR entrants > 1")
        .withColumnRenamed("contested_id", "reading_id")
    )


def _is_invalid() -> Column:
    """Return a condition for readings that fail row-level checks, independent of other rows and the register."""
    return (
        _asset_and_date_rules()["missing_required"] | is_efficiency_out_of_range()
    ).eqNullSafe(True)


def _registered_asset_ids(assets: DataFrame) -> DataFrame:
    return assets.select("asset_id", F.lit(True).alias("registered"))


def _asset_and_date_rules() -> dict[str, Column]:
    return {
        "missing_required": F.col("asset_id").isNull() | F.col("date").isNull(),
        "unknown_asset": F.col("registered").isNull(),
    }

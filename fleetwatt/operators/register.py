"""Build, update and version the asset register from unit filings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.functions.dates import month_label
from fleetwatt.functions.labels import format_asset_id
from fleetwatt.operators.ordering import (
    window_across_partitions,
    range_partition_and_sort,
)
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.rollup import capacity_factor_pct
from fleetwatt.operators.versions import latest_versions
from fleetwatt.sources.schemas import ASSETS, nan_to_null


def build_asset_register(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-asset-type sheets into the register schema, with ``received_at`` and derived asset ids."""

    def conform_to_schema(asset_type: str, sheet: DataFrame) -> DataFrame:
        missing_columns = {
            name: F.lit(None) for name in ASSETS.columns if name not in sheet.columns
        }
        derived_columns = {
            "asset_id": format_asset_id(asset_type, F.col("unit_no")),
            "asset_type": F.lit(asset_type),
        }
        cast_columns = (
            F.col(name).cast(data_type) for name, data_type in ASSETS.types.items()
        )
        return sheet.withColumns(missing_columns | derived_columns).select(
            *cast_columns, "received_at"
        )

    return nan_to_null(
        union_by_name(
            conform_to_schema(asset_type, sheet) for asset_type, sheet in sheets.items()
        )
    )


def is_complete() -> Column:
    """Return a condition that is true when a filing has every value the register requires."""
    return F.col("region").isNotNull() & F.col("capacity_kw").isNotNull()


def upsert_filings(assets: DataFrame, filings: DataFrame) -> DataFrame:
    """Upsert each unit's latest complete filing into the register, recording the ``action`` taken.

    A filing is a full record, so its nulls overwrite existing values. Assets are never deleted.
    """
    attributes = F.struct(*ASSETS.columns[1:])
    existing = nan_to_null(assets).select("asset_id", attributes.alias("before"))
    updates = latest_versions(filings.filter(is_complete()), "asset_id").select(
        "asset_id", attributes.alias("filed")
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("filed") != F.col("before"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, "asset_id", "full")
        .withColumns({"after": F.coalesce("filed", "before"), "action": action})
        .select("asset_id", "after.*", "action")
    )


def register_history(filings: DataFrame) -> DataFrame:
    """Build each unit's SCD Type 2 history. A complete filing starts a new version if region or capacity changes."""
    tracked_attributes = F.struct("region", "capacity_kw")
    complete_filings = filings.filter(is_complete()).select(
        "asset_id",
        "asset_type",
        "region",
        "capacity_kw",
        F.col("received_at").alias("valid_from"),
    )
    partitioned = range_partition_and_sort(
        complete_filings.distinct(), ["asset_id"], ["valid_from"]
    )
    with_previous = window_across_partitions(
        partitioned, previous={"earlier_terms": tracked_attributes}
    )
    changes = with_previous.filter(
        ~tracked_attributes.eqNullSafe(F.col("earlier_terms"))
    )
    versions = window_across_partitions(
        changes,
        running={"version_no": F.lit(1)},
        following={"valid_to": F.col("valid_from")},
    )
    return versions.select(
        "asset_id",
        "version_no",
        "asset_type",
        "region",
        "capacity_kw",
        "valid_from",
        "valid_to",
    )


def metrics_as_filed(metrics: DataFrame, history: DataFrame) -> DataFrame:
    """Return each asset-month's output with the region and capacity filed as of month end.

    ``history`` comes from ``register_history``. Before a unit's first version, ``version_no`` is null and
    region and capacity fall back to the register's values.
    """
    attributes = F.struct("version_no", "region", "capacity_kw")
    filing_month = month_label(F.col("valid_from").cast("date"))
    changes = history.groupBy("asset_id", filing_month.alias("month")).agg(
        F.max(attributes).alias("filed")
    )
    monthly_output = metrics.withColumn(
        "version_no", F.lit(None).cast("bigint")
    ).select("asset_id", "month", "total_output_kwh", attributes.alias("registered"))
    # Version numbers increase over time, so the running maximum is the version in effect for each month.
    effective_version = F.max("filed").over(
        Window.partitionBy("asset_id").orderBy("month")
    )
    return (
        union_by_name([monthly_output, changes])
        .withColumn("terms", F.coalesce(effective_version, "registered"))
        .filter(F.col("registered").isNotNull())
        .select("asset_id", "month", "terms.*", "total_output_kwh")
        .withColumn("capacity_factor_pct", capacity_factor_pct())
    )

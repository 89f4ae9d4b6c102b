"""Standard record IDs and descriptions, derived from record contents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.labels import (
    format_asset_id,
    format_log_id,
    standard_note,
    format_reading_id,
)
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.ordering import with_row_number
from fleetwatt.operators.reshape import union_by_name, union_with_source
from fleetwatt.operators.versions import current_jobs


def standard_notes(assets: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each log's standard description, or null if its maintenance type or asset is unknown."""
    events_df = logs.select("log_id", "received_at", "asset_id", "maintenance_type")
    enriched_df = lookup_join(
        events_df, assets.select("asset_id", "asset_type"), ["asset_id"], "left"
    )
    return enriched_df.select(
        "log_id", "received_at", standard_note().alias("standard_note")
    )


def number_events(logs: DataFrame) -> DataFrame:
    """Number current jobs consecutively from 1, ordered by asset and date, and derive log IDs from the numbers."""
    order_by = [F.asc_nulls_last("asset_id"), F.asc_nulls_last("date"), "log_id"]
    numbered_df = with_row_number(
        current_jobs(logs, "asset_id", "date"), [], order_by, "event_no"
    )
    return numbered_df.withColumn("new_log_id", format_log_id(F.col("event_no")))


def reading_id_audit(readings: DataFrame) -> DataFrame:
    """Return readings whose ID differs from the standard ID for their asset and date, with the mismatch type."""
    derived_id = F.col("derived_id")
    finding = (
        F.when(derived_id.isNull(), "underivable")
        .when(
            F.col("reading_id").startswith(F.concat(derived_id, F.lit("-"))), "suffixed"
        )
        .otherwise("different")
    )
    return (
        readings.select(
            "reading_id", "received_at", format_reading_id().alias("derived_id")
        )
        .filter(~derived_id.eqNullSafe(F.col("reading_id")))
        .withColumn("finding", finding)
    )


def record_labels(
    assets: DataFrame,
    readings: DataFrame,
    logs: DataFrame,
    filings: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each record's source ID and standard label: an asset ID, reading ID or maintenance description."""
    unit_no = F.col("unit_no")
    labels_by_type = {
        "filing": union_by_name(
            filing_df.select(
                unit_no.cast("string"),
                format_asset_id(asset_type, unit_no).alias("label"),
            )
            for asset_type, filing_df in filings.items()
        ),
        "reading": readings.select("reading_id", format_reading_id()),
        "log": standard_notes(assets, logs).select("log_id", "standard_note"),
    }
    return union_with_source(
        {
            record_type: df.toDF("record_id", "label")
            for record_type, df in labels_by_type.items()
        },
        "record_type",
    )

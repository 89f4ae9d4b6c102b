"""Expressions for standard ids and descriptions. Each returns null if any input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatt.domain import ID_PREFIXES


def format_asset_id(asset_type: str, unit_no: Column) -> Column:
    """Format an asset id as the type prefix and a unit number zero-padded to three digits, such as ``WTG-007``."""
    return _format_padded_id(ID_PREFIXES[asset_type], unit_no, digits=3)


def format_log_id(event_no: Column) -> Column:
    """Format a log id as ``MNT`` and an event number zero-padded to four digits, such as ``MNT-0042``."""
    return _format_padded_id("MNT", event_no, digits=4)


def format_reading_id() -> Column:
    """A row's ``asset_id`` and ``date``, such as ``WTG-007-20230131``."""
    return F.concat("asset_id", F.lit("-"), F.date_format("date", "yyyyMMdd"))


def standard_note() -> Column:
    """Build a one-line note from the maintenance type, asset id and asset type."""
    return F.concat(
        "maintenance_type", F.lit(" work on "), "asset_id", F.lit(" — "), "asset_type"
    )


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that models treat inconsistently formatted names as the same value."""
    return F.lower(F.trim(text))


def _format_padded_id(prefix: str, number: Column, digits: int) -> Column:
    text = number.cast("string")
    # lpad truncates strings longer than the target width, so the width grows with the number.
    return F.concat(
        F.lit(f"{prefix}-"),
        F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0"),
    )

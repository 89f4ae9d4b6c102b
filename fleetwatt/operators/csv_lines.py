"""Parsing of manually submitted CSV lines into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.csv_text import (
    first_field_is,
    parse_boolean,
    parse_day,
    parse_number,
    split_record,
)
from fleetwatt.sources.schemas import BOOLEAN, DATE, DOUBLE, Table

OK = "ok"

# Maps each type that needs parsing to its parser and error status, in validation order.
_PARSERS = {
    DATE: (parse_day, "bad_date"),
    DOUBLE: (parse_number, "bad_number"),
    BOOLEAN: (parse_boolean, "bad_boolean"),
}


def field_names(table: Table) -> list[str]:
    """Return the expected CSV field names in order. Source files do not include ``received_at``."""
    return [name for name in table.columns if name != "received_at"]


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each data line, adding a ``status`` and the table's typed fields (null unless the status is ``ok``).

    Headers and empty lines are skipped. One extra trailing field is allowed and dropped, because some
    exports end with the month. For invalid lines, the status is the first error found: ``bad_shape``,
    ``missing_required``, ``bad_date``, ``bad_number`` or ``bad_boolean``. Requires no shuffle, and works
    on both batch and streaming DataFrames.
    """
    names = field_names(table)
    line, fields = F.col("line"), F.col("fields")
    text_cols = {name: F.col(f"{name}_text") for name in names}

    typed_cols = dict(text_cols)
    errors = [
        F.when(
            fields.isNull() | ~F.size(fields).isin(len(names), len(names) + 1),
            "bad_shape",
        )
    ]
    errors += [
        F.when(text_cols[name].isNull(), "missing_required") for name in table.required
    ]
    for data_type, (parse, error_status) in _PARSERS.items():
        for name in names:
            if table.types[name] == data_type:
                typed_cols[name] = parse(text_cols[name])
                errors.append(
                    F.when(
                        text_cols[name].isNotNull() & F.col(name).isNull(), error_status
                    )
                )

    text_exprs = {
        f"{name}_text": _null_if_missing(
            F.get(fields, position), is_number=table.types[name] == DOUBLE
        )
        for position, name in enumerate(names)
    }
    return (
        lines.filter((line != "") & ~first_field_is(line, table.id_column))
        .withColumn("fields", split_record(line))
        .withColumns(text_exprs)
        .withColumns(typed_cols)
        .withColumn("status", F.coalesce(*errors, F.lit(OK)))
        .select(
            *lines.columns,
            "status",
            *(F.when(is_ok(), F.col(name)).alias(name) for name in names),
        )
    )


def is_ok() -> Column:
    """Return a condition that is true for lines that passed validation."""
    return F.col("status") == OK


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the columns needed to trace and correct them."""
    return parsed.filter(~is_ok()).select("line_id", "file_name", "line", "status")


def _null_if_missing(text: Column, is_number: bool) -> Column:
    return F.when(~text.isin(["", "NaN"] if is_number else [""]), text)

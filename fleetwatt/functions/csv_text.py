"""Strict parsing of CSV text stored in a column.

Spark's ``from_csv`` silently repairs malformed quoting and pads short records. Loaders need to
detect such lines to quarantine them, so these expressions strictly enforce RFC 4180.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quantifiers are possessive, so matching takes linear time and constant stack on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_DAY = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_TRUE = r"(?i)\A(?:1|true)\z"
_FALSE = r"(?i)\A(?:0|false)\z"


def split_record(line: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )


def first_field_is(line: Column, expected: str) -> Column:
    """Check whether the record's first field equals ``expected``, quoted or not."""
    return F.substring_index(line, ",", 1).isin(expected, f'"{expected}"')


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null if invalid or on overflow."""
    number = text.try_cast("double")
    return F.when((F.abs(number) < float("inf")) & text.rlike(_NUMBER), number)


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` calendar date; null if invalid."""
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def parse_boolean(text: Column) -> Column:
    """Parse ``1``/``true`` or ``0``/``false`` case-insensitively; null for any other value."""
    return F.when(text.rlike(_TRUE), True).when(text.rlike(_FALSE), False)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)

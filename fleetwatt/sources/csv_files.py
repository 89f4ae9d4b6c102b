"""CSV readers and writers. Exports are compatible with other tools and round-trip without loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatt.functions.numeric import known

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file has to be read by a single task.
RECORDS_PER_FILE = 250_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting existing contents.

    Null, NaN and empty strings are all written as empty fields. Sort order is preserved when the files
    are read in name order, and empty input produces a header-only file. Each file contains at most
    ``RECORDS_PER_FILE`` records.
    """
    formatted_df = rows.select(
        *(
            _format_csv_field(name, data_type).alias(name)
            for name, data_type in rows.dtypes
        )
    )
    writer = formatted_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv``. Without a schema, columns are named from the header and read as strings.

    The read fails if the header does not match the schema or a value cannot be parsed as its type.
    """
    # An explicit lineSep stops the reader from normalizing CRLF inside quoted fields.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", enforceSchema=False
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")


def read_external_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read an external CSV file or directory as string columns, accepting any line ending.

    If the ``received_at`` column is missing, it defaults to the file modification time. Files are
    split across tasks unless ``multi_line`` is set to allow line breaks within fields.
    """
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(path, mode="FAILFAST")
    return (
        df
        if "received_at" in df.columns
        else df.withColumn("received_at", _modified_at())
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files or directories as ``file_name``, ``line`` and ``received_at``. Large files are split."""
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        _modified_at().alias("received_at"),
    )


def _modified_at() -> Column:
    return F.convert_timezone(
        None,
        F.lit("UTC"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    )


def _format_csv_field(name: str, data_type: str) -> Column:
    if data_type == "boolean":
        return F.when(F.col(name), "True").when(~F.col(name), "False")
    if data_type == "double":
        return _format_plain_decimal(known(name))
    return F.col(name)


def _format_plain_decimal(value: Column) -> Column:
    """Format magnitudes from 1e7 to 1e16 as plain decimals, as Spark's scientific notation is hard to read in reports."""
    digits = F.regexp_replace(
        value.try_cast("decimal(28,10)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.when(F.abs(value).between(1e7, 1e16), digits).otherwise(
        value.cast("string")
    )

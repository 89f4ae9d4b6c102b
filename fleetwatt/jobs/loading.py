"""Jobs that load valid rows and quarantine invalid ones, and the CSV export of the maintenance history."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.functions.dates import (
    in_months,
    timestamp_ntz_literal,
    month_label,
    month_start,
)
from fleetwatt.operators.csv_lines import (
    OK,
    field_names,
    is_ok,
    parse_lines,
    rejected_lines,
)
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.screening import validate_readings
from fleetwatt.session import cached, run_concurrently, small_splits
from fleetwatt.sources.csv_files import read_export, read_lines, write_csv
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.layouts import UNDATED, month_of_date
from fleetwatt.sources.schemas import LOGS, READINGS, Table
from fleetwatt.sources.scratch import materialize, release
from fleetwatt.sources.stored import overwrite


def load_csv_files(
    output: Fleet, paths_by_table: Mapping[str, Sequence[str]]
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Load CSV files or folders of ``sensor_readings`` and ``maintenance_logs``, keyed by table name.

    Each table in ``output`` is overwritten with one typed row per id, with its source line count in ``n_lines``.
    Its ``quarantine`` is overwritten with the file name and raw text of malformed lines and of all lines whose id has
    conflicting values (``conflict``). Returns the loaded and quarantined rows for each table.
    """
    tables = {table.name: table for table in (READINGS, LOGS)}
    load_tasks = (
        partial(_load_files, output, tables[name], paths)
        for name, paths in paths_by_table.items()
    )
    return dict(
        zip(paths_by_table, run_concurrently(output.spark, *load_tasks), strict=True)
    )


def load_csv_lines(lines: DataFrame, table: Table, output_dir: str) -> DataFrame:
    """Write valid lines as typed rows to ``accepted``, and invalid lines with their raw text to ``quarantine``.

    Both are overwritten. Returns the id and status of every written line, plus the parsed fields of accepted lines.
    """
    with cached(parse_lines(lines, table)) as parsed:
        accepted = overwrite(
            parsed.filter(is_ok()).select("line_id", *field_names(table)),
            f"{output_dir}/accepted",
        )
        rejected = overwrite(rejected_lines(parsed), f"{output_dir}/quarantine")
    results = union_by_name([accepted.withColumn("status", F.lit(OK)), rejected])
    return results.select("line_id", "status", *field_names(table))


def quarantine_readings(source: Fleet, warehouse: Fleet) -> DataFrame:
    """Write the readings that satisfy every declared constraint, then quarantine and return the invalid ones."""
    source.require_separate_from(warehouse)
    source.validate(READINGS)
    with small_splits(source.spark):
        return write_validated_rows(
            validate_readings(source.assets, source.readings), READINGS, warehouse
        )


def write_validated_rows(
    validated: DataFrame, table: Table, warehouse: Fleet
) -> DataFrame:
    """Overwrite ``table`` with the rows whose ``reason`` is null, and its quarantine with the rest.

    Returns the quarantined rows. ``validated`` is read twice, so cache it if it is expensive to compute.
    """
    warehouse.write(table, validated.filter(F.col("reason").isNull()))
    return overwrite(
        validated.filter(F.col("reason").isNotNull()),
        f"{warehouse.folder}/quarantine/{table.name}",
    )


def export_logs(logs: DataFrame, output_dir: str) -> DataFrame:
    """Export every log and its month as CSV, overwriting any previous export, and return the rows read back."""
    path = f"{output_dir}/{LOGS.name}.csv"
    export_df = logs.select(*field_names(LOGS), month_label("date").alias("month"))
    write_csv(export_df, path)
    return read_export(logs.sparkSession, path, export_df.schema)


class ReadingsByMonth:
    """A plain Parquet table of raw readings with one partition per ``month``, and one for ``undated`` rows."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.path = f"{output_dir}/readings_by_month"

    def read(self) -> DataFrame:
        return self.spark.read.schema(READINGS.stored_schema).parquet(self.path)

    def load(self, readings: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(_with_month(readings), "static")

    def reload(self, feed: DataFrame, since: date) -> list[str]:
        """Rebuild from ``feed`` each month partition that has a row received at or after ``since``.

        Returns the overwritten months. Rows are read only from the feed, so an interrupted reload is safe to rerun.
        """
        new_rows = feed.filter(F.col("received_at") >= timestamp_ntz_literal(since))
        months = [
            first_day
            for (first_day,) in new_rows.select(month_start("date"))
            .distinct()
            .collect()
        ]
        self._write(_with_month(feed.filter(in_months(months))), "dynamic")
        return sorted(
            first_day.isoformat()[:7] if first_day else UNDATED for first_day in months
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.hint("rebalance", "month").write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="month")


def _with_month(readings: DataFrame) -> DataFrame:
    return READINGS.conform(readings).withColumn("month", month_of_date())


def _load_files(
    output: Fleet, table: Table, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    id_column, *value_columns = field_names(table)
    parsed = materialize(parse_lines(read_lines(output.spark, paths), table))
    by_id = materialize(
        parsed.filter(is_ok())
        .groupBy(id_column)
        .agg(
            F.min(F.struct(*value_columns)).alias("least"),
            (F.min(F.struct(*value_columns)) == F.max(F.struct(*value_columns))).alias(
                "agree"
            ),
            F.max("received_at").alias("received_at"),
            F.count("*").alias("n_lines"),
        )
    )
    deduplicated = by_id.filter("agree").select(
        id_column, "least.*", "received_at", "n_lines"
    )
    lines = parsed.select("file_name", "line", "status", id_column)
    conflicting = lookup_join(
        lines.filter(is_ok()),
        materialize(by_id.filter("NOT agree").select(id_column)),
        [id_column],
        "left_semi",
    )
    rejected = union_by_name(
        [lines.filter(~is_ok()), conflicting.withColumn("status", F.lit("conflict"))]
    )
    loaded = overwrite(deduplicated, f"{output.folder}/{table.name}.parquet")
    quarantine = overwrite(rejected, f"{output.folder}/quarantine/{table.name}")
    release(parsed, by_id)
    return loaded, quarantine

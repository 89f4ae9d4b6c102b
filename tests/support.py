"""Helpers for building small test tables and comparing results."""

import csv
import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwatt.sources.schemas import RAW_TABLES, Table
from fleetwatt.streaming.feeds import read_parquet_stream

NAN = float("nan")

# DuckDB-to-Spark mapping for types whose names differ.
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def day(iso_date: str | None) -> date | None:
    return iso_date and date.fromisoformat(iso_date)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def asset(
    asset_id: str,
    asset_type="Wind Turbine",
    region="North",
    capacity_kw=1000.0,
    **others,
) -> dict:
    return {
        "asset_id": asset_id,
        "asset_type": asset_type,
        "region": region,
        "capacity_kw": capacity_kw,
        **others,
    }


def reading(
    asset_id: str | None, on: str | None, received: str | None = None, **others
) -> dict:
    """Build a reading. By default it has the standard ID and is received the day after its event date."""
    reading_id = f"{asset_id}-{(on or '').replace('-', '')}"
    return {
        "reading_id": reading_id,
        "asset_id": asset_id,
        **_time_fields(on, received),
        **others,
    }


def log(
    log_id: str,
    asset_id: str | None,
    on: str | None,
    received: str | None = None,
    **others,
) -> dict:
    return {
        "log_id": log_id,
        "asset_id": asset_id,
        **_time_fields(on, received),
        **others,
    }


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_fleet(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to ``output_dir``. Tables not in ``rows_by_table`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def run_duckdb(
    data_dir: str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on the input tables in ``data_dir`` and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def read_csv_text(csv_dir: Path) -> str:
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(csv_dir.rglob("part-*.csv"))
    )


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read the records in a CSV directory in file order, using Python's ``csv`` module."""
    records = []
    for path in sorted(csv_dir.rglob("part-*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, ordered: bool = False
) -> None:
    """Assert that rows match one-to-one, comparing doubles to nine significant digits."""
    actual, expected = (
        collect_tuples(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for index, (actual_row, expected_row) in enumerate(
        zip(actual, expected, strict=False)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            ), f"row {index}: {actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class LandingZone:
    """Source directories for streaming tests, read one file per micro-batch."""

    def __init__(self, spark, root_dir: Path):
        self.spark = spark
        self.folder = root_dir

    def drop(self, table: Table, rows: list[dict]) -> None:
        table_dir = self.folder / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = self.folder / "draft.parquet"
        pq.write_table(to_arrow_table(table, rows), staging_path)
        staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def stream(self, table: Table):
        return read_parquet_stream(
            self.spark, str(self.folder / table.name), table, files_per_batch=1
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: object, method: str, on_call: int = 1) -> Iterator[None]:
    """Inject a crash just before call number ``on_call`` to ``owner.method`` and assert that the block raises."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == on_call:
            raise SimulatedCrash("stopped on purpose")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, crash_or_delegate), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _time_fields(on: str | None, received: str | None) -> dict:
    received_at = (
        at(received) if received else at(on or "2023-01-01") + timedelta(days=1)
    )
    return {"date": day(on), "received_at": received_at}


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot reorder distinct rows."""
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]

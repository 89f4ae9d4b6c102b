"""Build the four warehouse tables and their CSV exports from raw inputs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.jobs.progress import RunTracker
from fleetwatt.operators.reshape import cross_join_summaries, union_with_source
from fleetwatt.operators.rollup import monthly_asset_metrics
from fleetwatt.session import run_concurrently
from fleetwatt.sources.csv_files import read_export, write_csv
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import INPUT_TABLES, METRICS, WAREHOUSE_TABLES, Table


def build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Write the four tables to ``warehouse_dir`` and export them to its ``csv`` folder, overwriting existing data.

    Returns the row counts of each stored table and its CSV export.
    """
    source = Fleet(spark, input_dir)

    def export_and_count(table: Table, stored_df: DataFrame) -> DataFrame:
        path = f"{warehouse_dir}/csv/{table.name}.csv"
        write_csv(stored_df, path)
        return cross_join_summaries(
            stored_df.agg(F.count("*").alias("table_rows")),
            read_export(spark, path, table.schema).agg(F.count("*").alias("csv_rows")),
        )

    return union_with_source(
        _write_all_tables(source, Fleet(spark, warehouse_dir), export_and_count),
        "table_name",
    )


def load_tables(source: Fleet, warehouse_dir: str) -> Fleet:
    """Write all input rows using their declared schemas, along with the derived monthly metrics."""
    warehouse = Fleet(source.spark, warehouse_dir)
    _write_all_tables(source, warehouse, lambda _, stored_df: stored_df)
    return warehouse


def write_metrics(source: Fleet, warehouse: Fleet) -> DataFrame:
    """Compute the monthly metrics of ``source``, write them to ``warehouse`` and return the stored rows."""
    return warehouse.write(
        METRICS, monthly_asset_metrics(source.assets, source.readings, source.logs)
    )


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Fleet:
    """Return the warehouse after verifying that its last build or refresh completed."""
    RunTracker(spark, warehouse_dir, "warehouse").require_complete()
    return Fleet(spark, warehouse_dir)


def _write_all_tables(
    source: Fleet, warehouse: Fleet, post_write: Callable[[Table, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Write the four tables concurrently and call ``post_write`` on each. Mark the build complete once all finish."""
    source.require_separate_from(warehouse)
    source.validate(*INPUT_TABLES)
    # List the input files once, so the metrics stay consistent with the stored feeds even as new files arrive.
    input_dfs = [source.read(table) for table in INPUT_TABLES]
    outputs = zip(
        WAREHOUSE_TABLES, [*input_dfs, monthly_asset_metrics(*input_dfs)], strict=True
    )

    def write_table(table: Table, df: DataFrame) -> tuple[str, DataFrame]:
        return table.name, post_write(table, warehouse.write(table, df))

    with RunTracker(source.spark, warehouse.folder, "warehouse").replacing():
        return dict(
            run_concurrently(
                source.spark, *(partial(write_table, *output) for output in outputs)
            )
        )

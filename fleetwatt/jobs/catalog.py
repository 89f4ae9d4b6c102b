"""Register the tables and analytical views for SQL access."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import InvalidLocationError
from fleetwatt.jobs.build import load_tables
from fleetwatt.jobs.views import VIEWS
from fleetwatt.sources.filesystem import Folder
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import WAREHOUSE_TABLES, Table, nan_to_null

# Maps each analytical view to its maintenance cost column.
VIEW_COST_COLUMNS = {
    "v_fleet_monthly": "total_maintenance_cost_cad",
    "v_asset_efficiency_rank": "ytd_maintenance_cost_cad",
    "v_maintenance_by_type": "total_cost_cad",
    "v_regional_efficiency": "total_cost_cad",
}


def register_tables(fleet: Fleet, tables: Sequence[Table] = WAREHOUSE_TABLES) -> None:
    """Register the tables as temp views. NaN is replaced with null, so SQL comparisons and sums skip it."""
    for table in tables:
        nan_to_null(fleet.read_with_partitions(table)).createOrReplaceTempView(
            table.name
        )


def register_views(spark: SparkSession) -> None:
    """Register the four analytical views as lazily evaluated temp views over the session's registered tables."""
    table_names = {table.name: table.name for table in WAREHOUSE_TABLES}
    for name, statement in VIEWS.items():
        spark.sql(statement.format(**table_names)).createOrReplaceTempView(name)


def publish_database(source: Fleet, database: str, warehouse_dir: str) -> None:
    """Write the four tables of ``source`` to ``warehouse_dir``, and register them and the views in ``database``.

    Republishing overwrites the table data. View definitions are unchanged and reflect the new rows.
    """
    _validate_database_name(database)
    register_database(load_tables(source, warehouse_dir), database)


def register_database(warehouse: Fleet, database: str) -> None:
    """Register the four external tables and the views in the catalog, making them available to other sessions.

    Data files are not moved. A table that is already registered keeps its location and is only refreshed.
    """
    _validate_database_name(database)
    spark = warehouse.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{uri}}",
        uri=Folder(spark, warehouse.folder).uri,
    )
    table_names = {table.name: f"{database}.{table.name}" for table in WAREHOUSE_TABLES}
    for table in WAREHOUSE_TABLES:
        name = table_names[table.name]
        schema_ddl = table.stored_schema.toDDL()
        partition_clause = "PARTITIONED BY (month)" if table.by_month else ""
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {{uri}}"
        spark.sql(statement, uri=Folder(spark, warehouse.locate(table)).uri)
        if table.by_month:
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
    for view, statement in VIEWS.items():
        if not spark.catalog.tableExists(f"{database}.{view}"):
            spark.sql(
                f"CREATE VIEW {database}.{view} AS {statement.format(**table_names)}"
            )


def run_sql(
    spark: SparkSession, statement: str, parameters: Sequence[object] = ()
) -> DataFrame:
    """Run parameterized Spark SQL with one value per ``?`` marker. Values are bound, never parsed as SQL."""
    return spark.sql(statement, args=list(parameters))


def _validate_database_name(database: str) -> None:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise InvalidLocationError(
            f"{database!r} is not a database name: use letters, digits and underscores"
        )

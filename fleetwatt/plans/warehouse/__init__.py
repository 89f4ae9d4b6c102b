"""Warehouse queries: table builds, reporting and catalog access."""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.domain import WIND_TURBINE
from fleetwatt.errors import InvalidQueryError
from fleetwatt.functions.numeric import sum_or_zero
from fleetwatt.jobs import build, catalog, refresh, reports
from fleetwatt.jobs.dashboard import publish_dashboard
from fleetwatt.operators.quality import column_profile
from fleetwatt.operators.reshape import row_counts, union_by_name, union_with_source
from fleetwatt.operators.versions import latest_versions
from fleetwatt.plans.period import CUTOFF
from fleetwatt.plans.requests import run_request
from fleetwatt.session import run_concurrently
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import (
    ASSETS,
    INPUT_TABLES,
    LOGS,
    METRICS,
    WAREHOUSE_TABLES,
)
from fleetwatt.sources.scratch import scratch_folder

COSTLY_WORK_BY_REGION = """
    WITH chosen AS (
        SELECT asset_id, region FROM assets WHERE asset_type = ?
    ), work AS (
        SELECT asset_id, maintenance_type, count(*) AS events, sum(cost_cad) AS cost
        FROM maintenance_logs WHERE cost_cad >= ? GROUP BY ALL
    )
    SELECT region, maintenance_type, sum(events) AS event_count, sum(cost) AS total_cost_cad
    FROM work JOIN chosen USING (asset_id)
    GROUP BY ALL
"""

# Sample analyst requests: (query name, parameters, result column to sum).
REQUESTS = [
    ("asset_trend", {"asset": "SPV-001"}, "total_output_kwh"),
    (
        "underperformers",
        {"threshold": "0.85", "start": "2023-01-01", "end": "2023-12-31"},
        "ytd_output_mwh",
    ),
    ("underperformers", {"threshold": "high"}, "ytd_output_mwh"),
    ("reading_gaps", {"start": "2023-07-01", "end": "2024-02-29"}, "missing_days"),
    ("reading_gaps", {"start": "2024-02-01", "end": "2024-01-01"}, "missing_days"),
    ("underperformers", {}, "ytd_output_mwh"),
]

_log = logging.getLogger(__name__)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inputs and monthly metrics as tables and CSV, and return their row counts."""
    return build.build_warehouse(spark, data_dir, scratch_folder(spark, "warehouse"))


def monthly_asset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly asset metrics table used by most reports."""
    return build.write_metrics(Fleet(spark, data_dir), _create_scratch_warehouse(spark))


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse tables and run the reporting job: KPIs, flagged assets and anomaly counts."""
    warehouse = build.load_tables(
        Fleet(spark, data_dir), scratch_folder(spark, "warehouse")
    )
    return reports.run_reports(
        spark, warehouse.folder, scratch_folder(spark, "reports")
    )


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five standard reports as CSV and return a summary of each."""
    report_dir = scratch_folder(spark, "reports")
    reports.export_reports(
        Fleet(spark, data_dir), monthly_asset_metrics(spark, data_dir), report_dir
    )
    return reports.describe_reports(spark, report_dir)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw feeds, rebuild metrics and reports from the latest versions, and summarize each month."""
    return refresh.scheduled_refresh(
        spark, data_dir, scratch_folder(spark, "warehouse"), run_id="first"
    )


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard datasets and return the row count for each panel."""
    return row_counts(
        publish_dashboard(Fleet(spark, data_dir), scratch_folder(spark, "dashboard")),
        "panel",
    )


def registered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four analytical views and return the row count and total maintenance cost of each."""
    _register_tables(spark, data_dir)
    catalog.register_views(spark)
    return _view_totals(spark)


def lasting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical data as a database, reload it with all rows, and query its views from new sessions."""
    database = f"fleet_{uuid.uuid4().hex}"
    database_dir = scratch_folder(spark, "database")
    for stage, received_before in (("first", CUTOFF), ("reloaded", None)):
        catalog.publish_database(
            Fleet(spark, data_dir, received_before=received_before),
            database,
            f"{database_dir}/tables",
        )
        reader_session = spark.newSession()
        reader_session.catalog.setCurrentDatabase(database)
        _view_totals(reader_session).write.parquet(
            f"{database_dir}/totals/stage={stage}"
        )
    # The tables are in scratch storage, so drop the database to avoid stale entries in a persistent metastore.
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return spark.read.parquet(f"{database_dir}/totals").select(
        "stage", "view_name", "n_rows", "total_cost_cad"
    )


def named_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse tables, run the sample parameterized requests, and return the status and totals of each."""
    warehouse = build.load_tables(
        Fleet(spark, data_dir), scratch_folder(spark, "warehouse")
    )
    output_dir = scratch_folder(spark, "requests")

    def execute_request(
        request_no: int, name: str, parameters: dict[str, str], measure_column: str
    ) -> DataFrame:
        request_columns = {"request_no": F.lit(request_no), "query_name": F.lit(name)}
        try:
            result = run_request(
                spark, name, parameters, warehouse.folder, f"{output_dir}/{request_no}"
            )
        except InvalidQueryError as exc:
            _log.info("request %d is refused: %s", request_no, exc)
            return spark.range(1).withColumns(
                {**request_columns, "status": F.lit("refused")}
            )
        _log.info(
            "request %d has %d rows in %s", request_no, result.n_rows, result.location
        )
        summary_df = result.rows.agg(
            F.count("*").alias("n_rows"),
            sum_or_zero(f"double({measure_column})").alias("total"),
        )
        return summary_df.withColumns({**request_columns, "status": F.lit("done")})

    summaries = run_concurrently(
        spark,
        *(
            partial(execute_request, request_no, *request)
            for request_no, request in enumerate(REQUESTS, 1)
        ),
    )
    return union_by_name(summaries).select(
        "request_no", "query_name", "status", "n_rows", "total"
    )


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run parameterized SQL on the registered tables: turbine jobs costing at least CAD 1,000, by region."""
    catalog.register_tables(Fleet(spark, data_dir), [ASSETS, LOGS])
    return catalog.run_sql(spark, COSTLY_WORK_BY_REGION, [WIND_TURBINE, 1000])


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full monthly metrics table through the SQL catalog."""
    _register_tables(spark, data_dir)
    return spark.table(METRICS.name)


def typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data dictionary with the type and non-null count of each column in the four warehouse tables."""
    _register_tables(spark, data_dir)
    profiles = {
        table.name: column_profile(spark.table(table.name))
        for table in WAREHOUSE_TABLES
    }
    return union_with_source(profiles, "table_name")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four warehouse tables."""
    _register_tables(spark, data_dir)
    return row_counts(
        {table.name: spark.table(table.name) for table in WAREHOUSE_TABLES},
        "table_name",
    )


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw maintenance logs, overwrite them with their latest versions, and return the table."""
    logs_df = Fleet(spark, data_dir).logs
    warehouse = _create_scratch_warehouse(spark)
    warehouse.write(LOGS, logs_df)
    return warehouse.write(LOGS, latest_versions(logs_df, "log_id"))


def _view_totals(spark: SparkSession) -> DataFrame:
    totals = {
        view: spark.table(view).agg(
            F.count("*").alias("n_rows"), reports.total_cost(cost_column)
        )
        for view, cost_column in catalog.VIEW_COST_COLUMNS.items()
    }
    return union_with_source(totals, "view_name")


def _create_scratch_warehouse(spark: SparkSession) -> Fleet:
    return Fleet(spark, scratch_folder(spark, "warehouse"))


def _register_tables(spark: SparkSession, data_dir: str) -> None:
    """Write and register the monthly metrics, and register the input tables in place."""
    fleet = Fleet(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    build.write_metrics(fleet, warehouse)
    catalog.register_tables(fleet, INPUT_TABLES)
    catalog.register_tables(warehouse, [METRICS])

"""The scheduled refresh job: validate raw feeds, rebuild the warehouse from them and export the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.functions.numeric import exact_mean, sum_or_zero
from fleetwatt.jobs.build import write_metrics
from fleetwatt.jobs.loading import write_validated_rows
from fleetwatt.jobs.progress import RunTracker
from fleetwatt.jobs.reports import export_reports
from fleetwatt.operators.screening import validate_latest_versions
from fleetwatt.session import cached, small_splits
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import (
    ASSETS,
    INPUT_TABLES,
    LOGS,
    METRICS,
    READINGS,
    Table,
)


def scheduled_refresh(
    spark: SparkSession, input_dir: str, warehouse_dir: str, run_id: str
) -> DataFrame:
    """Rebuild the warehouse from the current, valid version of every reading and log.

    Rejected rows are written to its ``quarantine`` folder and the five reports to its ``reports`` folder.
    Restarting an interrupted run with the same ``run_id``, such as the scheduled date, skips the completed
    stages. Returns one summary row per month of the stored metrics.
    """
    source = Fleet(spark, input_dir)
    warehouse = Fleet(spark, warehouse_dir)
    source.require_separate_from(warehouse)
    source.validate(*INPUT_TABLES)
    stages = {
        "register": lambda: warehouse.write(ASSETS, source.assets),
        "readings": lambda: _load_feed(source, warehouse, READINGS),
        "logs": lambda: _load_feed(source, warehouse, LOGS),
        "metrics": lambda: write_metrics(warehouse, warehouse),
        "reports": lambda: export_reports(
            warehouse, warehouse.read(METRICS), f"{warehouse_dir}/reports"
        ),
    }
    RunTracker(spark, warehouse_dir, "warehouse").run_stages(run_id, stages)
    return _summarize_by_month(warehouse.read(METRICS))


def _load_feed(source: Fleet, warehouse: Fleet, table: Table) -> None:
    # Validate against the stored register so that a resumed run sees the same assets as the first attempt.
    validated = validate_latest_versions(
        warehouse.assets, source.read(table), table.id_column
    )
    with small_splits(source.spark), cached(validated):
        write_validated_rows(validated, table, warehouse)


def _summarize_by_month(metrics: DataFrame) -> DataFrame:
    return (
        metrics.groupBy("month")
        .agg(
            F.count("*").alias("assets"),
            (exact_mean("avg_efficiency") * 100).alias("avg_efficiency_pct"),
            sum_or_zero("total_output_kwh").alias("total_output_kwh"),
            F.sum("maintenance_events").alias("maintenance_events"),
            sum_or_zero("total_maintenance_cost").alias("maintenance_cost_cad"),
        )
        .orderBy("month")
    )

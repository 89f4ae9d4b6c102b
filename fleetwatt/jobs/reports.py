"""The reporting job: fleet KPIs, flagged assets and the five CSV reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.domain import FLAG_THRESHOLD
from fleetwatt.functions.numeric import rounded_total
from fleetwatt.jobs.build import open_warehouse
from fleetwatt.operators import performance
from fleetwatt.operators.anomalies import count_anomalies, sensor_anomalies
from fleetwatt.operators.flags import flag_history
from fleetwatt.operators.maintenance import maintenance_breakdown
from fleetwatt.operators.reshape import cross_join_summaries, union_with_source
from fleetwatt.session import run_concurrently
from fleetwatt.sources.csv_files import read_export, write_csv
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import METRICS
from fleetwatt.sources.scratch import materialize
from fleetwatt.sources.stored import overwrite

# Maps each standard report to its maintenance cost column.
REPORT_COST_COLUMNS = {
    "report_monthly_trend": "maintenance_cost_cad",
    "report_asset_ranking": "ytd_cost_cad",
    "report_maintenance": "total_cost_cad",
    "report_flags": "ytd_cost_cad",
    "report_regional": "total_cost_cad",
}


def run_reports(
    spark: SparkSession,
    warehouse_dir: str,
    report_dir: str,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Export the five reports from a built warehouse, and write the flagged assets as text to ``flag_notice``.

    Returns one row with the fleet KPIs, the number of flagged assets and the anomaly counts.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    metrics = warehouse.read(METRICS)
    totals = materialize(performance.asset_totals(metrics))
    flagged_assets = performance.flagged(totals, threshold)

    def write_notice() -> None:
        flag_notice(flagged_assets).write.mode("overwrite").text(
            f"{report_dir}/flag_notice"
        )

    def write_summary() -> DataFrame:
        anomalies = count_anomalies(
            sensor_anomalies(warehouse.assets, warehouse.readings)
        )
        n_flagged = flagged_assets.agg(F.count("*").alias("flagged_assets"))
        return overwrite(
            cross_join_summaries(performance.fleet_kpis(metrics), n_flagged, anomalies),
            f"{report_dir}/summary",
        )

    export_tasks = _build_export_tasks(
        warehouse, metrics, totals, report_dir, threshold
    )
    return run_concurrently(spark, write_summary, write_notice, *export_tasks)[0]


def flag_notice(flagged_assets: DataFrame) -> DataFrame:
    """Return one text line per flagged asset with its reason, least efficient first, or a placeholder if none."""
    if flagged_assets.isEmpty():
        return flagged_assets.sparkSession.range(1).select(
            F.lit("No asset is under the threshold.").alias("flagged")
        )
    detail_columns = [
        "asset_id",
        "asset_type",
        "region",
        "ytd_efficiency_pct",
        "flag_reason",
    ]
    line = F.format_string("%s (%s; %s) at %.2f%%: %s", *detail_columns)
    return performance.sort_by_efficiency(flagged_assets).select(line.alias("flagged"))


def export_reports(
    fleet: Fleet, metrics: DataFrame, report_dir: str, threshold: float = FLAG_THRESHOLD
) -> None:
    """Write each report as a sorted CSV folder in ``report_dir``, overwriting previous exports.

    Pass materialized ``metrics`` so that all reports use the same snapshot and none rescans the readings.
    """
    totals = materialize(performance.asset_totals(metrics))
    run_concurrently(
        fleet.spark, *_build_export_tasks(fleet, metrics, totals, report_dir, threshold)
    )


def write_flag_history(
    fleet: Fleet,
    output_dir: str,
    start: date,
    end: date,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Overwrite ``flag_history`` in ``output_dir`` with each asset's status at every month end, and return it."""
    return overwrite(
        flag_history(fleet.assets, fleet.readings, start, end, threshold),
        f"{output_dir}/flag_history",
    )


def describe_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the row count, column count and total maintenance cost of each exported report."""

    def describe(name: str) -> tuple[str, DataFrame]:
        report = read_export(spark, f"{report_dir}/{name}")
        return name, report.agg(
            F.count("*").alias("n_rows"),
            F.lit(len(report.columns)).alias("n_columns"),
            total_cost(REPORT_COST_COLUMNS[name]),
        )

    return union_with_source(
        dict(
            run_concurrently(
                spark, *(partial(describe, name) for name in REPORT_COST_COLUMNS)
            )
        ),
        "report",
    )


def total_cost(column: str) -> Column:
    """Return an aggregate expression that sums a cost column to the cent, used to reconcile reports."""
    return F.coalesce(rounded_total(f"double({column})", 2), F.lit(0.0)).alias(
        "total_cost_cad"
    )


def _build_export_tasks(
    fleet: Fleet,
    metrics: DataFrame,
    totals: DataFrame,
    report_dir: str,
    threshold: float,
) -> list[Callable[[], None]]:
    reports = {
        "report_monthly_trend": performance.monthly_trend(metrics),
        "report_asset_ranking": performance.sort_by_efficiency(totals),
        "report_maintenance": maintenance_breakdown(fleet.assets, fleet.logs),
        "report_flags": performance.sort_by_efficiency(
            performance.flagged(totals, threshold)
        ),
        "report_regional": performance.regional_comparison(metrics),
    }
    return [
        partial(write_csv, report, f"{report_dir}/{name}")
        for name, report in reports.items()
    ]

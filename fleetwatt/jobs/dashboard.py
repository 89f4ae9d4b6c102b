"""Publish and read the datasets for the dashboard panels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.domain import FLAG_THRESHOLD
from fleetwatt.jobs.progress import RunTracker
from fleetwatt.operators import performance
from fleetwatt.operators.maintenance import cost_by_event_type
from fleetwatt.operators.rollup import monthly_asset_metrics
from fleetwatt.session import run_concurrently
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import INPUT_TABLES
from fleetwatt.sources.scratch import materialize
from fleetwatt.sources.stored import overwrite


def publish_dashboard(
    fleet: Fleet, output_dir: str, threshold: float = FLAG_THRESHOLD
) -> dict[str, DataFrame]:
    """Overwrite each panel's Parquet dataset in ``output_dir``, and return the stored panels by name.

    Input files are listed once and the metrics computed once, so the panels stay consistent with
    each other even as new files arrive.
    """
    fleet.validate(*INPUT_TABLES)
    logs = fleet.logs
    metrics = materialize(monthly_asset_metrics(fleet.assets, fleet.readings, logs))
    panels = {
        "fleet_kpis": performance.fleet_kpis(metrics),
        "trend_series": performance.trend_series(metrics),
        "asset_status": performance.asset_status(metrics, threshold),
        "underperformers": performance.underperformers(metrics, threshold),
        "cost_by_event_type": cost_by_event_type(logs),
        "efficiency_by_region": performance.efficiency_by_region(metrics),
    }
    write_tasks = (
        partial(overwrite, df, f"{output_dir}/{name}") for name, df in panels.items()
    )
    with RunTracker(fleet.spark, output_dir, "dashboard").replacing():
        return dict(
            zip(panels, run_concurrently(fleet.spark, *write_tasks), strict=True)
        )


def read_panel(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published panel after verifying that the last refresh completed for all panels."""
    RunTracker(spark, output_dir, "dashboard").require_complete()
    return spark.read.parquet(f"{output_dir}/{name}")

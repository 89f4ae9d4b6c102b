"""Maintenance queries: costs, technician performance and effectiveness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.domain import COSTLIEST_LIST_SIZE
from fleetwatt.operators import labelling, maintenance, pools, reliability
from fleetwatt.operators.rollup import monthly_asset_metrics
from fleetwatt.plans.period import END, START
from fleetwatt.sources.fleet import Fleet


def maintenance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count, duration, cost and resolution rate by asset type and maintenance type."""
    fleet = Fleet(spark, data_dir)
    return maintenance.maintenance_breakdown(fleet.assets, fleet.logs)


def maintenance_by_type_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance breakdown with mean cost per event and resolved counts."""
    fleet = Fleet(spark, data_dir)
    return maintenance.maintenance_by_type_view(fleet.assets, fleet.logs)


def costliest_maintenance(
    spark: SparkSession, data_dir: str, size: int = COSTLIEST_LIST_SIZE
) -> DataFrame:
    """Return the most expensive maintenance events (five by default)."""
    return maintenance.costliest_maintenance(Fleet(spark, data_dir).logs, size)


def cost_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and share of total cost by maintenance type."""
    return maintenance.cost_by_event_type(Fleet(spark, data_dir).logs)


def emergency_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emergency events across the fleet."""
    return maintenance.emergency_events(Fleet(spark, data_dir).logs)


def standard_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the standard one-line description for each log."""
    fleet = Fleet(spark, data_dir)
    return labelling.standard_notes(fleet.assets, fleet.logs)


def number_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive fleet-wide sequence numbers to jobs, ordered by asset and date."""
    return labelling.number_events(Fleet(spark, data_dir).logs)


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets by maintenance cost, with the cumulative share for Pareto analysis."""
    fleet = Fleet(spark, data_dir)
    return maintenance.cost_concentration(fleet.assets, fleet.logs)


def open_work_backlog(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return month-end snapshots of unresolved jobs by region."""
    fleet = Fleet(spark, data_dir)
    return maintenance.open_work_backlog(fleet.assets, fleet.logs, start, end)


def alert_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each high-risk day to its follow-up repair within two weeks, if any."""
    fleet = Fleet(spark, data_dir)
    return reliability.alert_response(fleet.assets, fleet.readings, fleet.logs)


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare efficiency in the week before and the week after each job."""
    fleet = Fleet(spark, data_dir)
    return reliability.maintenance_effect(fleet.assets, fleet.readings, fleet.logs)


def reliability_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days between failures, repair hours and repair cost by asset type and manufacturer."""
    fleet = Fleet(spark, data_dir)
    return reliability.reliability_by_maker(fleet.assets, fleet.logs)


def technician_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each technician's workload, resolution rate and rework (jobs soon followed by a repair)."""
    return reliability.technician_scorecard(Fleet(spark, data_dir).logs)


def downtime_causes(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Attribute downtime and unreported hours to repairs, other maintenance, anomalies or unexplained causes."""
    fleet = Fleet(spark, data_dir)
    return reliability.downtime_causes(
        fleet.assets, fleet.readings, fleet.logs, start, end
    )


def alarm_limit_sweep(spark: SparkSession, data_dir: str, end: date = END) -> DataFrame:
    """Backtest a range of alarm thresholds against subsequent repairs."""
    fleet = Fleet(spark, data_dir)
    return reliability.alarm_limit_sweep(fleet.assets, fleet.readings, fleet.logs, end)


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets with an efficiency flag, high-risk days or open jobs, ranked within each region."""
    fleet = Fleet(spark, data_dir)
    tables = fleet.assets, fleet.readings, fleet.logs
    return reliability.review_worklist(*tables, monthly_asset_metrics(*tables))


def service_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets that share technicians and must therefore be scheduled together."""
    fleet = Fleet(spark, data_dir)
    return pools.service_pools(fleet.assets, fleet.logs)

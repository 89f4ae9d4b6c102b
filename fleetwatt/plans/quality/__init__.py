"""Data quality queries: constraint violations and their impact on reported metrics."""

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.operators import labelling, quality, reconciliation
from fleetwatt.sources.fleet import Fleet


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that occur more than once."""
    fleet = Fleet(spark, data_dir)
    return quality.duplicate_keys(fleet.assets, fleet.readings, fleet.logs)


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column."""
    fleet = Fleet(spark, data_dir)
    return quality.missing_required(fleet.assets, fleet.readings, fleet.logs)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings and logs with no matching asset in the register."""
    fleet = Fleet(spark, data_dir)
    return quality.orphan_rows(fleet.assets, fleet.readings, fleet.logs)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside each documented domain."""
    fleet = Fleet(spark, data_dir)
    return quality.domain_violations(fleet.assets, fleet.readings, fleet.logs)


def reading_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose id does not match the id derived from their asset and date."""
    return labelling.reading_id_audit(Fleet(spark, data_dir).readings)


def record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each record's standard label: asset id for filings, reading id for readings, description for logs."""
    fleet = Fleet(spark, data_dir)
    return labelling.record_labels(
        fleet.assets, fleet.readings, fleet.logs, fleet.filings
    )


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile maintenance cost across the raw logs, the maintenance report and the KPIs."""
    fleet = Fleet(spark, data_dir)
    return reconciliation.cost_reconciliation(fleet.assets, fleet.readings, fleet.logs)


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restatements of closed months caused by late-arriving and corrected readings."""
    fleet = Fleet(spark, data_dir)
    return reconciliation.late_restatements(fleet.assets, fleet.readings)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of readings and logs in days, to help decide when to close a month."""
    fleet = Fleet(spark, data_dir)
    return reconciliation.delivery_delays(fleet.readings, fleet.logs)

"""Ingestion queries: CSV loads, quarantine, upserts and the asset register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.functions.dates import timestamp_ntz_literal
from fleetwatt.functions.numeric import sum_or_zero
from fleetwatt.jobs import loading
from fleetwatt.jobs.incremental import IncrementalMetrics
from fleetwatt.jobs.merging import CurrentJobs, CurrentReadings, deliveries
from fleetwatt.jobs.recovery import recover_orphans
from fleetwatt.jobs.register import merge_register, write_register_history
from fleetwatt.operators import register
from fleetwatt.operators.rollup import monthly_performance
from fleetwatt.plans.period import CUTOFF
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import LOG_LINES, LOGS, READING_LINES, READINGS
from fleetwatt.sources.scratch import materialize, scratch_folder


def readings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logger CSV lines into typed readings and return the status of each line."""
    lines_df = Fleet(spark, data_dir).read(READING_LINES)
    return loading.load_csv_lines(
        lines_df, READINGS, scratch_folder(spark, "reading-lines")
    )


def logs_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse maintenance CSV lines into typed logs and return the status of each line."""
    lines_df = Fleet(spark, data_dir).read(LOG_LINES)
    return loading.load_csv_lines(lines_df, LOGS, scratch_folder(spark, "log-lines"))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the maintenance history as CSV and read it back."""
    return loading.export_logs(
        Fleet(spark, data_dir).logs, scratch_folder(spark, "handover")
    )


def readings_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical readings by month, reload partitions affected by later rows, and summarize each month."""
    readings_df = Fleet(spark, data_dir).readings
    table = loading.ReadingsByMonth(spark, scratch_folder(spark, "readings-by-month"))
    table.load(readings_df.filter(F.col("received_at") < timestamp_ntz_literal(CUTOFF)))
    reloaded_months = table.reload(readings_df, since=CUTOFF)
    return (
        table.read()
        .groupBy("month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("asset_id").alias("n_assets"),
            sum_or_zero("output_kw").alias("total_output_kwh"),
        )
        .withColumn("reloaded", F.col("month").isin(reloaded_months))
    )


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings that pass the declared constraints and return the rest with their rejection reason."""
    rejected_df = loading.quarantine_readings(
        Fleet(spark, data_dir), Fleet(spark, scratch_folder(spark, "screened"))
    )
    return rejected_df.select("reading_id", "received_at", "reason", "n_copies")


def orphan_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows with a missing, malformed or newly filed asset id, and return each orphan with its resolution."""
    return recover_orphans(
        Fleet(spark, data_dir), Fleet(spark, scratch_folder(spark, "mended"))
    )


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the historical data, then each monthly batch, into the current readings table."""
    table = CurrentReadings(spark, scratch_folder(spark, "current-readings"))
    for batch_df in deliveries(Fleet(spark, data_dir).readings, CUTOFF):
        table.apply(batch_df)
    return table.read()


def logs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the historical data, then each monthly batch, into the current maintenance jobs table."""
    table = CurrentJobs(spark, scratch_folder(spark, "current-jobs"))
    for batch_df in deliveries(Fleet(spark, data_dir).logs, CUTOFF):
        table.apply(batch_df)
    return table.read()


def metrics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical metrics, then recompute only the asset-months affected by later rows."""
    fleet = Fleet(spark, data_dir)
    metrics_store = IncrementalMetrics(
        spark, scratch_folder(spark, "incremental-metrics")
    )
    is_historical = F.col("received_at") < timestamp_ntz_literal(CUTOFF)
    feeds = fleet.readings, fleet.logs
    metrics_store.apply(fleet.assets, *(feed.filter(is_historical) for feed in feeds))
    metrics_store.apply(
        fleet.assets, *(materialize(feed.filter(~is_historical)) for feed in feeds)
    )
    return metrics_store.metrics.read()


def asset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the unit filings of all asset types to a common schema with asset ids."""
    return register.build_asset_register(Fleet(spark, data_dir).filings)


def register_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new units and amendments into a stored copy of the register and report the changes."""
    assets_df = Fleet(spark, data_dir).assets
    return merge_register(
        assets_df, asset_register(spark, data_dir), scratch_folder(spark, "register")
    )


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each unit's region and capacity history."""
    return write_register_history(
        asset_register(spark, data_dir), scratch_folder(spark, "register")
    )


def metrics_as_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly output and capacity factor using point-in-time region and capacity."""
    fleet = Fleet(spark, data_dir)
    metrics_df = monthly_performance(fleet.assets, fleet.readings)
    return register.metrics_as_filed(metrics_df, register_history(spark, data_dir))

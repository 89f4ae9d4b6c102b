"""Streaming aggregations by asset and month, and by region and seven-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatt.domain import DEFAULT_LIMITS, AlarmLimits
from fleetwatt.functions.dates import received_date, month_label
from fleetwatt.functions.numeric import sum_or_zero
from fleetwatt.functions.risk import is_anomalous, is_high_risk
from fleetwatt.functions.work import is_open
from fleetwatt.jobs.merging import CurrentJobs
from fleetwatt.operators.joins import with_asset_columns
from fleetwatt.operators.rollup import (
    ASSET_MONTH,
    filter_with_asset_and_date,
    sensor_monthly,
)
from fleetwatt.operators.versions import latest_versions
from fleetwatt.session import cached
from fleetwatt.sources.schemas import READINGS, TEXT
from fleetwatt.sources.stored import BatchLog, StoredTable, empty_dataframe
from fleetwatt.streaming.feeds import start_foreach_batch

WINDOW_DAYS = 7

# A reading that arrives more than this many days after its date is late.
ALLOWED_LATENESS_DAYS = 7

_JOB_COLUMNS = ["log_id", "asset_id", "date", "duration_hours", "cost_cad", "resolved"]


def read_monthly(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the monthly totals maintained by ``start_sensor_monthly`` or ``start_maintenance_monthly``."""
    return _monthly_table(spark, output_dir).read()


def read_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the windowed counts maintained by ``start_regional_windows``."""
    return _window_table(spark, output_dir).read()


def read_late_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the late readings logged by ``start_regional_windows``."""
    return _late_log(spark, output_dir).read()


def start_sensor_monthly(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each asset's monthly sensor rollup. Each batch rewrites only the affected month partitions."""
    totals = _monthly_table(readings.sparkSession, output_dir)

    def process_batch(updates: DataFrame, _: int) -> None:
        with cached(updates):
            totals.upsert(updates, ASSET_MONTH)

    return start_foreach_batch(
        sensor_monthly(readings), process_batch, output_dir, every
    )


def start_maintenance_monthly(
    logs: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate maintenance totals per asset and month, counting only the latest version of each job.

    Each batch retracts the stored versions of its jobs from the totals and adds their latest versions.
    """
    spark = logs.sparkSession
    totals = _monthly_table(spark, output_dir)
    jobs = CurrentJobs(spark, f"{output_dir}/jobs")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*_JOB_COLUMNS, "received_at")
        if jobs.exists():
            stored = jobs.matching(batch, "log_id").select(
                *_JOB_COLUMNS, F.col("last_received_at").alias("received_at")
            )
        else:
            stored = empty_dataframe(spark, incoming.schema)
        latest = latest_versions(stored.unionByName(incoming), "log_id")
        # Write the totals first. On replay, the totals merge skips the batch and the jobs update is idempotent.
        with cached(_job_deltas(latest, +1).union(_job_deltas(stored, -1))) as changes:
            totals.merge(changes, ASSET_MONTH, _add_job_totals, batch_id)
        jobs.apply(batch)

    return start_foreach_batch(logs, process_batch, output_dir, every)


def start_regional_windows(
    assets: DataFrame,
    readings: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Maintain reading and anomaly counts per region over seven-day windows that slide by one day.

    Lateness is based on each row's arrival time rather than a watermark, so a replay matches
    the live run. Late readings are counted separately and logged in full.
    """
    spark = readings.sparkSession
    windows = _window_table(spark, output_dir)
    late_log = _late_log(spark, output_dir)
    is_late = F.datediff(received_date(), "date") > ALLOWED_LATENESS_DAYS
    conditions = {
        "timely_readings": ~is_late,
        "late_readings": is_late,
        "anomalous_readings": ~is_late & is_anomalous(limits),
        "high_risk_readings": ~is_late & is_high_risk(limits),
    }
    sums = [F.sum(name).alias(name) for name in conditions]

    def add_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy("region", "window_start").agg(*sums)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_log.append(
            with_asset_columns(batch.filter(is_late), assets, "region"), batch_id
        )
        window_starts = F.explode(
            F.sequence(F.date_sub("date", WINDOW_DAYS - 1), "date")
        )
        counts = (
            batch.groupBy("asset_id", "date")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
            .join(assets, "asset_id")
            .groupBy("region", "date")
            .agg(*sums)
            .select("region", window_starts.alias("window_start"), *conditions)
        )
        with cached(counts):
            windows.merge(counts, ["window_start"], add_counts, batch_id)

    return start_foreach_batch(
        filter_with_asset_and_date(readings), process_batch, output_dir, every
    )


def _monthly_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/monthly", F.col("month"))


def _window_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/windows")


def _late_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(
        spark, f"{output_dir}/late_readings", READINGS.schema.add("region", TEXT)
    )


def _job_deltas(jobs: DataFrame, sign: int) -> DataFrame:
    return filter_with_asset_and_date(jobs).select(
        "asset_id",
        month_label("date").alias("month"),
        F.lit(sign).alias("maintenance_events"),
        F.when(is_open(), sign).otherwise(0).alias("open_events"),
        (sign * F.col("cost_cad")).alias("total_maintenance_cost"),
        (sign * F.col("duration_hours")).alias("maintenance_hours"),
    )


def _add_job_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*ASSET_MONTH)
        .agg(
            F.sum("maintenance_events").alias("maintenance_events"),
            F.sum("open_events").alias("open_events"),
            # Exact sums avoid rounding errors when an amount is added and later retracted.
            sum_or_zero("total_maintenance_cost").alias("total_maintenance_cost"),
            sum_or_zero("maintenance_hours").alias("maintenance_hours"),
        )
        .filter(F.col("maintenance_events") > 0)
    )

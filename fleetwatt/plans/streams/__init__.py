"""Queries that replay the stored feeds through the streaming jobs and run them to completion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.session import using_settings
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.scratch import scratch_folder
from fleetwatt.streaming.catalog import STREAMS
from fleetwatt.streaming.feeds import replay

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming reading above an alarm threshold."""
    return _replay_stream("anomaly_alerts", spark, data_dir)


def stream_fault_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming anomalies into incidents per asset."""
    return _replay_stream("fault_sessions", spark, data_dir)


def stream_alert_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming repair to the high-risk days in the preceding week."""
    return _replay_stream("alert_repairs", spark, data_dir)


def stream_sensor_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each asset's monthly sensor rollup as readings arrive."""
    return _replay_stream("sensor_monthly", spark, data_dir)


def stream_maintenance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly maintenance totals, replacing a job's previous contribution when it is revised."""
    return _replay_stream("maintenance_monthly", spark, data_dir)


def stream_regional_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per region over sliding seven-day windows, excluding late-arriving readings."""
    return _replay_stream("regional_windows", spark, data_dir)


def stream_asset_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading and risk level for each asset."""
    return _replay_stream("asset_state", spark, data_dir)


def stream_logger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from incoming logger files that are missing from the feed."""
    return _replay_stream("logger_backfill", spark, data_dir)


def _replay_stream(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    job = STREAMS[name]
    fleet = Fleet(spark, data_dir)
    output_dir = scratch_folder(spark, name)
    # A stream keeps one state store per shuffle partition and cannot coalesce small partitions. A replay's size
    # is known, so cap the partition count at the larger of the input file count and the default parallelism.
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        *(len(fleet.read(t).inputFiles()) for t in job.streamed)
    )
    with using_settings(
        spark,
        {
            _SHUFFLE_PARTITIONS_SETTING: str(
                min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
            )
        },
    ):
        query = job.start(fleet, partial(replay, fleet), output_dir)
    query.awaitTermination()
    return job.read(spark, output_dir)

"""Streaming anomaly alerts and sessionization of anomalies into incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwatt.domain import DEFAULT_LIMITS, AlarmLimits
from fleetwatt.functions.dates import received_date, month_label
from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.functions.risk import is_anomalous
from fleetwatt.operators.anomalies import risk_levels
from fleetwatt.operators.episodes import merge_incidents, single_day_incidents
from fleetwatt.operators.joins import with_asset_columns
from fleetwatt.session import cached
from fleetwatt.sources.layouts import week_start
from fleetwatt.sources.stored import BatchLog, StoredTable
from fleetwatt.streaming.feeds import start_foreach_batch

# Anomalies at most this many days apart belong to the same incident.
INCIDENT_GAP_DAYS = 3

_ALERT_COLUMNS = """
    reading_id string, received_at timestamp_ntz, asset_id string, date date,
    asset_type string, region string, risk_level string
"""


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by ``start_anomaly_alerts``."""
    return _alert_log(spark, output_dir).read()


def read_incidents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the incidents maintained by ``start_fault_sessions``."""
    return _incident_table(spark, output_dir).read()


def start_anomaly_alerts(
    assets: DataFrame,
    readings: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append one alert for each version of a registered asset's reading that exceeds an alarm limit.

    A duplicate has the same ``received_at`` as its original, so deduplication scans only that week's
    alerts and shuffles only those that pass a Bloom filter on the id. This needs no streaming state,
    however late the duplicate arrives.
    """
    alert_log = _alert_log(readings.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_alerts:
            week_counts = alert_log.partitions_of(incoming_alerts)
            existing_alerts = alert_log.read(week_counts).filter(
                bloom_might_contain(
                    incoming_alerts, ["reading_id"], sum(week_counts.values())
                )
            )
            new_alerts = incoming_alerts.join(
                existing_alerts, ["reading_id", "received_at"], "left_anti"
            )
            alert_log.append(
                with_asset_columns(new_alerts, assets, "asset_type", "region"), batch_id
            )

    return start_foreach_batch(
        risk_levels(readings.filter(is_anomalous(limits)), limits),
        process_batch,
        output_dir,
        every,
    )


def start_fault_sessions(
    readings: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Sessionize each asset's anomalies into incidents. A late reading may merge two existing incidents."""
    table = _incident_table(readings.sparkSession, output_dir)

    def combine_incidents(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_incidents(existing_df.unionByName(new_df), INCIDENT_GAP_DAYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(single_day_incidents(batch_df, limits)) as daily_incidents:
            # Incidents that ended before the batch's lookback window cannot change, so earlier months are pruned.
            min_month = daily_incidents.agg(
                month_label(F.date_sub(F.min("start_date"), INCIDENT_GAP_DAYS))
            ).first()[0]
            months = {
                month
                for month in table.partitions()
                if min_month and month >= min_month
            }
            table.merge(
                daily_incidents, ["asset_id"], combine_incidents, batch_id, reach=months
            )

    return start_foreach_batch(
        readings.filter(is_anomalous(limits)), process_batch, output_dir, every
    )


def _alert_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output_dir}/alerts",
        StructType.fromDDL(_ALERT_COLUMNS),
        week_start(received_date()),
    )


def _incident_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/incidents", month_label("end_date"))

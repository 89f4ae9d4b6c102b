"""Incrementally link repairs to preceding high-risk days as both streams arrive.

A stream-stream join would need unbounded state, since either side may be arbitrarily late, and would
send all rows for a hot asset-day key to one task. Instead, past events are stored in a table partitioned
by month. Each batch reads only the partitions near its dates, filters them to its own assets, and
uses a skew-resistant join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwatt.domain import DEFAULT_LIMITS, AlarmLimits
from fleetwatt.functions.dates import month_label
from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.functions.risk import is_high_risk
from fleetwatt.functions.work import is_repair
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.rollup import ASSET_DAY, filter_with_asset_and_date
from fleetwatt.session import cached
from fleetwatt.sources.scratch import materialize, release
from fleetwatt.sources.stored import BatchLog
from fleetwatt.streaming.feeds import start_foreach_batch

# A repair is linked to the high-risk days at most this many days before it.
LEAD_DAYS = 7


def read_links(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alert-repair links written by ``start_alert_repairs``."""
    return _link_log(spark, output_dir).read()


def start_alert_repairs(
    readings: DataFrame,
    logs: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append a link for each repair and high-risk day up to ``LEAD_DAYS`` before it, once both have arrived."""
    spark = readings.sparkSession
    event_log = _event_log(spark, output_dir)
    link_log = _link_log(spark, output_dir)
    alerts = (
        filter_with_asset_and_date(readings)
        .filter(is_high_risk(limits))
        .select(*ASSET_DAY)
    )
    repairs = (
        filter_with_asset_and_date(logs)
        .filter(is_repair())
        .select(*ASSET_DAY, "log_id")
    )
    window_dates = F.explode(
        F.sequence(F.date_sub("date", LEAD_DAYS), F.date_add("date", LEAD_DAYS))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct())
        months = event_log.partitions_of(
            batch.select("date").distinct().select(window_dates.alias("date"))
        )
        history = materialize(
            event_log.read(months).filter(bloom_might_contain(batch, ["asset_id"]))
        )
        with cached(batch.subtract(history)) as new_events:
            link_log.append(
                _join_repairs_to_alerts(new_events, history.union(new_events)).union(
                    _join_repairs_to_alerts(history, new_events)
                ),
                batch_id,
            )
            event_log.append(new_events, batch_id)
        release(batch, history)

    return start_foreach_batch(
        union_by_name([alerts, repairs]), process_batch, output_dir, every
    )


def _join_repairs_to_alerts(
    repair_source: DataFrame, alert_source: DataFrame
) -> DataFrame:
    """Match repairs to alerts, exploding each repair into candidate alert dates to allow an equi-join."""
    alerts = alert_source.filter(F.col("log_id").isNull()).select(
        "asset_id", F.col("date").alias("alert_date")
    )
    candidates = (
        repair_source.filter(F.col("log_id").isNotNull())
        .withColumnRenamed("date", "repair_date")
        .withColumn("lead_days", F.explode(F.sequence(F.lit(0), F.lit(LEAD_DAYS))))
        .withColumn("alert_date", F.date_sub("repair_date", F.col("lead_days")))
    )
    return lookup_join(candidates, alerts, ["asset_id", "alert_date"], "left_semi")


def _event_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the log of deduplicated alert and repair events. Alerts have a null ``log_id``."""
    schema = StructType.fromDDL("asset_id string, date date, log_id string")
    return BatchLog(spark, f"{output_dir}/events", schema, month_label("date"))


def _link_log(spark: SparkSession, output_dir: str) -> BatchLog:
    schema = StructType.fromDDL(
        "log_id string, asset_id string, repair_date date, alert_date date, lead_days int"
    )
    return BatchLog(spark, f"{output_dir}/links", schema)

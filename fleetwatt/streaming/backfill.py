"""Streaming backfill of missing readings from logger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.operators.csv_lines import is_ok, parse_lines, rejected_lines
from fleetwatt.operators.versions import deduplicate_by_key
from fleetwatt.session import cached
from fleetwatt.sources.layouts import week_in_id
from fleetwatt.sources.schemas import BIGINT, READING_LINES, READINGS, TEXT, TIMESTAMP
from fleetwatt.sources.stored import BatchLog, StoredTable
from fleetwatt.streaming.feeds import start_foreach_batch

_FEED_PREFIX = "feed-"
_LOGGER_PREFIX = "logger-"


def read_backfilled(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read both feed readings (null ``line_id``) and backfilled readings (null ``received_at``)."""
    return _readings_table(spark, output_dir).read()


def read_added(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read only the readings backfilled from logger files, each with its source ``line_id``."""
    table = _readings_table(spark, output_dir)
    return table.read(
        {name for name in table.partitions() if name.startswith(_LOGGER_PREFIX)}
    ).drop("received_at")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines that failed to parse, with their status."""
    return _quarantine_log(spark, output_dir).read()


def start_logger_backfill(
    feed: DataFrame, lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Backfill a stored copy of ``feed`` with valid lines whose ``reading_id`` is missing from the feed.

    Lines are deduplicated by ``reading_id``, keeping the smallest ``line_id`` regardless of arrival order.
    """
    spark = lines.sparkSession
    table = _readings_table(spark, output_dir)
    quarantine = _quarantine_log(spark, output_dir)
    if not table.exists():
        table.replace(
            READINGS.conform(feed).withColumn("line_id", F.lit(None).cast(BIGINT))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(rejected_lines(batch_df), batch_id)
            _insert_missing_readings(
                table,
                batch_df.filter(is_ok()).withColumn(
                    "received_at", F.lit(None).cast(TIMESTAMP)
                ),
            )

    return start_foreach_batch(
        parse_lines(lines, READINGS), process_batch, output_dir, every
    )


def _insert_missing_readings(table: StoredTable, incoming_df: DataFrame) -> None:
    partition_counts = table.partitions_of(incoming_df)
    feed_ids = table.read(
        {_FEED_PREFIX + name.removeprefix(_LOGGER_PREFIX) for name in partition_counts}
    ).select("reading_id")
    # The feed is far larger than a batch, so apply a Bloom filter to its ids before the shuffle.
    candidate_feed_ids = feed_ids.filter(
        bloom_might_contain(incoming_df, ["reading_id"], sum(partition_counts.values()))
    ).distinct()

    def merge_logger_readings(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_by_key(
            existing_df.union(new_df.select(*existing_df.columns)),
            ["reading_id"],
            -F.col("line_id"),
        )
        return deduplicated_df.join(candidate_feed_ids, "reading_id", "left_anti")

    table.merge(incoming_df, ["reading_id"], merge_logger_readings)


def _readings_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the readings table, partitioned by source and week so backfills never rewrite the feed's files."""
    source_prefix = F.when(F.col("line_id").isNull(), _FEED_PREFIX).otherwise(
        _LOGGER_PREFIX
    )
    return StoredTable(
        spark,
        f"{output_dir}/readings",
        F.concat(source_prefix, week_in_id("reading_id")),
    )


def _quarantine_log(spark: SparkSession, output_dir: str) -> BatchLog:
    return BatchLog(
        spark, f"{output_dir}/quarantine", READING_LINES.schema.add("status", TEXT)
    )

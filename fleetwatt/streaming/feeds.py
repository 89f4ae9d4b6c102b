"""Helpers for reading file-based streams and starting streaming queries."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwatt.session import get_unset_defaults, using_settings
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import Table
from fleetwatt.sources.scratch import scratch_folder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(table.columns)


def replay(fleet: Fleet, table: Table, batches: int = 3) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches to backfill a streaming job.

    Parquet tables with enough files are streamed in place. Others are first split into temporary Parquet files.
    """
    spark = fleet.spark
    path = fleet.locate(table)
    df = fleet.read(table)
    if not path.endswith(".parquet") or len(df.inputFiles()) < batches:
        path = f"{scratch_folder(spark, 'replay')}/{table.name}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (3 * batches))
        ).parquet(path)
    n_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    return read_parquet_stream(spark, path, table, math.ceil(n_files / batches))


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and batch ID.

    ``every`` is the trigger interval, such as "1 minute". If None, the query processes all available data
    and stops. State grows with the fleet, so it is stored in RocksDB unless the session overrides the provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # The query copies the session config at startup, so the settings can be restored afterwards.
    with using_settings(
        df.sparkSession, get_unset_defaults(df.sparkSession, _ROCKSDB_STATE_SETTINGS)
    ):
        return writer.start(checkpointLocation=f"{output_dir}/_checkpoint")

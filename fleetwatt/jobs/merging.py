"""Current-state tables, maintained by upserting incremental batches.

Each merge keeps the maximum or minimum value seen per id. Merges are therefore idempotent and
order-independent, so a batch can safely be replayed or applied out of order.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.functions.dates import received_date, timestamp_ntz_literal, month_start
from fleetwatt.operators.joins import count_and_find_hot_keys
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.versions import latest_versions
from fleetwatt.sources.filesystem import Folder
from fleetwatt.sources.layouts import serial_block, week_in_id
from fleetwatt.sources.schemas import LOGS, READINGS, nan_to_null
from fleetwatt.sources.scratch import scratch_folder
from fleetwatt.sources.stored import PARTITION, StoredTable

_JOB_DETAILS = [name for name in LOGS.columns if name not in ("log_id", "received_at")]

# The number of rows a task can sort in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

# Fewer rows than this do not justify a separate task and output file.
SMALL_ROW_COUNT = 50_000

_RANGE = "_range"

# Called with the stored versions of a batch's ids before the table changes. Not called for an empty batch.
BeforeChangeHook = Callable[[DataFrame], None]


class _CurrentTable(StoredTable):
    """A table with one row per id, partitioned by a value derived from the id."""

    def _merge_versions(
        self,
        updates: DataFrame,
        id_column: str,
        deduplicate: Callable[..., DataFrame],
        before_change: BeforeChangeHook | None,
    ) -> None:
        """Upsert ``updates``, using ``deduplicate(versions, within=...)`` to reduce each id's versions to one row.

        A single range shuffle both co-locates an id's versions and compacts each partition into a few files.
        Only hot keys, which are frequent enough to overload a task, are also deduplicated before the shuffle.
        """
        counts, is_hot = count_and_find_hot_keys(
            self._marked(updates), [id_column], per=PARTITION
        )

        def combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            if before_change:
                before_change(self.matching(incoming, id_column, near=existing))
            versions = union_by_name(
                [
                    existing,
                    incoming.filter(~is_hot),
                    deduplicate(incoming.filter(is_hot)),
                ]
            )
            partition_sizes = Counter(counts) + Counter(self.partitions_of(existing))
            repartitioned = _repartition_into_ranges(
                self._marked(versions), id_column, partition_sizes
            )
            return deduplicate(repartitioned, within=[PARTITION, _RANGE]).drop(_RANGE)

        self.merge(updates, [id_column], combine, counts=counts, bulk=True)


class CurrentReadings(_CurrentTable):
    """The latest version of every reading. A batch rewrites only the week partitions encoded in its ids."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, week_in_id("reading_id"))

    def apply(
        self, batch: DataFrame, before_change: BeforeChangeHook | None = None
    ) -> None:
        updates = nan_to_null(READINGS.conform(batch))
        self._merge_versions(
            updates,
            "reading_id",
            partial(latest_versions, id_column="reading_id"),
            before_change,
        )


class CurrentJobs(_CurrentTable):
    """The latest version of every maintenance job, and when it was first seen, last seen and first resolved."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, serial_block("log_id"))

    def apply(
        self, batch: DataFrame, before_change: BeforeChangeHook | None = None
    ) -> None:
        received_at = F.col("received_at")
        updates = nan_to_null(LOGS.conform(batch)).select(
            "log_id",
            *_JOB_DETAILS,
            received_at.alias("first_received_at"),
            received_at.alias("last_received_at"),
            F.when(F.col("resolved"), received_at).alias("first_resolved_at"),
        )
        self._merge_versions(updates, "log_id", _merge_job_versions, before_change)


def deliveries(feed: DataFrame, initial_load_cutoff: date) -> list[DataFrame]:
    """Split a feed by arrival time into an initial load and one batch for each later calendar month.

    The later rows are partitioned into scratch folders in one pass. Spark cannot push a TIMESTAMP_NTZ
    predicate down to Parquet, so a filter per batch would scan the whole feed each time.
    """
    spark = feed.sparkSession
    is_initial_load = F.col("received_at") < timestamp_ntz_literal(initial_load_cutoff)
    path = f"{scratch_folder(spark, 'deliveries')}/later"
    feed.filter(~is_initial_load).withColumn(
        "month", month_start(received_date())
    ).write.parquet(path, partitionBy="month")
    months = Folder(spark, path).names("month=*")
    return [
        feed.filter(is_initial_load),
        *(
            spark.read.schema(feed.schema).parquet(f"{path}/{month}")
            for month in months
        ),
    ]


def _repartition_into_ranges(
    df: DataFrame, id_column: str, partition_sizes: Mapping[str, int]
) -> DataFrame:
    """Repartition rows into equal-sized ranges over the sorted table partitions, one range per task.

    Range boundaries come from ``partition_sizes``; ``repartitionByRange`` would need an extra scan to find them.
    """
    spans, n_rows = {}, 0
    for name, size in sorted(partition_sizes.items()):
        spans[name] = {"start": n_rows, "size": size}
        n_rows += size
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        1,
        math.ceil(n_rows / ROWS_PER_TASK),
        min(shuffle_partitions, math.ceil(n_rows / SMALL_ROW_COUNT)),
    )

    # Sending one JSON string to the JVM is much faster than sending thousands of individual literals.
    span = F.from_json(
        F.lit(json.dumps(spans)), "map<string, struct<start: bigint, size: bigint>>"
    )[F.col(PARTITION)]
    # Keep ids with the same prefix, such as an asset's daily readings, in one file to compress and aggregate better.
    id_prefix = F.left(F.col(id_column), F.length(id_column) - 2)
    position = F.col("_span.start") + F.pmod(F.xxhash64(id_prefix), F.col("_span.size"))
    range_id = (position * n_tasks / max(1, n_rows)).cast("int").alias(_RANGE)
    with_range_id = df.withColumn("_span", span).select(
        range_id, PARTITION, *df.drop(PARTITION).columns
    )
    return with_range_id.repartitionById(n_tasks, _RANGE)


def _merge_job_versions(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return (
        versions.groupBy(*within, "log_id")
        .agg(
            F.max(F.struct("last_received_at", F.struct(*_JOB_DETAILS).alias("job")))[
                "job"
            ].alias("newest"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.min("first_resolved_at").alias("first_resolved_at"),
        )
        .select(
            *within,
            "log_id",
            "newest.*",
            "first_received_at",
            "last_received_at",
            "first_resolved_at",
        )
    )

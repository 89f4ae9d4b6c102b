"""Incrementally updated Parquet tables with atomic, crash-safe commits."""

import itertools
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.session import small_splits
from fleetwatt.sources.filesystem import Folder, Journal

PARTITION = "part"
_BATCH = "last_batch"

# Spark's directory for null partition values. Table partitions are never null, so the journal never references it.
_DEFAULT_PARTITION_DIR = f"{PARTITION}=__HIVE_DEFAULT_PARTITION__"

# A task that writes to at most this many partitions still produces reasonably sized files without a shuffle.
_FEW_PARTITIONS = 8


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a plain Parquet table and read it back. Use for outputs that a rerun can regenerate."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class StoredTable:
    """A Parquet table whose updates atomically rewrite only the affected partitions.

    Overwriting partitions in place deletes the old files before the new ones are moved in, so a failure
    in between would lose data. Instead, each update is written to a staging directory and committed with
    a single journal entry that maps partitions to their locations. A directory is reused only when neither
    of the last two entries references it, which gives in-flight readers time to finish.

    Only one writer at a time is supported. ``partition`` is the partition expression and should have at
    most a few thousand distinct values. Readers can omit it.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self._partition = _partition_name(partition)
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        return bool(self._journal.latest())

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(self._journal.latest().get("folders", {}))

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by target partition."""
        return dict(rows.groupBy(self._partition).count().collect())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch, or a later one, has been committed."""
        last_batch_id = self._journal.latest().get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(
        self, partitions: Collection[str] | None = None, marked: bool = False
    ) -> DataFrame:
        """Read the given partitions, or all by default. If ``marked``, include the partition column."""
        entry = self._journal.latest()
        if not entry:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read
        if marked:
            # Partition discovery supplies the value. ignoreInvalidPartitionPaths allows different parent directories.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
            schema = schema.add(PARTITION, "string")
        paths = [
            f"{self.path}/{folder}"
            for name, folder in entry["folders"].items()
            if partitions is None or name in partitions
        ]
        return (
            reader.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def matching(
        self, rows: DataFrame, id_column: str, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the existing rows whose id appears in ``rows``. The table must be partitioned by that id.

        To avoid a table scan, pass the candidate rows that a merge already selected for ``rows`` as ``near``.
        """
        ids = rows.select(id_column)
        if near is None:
            partition_counts = self.partitions_of(ids)
            near = self.read(partition_counts).filter(
                bloom_might_contain(ids, [id_column], sum(partition_counts.values()))
            )
        return near.join(ids.distinct(), id_column, "left_semi")

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``rows``."""
        self._commit(self._gathered(rows, partitions), partitions, batch_id)

    def merge(
        self,
        rows: DataFrame,
        key_columns: list[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        reach: Collection[str] = (),
        counts: Mapping[str, int] | None = None,
        bulk: bool = False,
    ) -> None:
        """Replace existing rows that match ``rows`` on ``key_columns`` with ``merge_fn(existing_df, rows)``.

        Scans the target partitions of ``rows`` plus any listed in ``reach``. ``merge_fn`` also receives Bloom filter
        false positives and must pass them through unchanged. Other rows in those partitions are copied without a
        shuffle. ``rows`` is evaluated several times, so cache it if it is expensive. A micro-batch replayed with
        the same ``batch_id`` is skipped. Pass ``counts`` to avoid recomputing ``partitions_of(rows)``.

        A ``bulk`` merge writes twice but scans the existing partitions only once, and gives ``merge_fn`` materialized
        candidates that are cheap to reread. ``merge_fn`` must then add the partition column and rebalance its result.
        """

        def apply_merge(
            existing_df: DataFrame, partitions: Collection[str] | None
        ) -> DataFrame:
            combined_df = merge_fn(existing_df, rows)
            return combined_df if bulk else self._gathered(combined_df, partitions)

        if not self.exists():
            self._commit(
                apply_merge(empty_dataframe(self.spark, rows.schema), None),
                None,
                batch_id,
            )
            return
        if batch_id is not None and self.has_batch(batch_id):
            return
        counts = self.partitions_of(rows) if counts is None else counts
        if not counts:
            return

        affected_partitions = {*counts, *reach}
        might_match = bloom_might_contain(rows, key_columns, sum(counts.values()))
        if bulk:
            current_entry, staging_dir = self._begin()
            merged_df = apply_merge(
                self._copy_setting_aside(affected_partitions, might_match, staging_dir),
                affected_partitions,
            )
            self._write(merged_df, staging_dir, "append")
            self._switch(
                current_entry,
                staging_dir,
                merged_df.drop(PARTITION).schema,
                affected_partitions,
                batch_id,
            )
        else:
            existing_df = self.read(affected_partitions)
            unchanged_df = self._marked(existing_df.filter(~might_match))
            self._commit(
                apply_merge(
                    existing_df.filter(might_match), affected_partitions
                ).unionByName(unchanged_df),
                affected_partitions,
                batch_id,
            )

    def upsert(self, rows: DataFrame, key_columns: list[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique on ``key_columns``."""
        self.merge(
            rows,
            key_columns,
            lambda existing_df, new_df: existing_df.join(
                new_df, key_columns, "left_anti"
            ).unionByName(new_df),
        )

    def clear(self) -> None:
        """Truncate the table by committing a journal entry with no partitions."""
        current_entry = self._journal.latest()
        self._journal.append({**current_entry, "folders": {}}, after=current_entry)

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION, self._partition)

    def _gathered(
        self, rows: DataFrame, partitions: Collection[str] | None
    ) -> DataFrame:
        """Add the partition column and, unless few partitions are written, rebalance to avoid small files and skew."""
        marked = self._marked(rows)
        return (
            marked
            if partitions and len(partitions) <= _FEW_PARTITIONS
            else marked.hint("rebalance", PARTITION)
        )

    def _commit(
        self,
        marked: DataFrame,
        partitions: Collection[str] | None,
        batch_id: int | None,
    ) -> None:
        current_entry, staging_dir = self._begin()
        self._write(marked, staging_dir, "overwrite")
        self._switch(
            current_entry,
            staging_dir,
            marked.drop(PARTITION).schema,
            partitions,
            batch_id,
        )

    def _begin(self) -> tuple[dict, str]:
        """Return the current journal entry and an unused staging directory for the next update."""
        entries = self._journal.recent(2)
        referenced_dirs = {
            folder.split("/")[0]
            for entry in entries
            for folder in entry["folders"].values()
        }
        staging_dir = next(
            name
            for number in itertools.count()
            if (name := f"files-{number}") not in referenced_dirs
        )
        return entries[0] if entries else {}, staging_dir

    def _write(self, marked: DataFrame, staging_dir: str, mode: str) -> None:
        # Later merges copy these files repeatedly, so zstd's higher compression ratio pays off.
        writer = marked.write.options(
            partitionOverwriteMode="static", compression="zstd"
        )
        with small_splits(marked.sparkSession):
            writer.parquet(
                f"{self.path}/{staging_dir}", mode=mode, partitionBy=PARTITION
            )

    def _copy_setting_aside(
        self, partitions: Collection[str], might_match: Column, staging_dir: str
    ) -> DataFrame:
        """Overwrite ``staging_dir`` with the partitions. Route ``might_match`` rows to the null partition and return them."""
        existing_df = self.read(partitions, marked=True)
        self._write(
            existing_df.withColumn(PARTITION, F.when(~might_match, F.col(PARTITION))),
            staging_dir,
            "overwrite",
        )
        schema = existing_df.drop(PARTITION).schema
        if not Folder(self.spark, f"{self.path}/{staging_dir}").contains(
            _DEFAULT_PARTITION_DIR
        ):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{staging_dir}/{_DEFAULT_PARTITION_DIR}"
        )

    def _switch(
        self,
        current_entry: dict,
        staging_dir: str,
        schema: StructType,
        partitions: Collection[str] | None,
        batch_id: int | None,
    ) -> None:
        """Commit a journal entry that replaces the given partitions, or all of them, with the staged data."""
        folders = sorted(
            set(
                Folder(self.spark, f"{self.path}/{staging_dir}").names(f"{PARTITION}=*")
            )
            - {_DEFAULT_PARTITION_DIR}
        )
        written_dirs = {
            unquote(folder.removeprefix(f"{PARTITION}=")): f"{staging_dir}/{folder}"
            for folder in folders
        }
        retained_dirs = {
            name: folder
            for name, folder in current_entry.get("folders", {}).items()
            if partitions is not None and name not in partitions
        }
        if unexpected_partitions := retained_dirs.keys() & written_dirs.keys():
            raise ValueError(
                f"rows belong to partitions that are not being replaced: {sorted(unexpected_partitions)}"
            )
        entry = {
            "schema": schema.jsonValue(),
            "folders": retained_dirs | written_dirs,
            "batch_id": current_entry.get("batch_id") if batch_id is None else batch_id,
        }
        self._journal.append(entry, after=current_entry)


class BatchLog:
    """An append-only table with idempotent micro-batch writes.

    Each batch writes its own directories. These are compacted every ``merge_every`` batches, and again every
    ``merge_every**2``. This keeps the directory count low for long-running streams while rewriting only recent rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
        merge_every: int = 32,
    ):
        self.schema = schema
        self._partition = _partition_name(partition)
        self._table = StoredTable(
            spark, path, F.concat_ws("_", self._partition, _BATCH)
        )
        self._spans = (1, merge_every, merge_every**2)

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy(self._partition).count().collect())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        span = max(span for span in self._spans if (batch_id + 1) % span == 0)
        partitions_to_compact = {
            name
            for name in self._table.partitions()
            if int(name.rpartition("_")[2]) > batch_id - span
        }
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if partitions_to_compact:
            rows = rows.union(self._table.read(partitions_to_compact).drop(_BATCH))
        self._table.replace(
            rows.withColumn(_BATCH, F.lit(str(batch_id))),
            partitions_to_compact,
            batch_id,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default."""
        all_names = self._table.partitions()
        names = (
            all_names
            if partitions is None
            else {name for name in all_names if name.rpartition("_")[0] in partitions}
        )
        return (
            self._table.read(names).drop(_BATCH)
            if names
            else empty_dataframe(self._table.spark, self.schema)
        )


def _partition_name(partition: Column | None) -> Column:
    name = F.lit("all") if partition is None else partition.cast("string")
    return F.coalesce(F.nullif(name, F.lit("")), F.lit("other"))

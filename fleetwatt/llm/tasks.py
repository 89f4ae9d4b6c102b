"""Helpers for running NumPy code over DataFrame partitions with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwatt.session import get_unset_defaults
from fleetwatt.sources.filesystem import Folder
from fleetwatt.sources.scratch import scratch_folder

# Intermediate arrays take tens of bytes per character, so this block size keeps them within the CPU caches.
BLOCK_BYTES = 1 << 18

# Each task holds several off-heap copies of a batch, and with long texts batches reach Spark's 64 MB default limit.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_ARCHIVE = "fleetwatt-modules.zip"
_archive_lock = threading.Lock()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows. It returns columns by name; omitted columns pass through from the input."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            result = func(block)
            columns = {
                name: result[name] if name in result else block[name]
                for name in arrow_schema.names
            }
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying a vectorised predicate to blocks of ``text``. Other columns never leave the JVM."""

    @F.arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(block["text"])
            for block in split_into_blocks([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    prepare_workers(docs.sparkSession)
    return docs.where(evaluate_predicate("text"))


def sum_partition_vectors(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the per-partition vectors from ``compute_vector``. At most ``size`` sums are collected to the driver."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches).ravel()
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"entry": indices, "value": vector[indices].astype(np.float64)}
        )

    prepare_workers(df.sparkSession)
    sums = (
        df.mapInArrow(emit_nonzero_entries, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of string and binary data."""
    for batch in batches:
        # Add a fixed per-row overhead to cap each block at 1,024 rows.
        sizes = np.full(batch.num_rows, block_bytes // 1024)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // block_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable by Python workers, and apply any ``ARROW_DEFAULTS`` the session has not set."""
    for key, value in get_unset_defaults(spark, ARROW_DEFAULTS).items():
        spark.conf.set(key, value)
    with _archive_lock:
        if not any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            folder = scratch_folder(spark, "modules")
            Folder(spark, folder).publish(
                _ARCHIVE, _zip_package(Path(__file__).resolve().parents[1])
            )
            spark.sparkContext.addPyFile(f"{folder}/{_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()

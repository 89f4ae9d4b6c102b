"""A string lookup table that tasks probe without loading it: a memory-mapped, sorted array of 64-bit xxhash digests.

Spark builds it in shards. Each shard file holds the shard id, entry count, sorted digests, values and string offsets
as little-endian 64-bit integers, followed by the string data.
"""

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.tasks import prepare_workers
from fleetwatt.llm.text import lengths_to_offsets, concat_ranges
from fleetwatt.sources.filesystem import Folder
from fleetwatt.sources.scratch import scratch_folder

NOT_FOUND = -1


@dataclass(frozen=True)
class DigestArray:
    """A handle to the shard files. Each executor fetches them once, and its tasks share the mapped pages."""

    files: Sequence[str]
    n_shards: int

    @classmethod
    def build(cls, entries: DataFrame, shard_entries: int = 1_000_000) -> "DigestArray":
        """Build shards from ``entries``: a unique string ``key``, its ``digest`` and a non-negative ``value``."""
        spark = entries.sparkSession
        prepare_workers(spark)
        if not (n_shards := math.ceil(entries.count() / shard_entries)):
            return cls([], 1)
        shards = entries.withColumn("shard", F.pmod("digest", F.lit(n_shards))).groupBy(
            "shard"
        )
        folder = f"{scratch_folder(spark, 'digests')}/shards"
        # The text writer preserves each value's raw bytes and works on any file system that Spark supports.
        contents = shards.applyInArrow(_pack_shard, "content binary").select(
            F.col("content").cast("string")
        )
        contents.write.option("maxRecordsPerFile", 1).text(folder, compression="none")
        files = Folder(spark, folder).names("part-*")
        for name in files:
            spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(files, n_shards)

    def probe(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return each key's value, or ``NOT_FOUND``. Hash collisions are resolved by comparing the full strings."""
        results = np.full(len(keys), NOT_FOUND)
        shard_ids = digests % self.n_shards
        # Skip empty files: Spark's first task writes a file even if its partition has no shard.
        for path in filter(os.path.getsize, map(SparkFiles.get, self.files)):
            shard_id, stored_digests, values, strings = _memory_map_shard(path)
            key_indices = np.flatnonzero(shard_ids == shard_id)
            starts, ends = (
                np.searchsorted(stored_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            key_indices, entry_indices = np.repeat(
                key_indices, ends - starts
            ), concat_ranges(starts, ends - starts)
            is_match = pc.equal(
                keys.take(key_indices), strings.take(entry_indices)
            ).to_numpy(zero_copy_only=False)
            results[key_indices[is_match]] = values[entry_indices[is_match]]
        return results


def _pack_shard(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("digest")
    strings = entries["key"].cast(pa.binary()).to_pylist()
    header = [entries["shard"][0].as_py(), len(strings)]
    index = np.concatenate(
        [
            header,
            entries["digest"],
            entries["value"],
            lengths_to_offsets(list(map(len, strings))),
        ]
    )
    return pa.table({"content": [index.astype("<i8").tobytes() + b"".join(strings)]})


def _memory_map_shard(path: str) -> tuple[int, np.ndarray, np.ndarray, pa.Array]:
    content = np.memmap(path, np.uint8, "r")
    shard_id, count = content[:16].view("<i8").tolist()
    strings_start = 16 + 8 * (3 * count + 1)
    digests, values, offsets = np.split(
        content[16:strings_start].view("<i8"), [count, 2 * count]
    )
    strings = pa.LargeStringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(content[strings_start:])
    )
    return shard_id, digests, values, strings

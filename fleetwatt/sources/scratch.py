"""Shared scratch space for intermediate results, under ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import InvalidLocationError
from fleetwatt.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InvalidLocationError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwatt-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory and return its path. It is deleted when the application exits."""
    return Folder(spark, scratch_root(spark)).create_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates lineage and tolerates executor loss. The copy is Parquet, so downstream steps
    still get column pruning, and the planner has accurate size statistics to choose a join strategy.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "step")
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _materialized_paths.pop(df, None):
            root, _, name = scratch_dir.rpartition("/")
            Folder(df.sparkSession, root).release_temporary(name)

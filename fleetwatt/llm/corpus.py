"""Helpers for reading corpus tables, identifying documents and matching words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a document's join key, which sorts by id. It is never null, so rows with a null id still join."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether the document is in ``fold`` of a deterministic hash split by id. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside the document ``key`` to avoid name collisions in joins."""
    return docs.select(document_key(), F.struct("*").alias("row"))

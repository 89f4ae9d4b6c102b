"""Bloom filter predicate that prunes rows that cannot match a set of keys, without a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16

# 32 MB. Exceeding the filter's capacity only increases the false positive rate.
MAX_FILTER_WORDS = 1 << 22


def bloom_might_contain(
    keys_df: DataFrame, key_cols: list[str], n_keys: int | None = None
) -> Column:
    """Check whether a row's ``key_cols`` may be in ``keys_df``, with no false negatives and about 1% false positives.

    Spark builds the Bloom filter and applies it during the scan, so rejected rows are never shuffled.
    The key columns must have the same types on both sides. Pass ``n_keys`` to avoid counting ``keys_df``.
    """
    n_words = min(
        64 + (keys_df.count() if n_keys is None else n_keys) * BITS_PER_KEY // 64,
        MAX_FILTER_WORDS,
    )
    hash_sql = f"xxhash64({', '.join(key_cols)})"
    word_index = F.expr(f"pmod({hash_sql}, {n_words})").alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    zeros_df = keys_df.sparkSession.range(n_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    words_df = (
        keys_df.select(word_index, mask.alias("bits"))
        .union(zeros_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = words_df.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitmap, word_index.cast("int")).bitwiseAND(mask) == mask

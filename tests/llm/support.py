"""Synthetic text helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "ba",
    "do",
    "fi",
    "gu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "si",
    "to",
    "ve",
]


def words(seed: object, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 100, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``count`` synthetic words, grouped into ten-word sentences."""
    tokens = words(seed, count, syllables)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame, using mapping keys or zero-based positions as ``doc_id``."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())

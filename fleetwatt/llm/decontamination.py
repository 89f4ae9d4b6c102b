"""Detect benchmark contamination in documents, including copies with altered numbers, names or units.

Token windows from documents and benchmark items are canonicalised into templates and joined on their hashes. A Bloom
filter of the benchmark windows prunes nearly all of the corpus before the join, with no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.corpus import KEY_SCHEMA, document_key, pack_rows_with_key
from fleetwatt.llm.tasks import map_blocks
from fleetwatt.llm.templates import WINDOWS_SCHEMA, Tokens, with_owner
from fleetwatt.operators.joins import lookup_join
from fleetwatt.sources.scratch import materialize

FILTER_BITS_PER_WINDOW = 256

# Cap the filter at 32 MB. A larger benchmark only sends more false positives to the join.
MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents to benchmark items.

    A document must share ``window`` consecutive tokens with an item, or all tokens of a shorter item. Items shorter
    than ``min_item_tokens`` are treated as common phrases and never match. In an altered copy, ``min_consistency`` is
    the minimum fraction of distinct (original, replacement) value pairs that must map one to one.
    """

    window: int = 13
    min_item_tokens: int = 6
    min_consistency: float = 0.9


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Flag each row of ``docs`` that matches ``benchmark`` (``item_id``, ``text``) and list the matching items.

    Returns doc_id, contaminated, item_ids, n_verbatim_windows and n_template_windows. Case, spacing and punctuation
    are ignored. A window shared by several items is attributed to the lowest id. Null and empty texts never match.
    Long texts are not truncated. Duplicate rows and null ids each get a result, and a null ``item_id`` flags a document
    but is omitted from item_ids. An empty benchmark flags nothing.
    Other columns are ignored, and empty input returns no rows.
    """
    matches = _find_benchmark_matches(docs, benchmark, config or MatchConfig())
    return (
        docs.select(document_key())
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("n_verbatim_windows", "n_template_windows")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag."""
    matches = _find_benchmark_matches(docs, benchmark, config or MatchConfig())
    return pack_rows_with_key(docs).join(matches, "key", "left_anti").select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows = materialize(_extract_item_windows(benchmark, config))
    n_windows, lengths = item_windows.agg(F.count("*"), F.collect_set("length")).first()
    might_contain = _build_bloom_filter(item_windows, n_windows)

    def extract_candidates(block: pa.RecordBatch) -> dict:
        tokens = Tokens(block["text"])
        return with_owner(
            [tokens.windows(length, might_contain) for length in lengths or [1]],
            block,
            "key",
        )

    texts = docs.select(document_key(), "text")
    candidates = materialize(
        map_blocks(texts, extract_candidates, f"{KEY_SCHEMA}, {WINDOWS_SCHEMA}")
    )
    # Windows with the same offset between document and item positions belong to one copy, so validate them together.
    alignments = (
        lookup_join(candidates, item_windows.select("hash", "item"), ["hash"])
        .groupBy(
            "key", "item.item_id", "verbatim", F.col("start") - F.col("item.start")
        )
        .agg(
            F.size(F.collect_set("start")).alias("n_windows"),
            F.array_distinct(
                F.flatten(F.collect_set(F.arrays_zip("slots", "item.originals")))
            ).alias("pairs"),
        )
    )
    n_consistent = F.least(
        *(
            F.size(F.array_distinct(f"pairs.{field}"))
            for field in ("slots", "originals")
        )
    )
    return materialize(
        alignments.filter(n_consistent >= config.min_consistency * F.size("pairs"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sum(F.when(F.col("verbatim"), F.col("n_windows"))).alias(
                "n_verbatim_windows"
            ),
            F.sum(F.when(~F.col("verbatim"), F.col("n_windows"))).alias(
                "n_template_windows"
            ),
        )
    )


def _extract_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per distinct window. Templates with different slot equality patterns count as distinct."""

    def extract_windows(block: pa.RecordBatch) -> dict:
        tokens = Tokens(block["text"])
        lengths = np.diff(tokens.spans.offsets).clip(
            config.min_item_tokens, config.window
        )
        columns = with_owner([tokens.windows(lengths)], block, "item_id")
        return {**columns, "length": lengths[columns["row"]]}

    windows = map_blocks(
        benchmark.select("item_id", "text"),
        extract_windows,
        f"item_id long, length long, {WINDOWS_SCHEMA}",
    )
    equalities = F.transform("slots", lambda value: F.array_position("slots", value))
    first = F.min(F.struct("item_id", "start", F.col("slots").alias("originals")))
    return (
        windows.withColumn("equalities", equalities)
        .groupBy("hash", "length", "equalities")
        .agg(first.alias("item"))
    )


def _build_bloom_filter(
    windows: DataFrame, n_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Bloom filter membership test for the window hashes. Each 32-bit half of a hash selects one bit."""
    mask = (
        min(
            1 << (FILTER_BITS_PER_WINDOW * (n_windows + 1)).bit_length(),
            MAX_FILTER_BITS,
        )
        - 1
    )
    bits = windows.selectExpr(
        f"explode(array(hash & {mask}, shiftright(hash, 32) & {mask})) AS bit"
    )
    nonzero_words = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitset = np.zeros((mask + 1) >> 6, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def is_set(hashes: np.ndarray) -> np.ndarray:
        return (bitset[(hashes & mask) >> 6] >> (hashes & 63) & 1).astype(bool)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        hits = is_set(hashes)
        hits[hits] = is_set(hashes[hits] >> 32)
        return hits

    return might_contain

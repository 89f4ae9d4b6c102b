"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016. Each letter has a fixed random
sign vector. A trigram vector binds (multiplies) its letter vectors, each rotated by its position. A profile bundles
(sums) trigram vectors, and each text is assigned the language whose profile has the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.tasks import map_blocks, sum_partition_vectors
from fleetwatt.llm.text import (
    LOWER,
    CodePointBuffer,
    offsets_to_segment_ids,
    splitmix64_mix,
)

UNDETERMINED = "und"

_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    examples: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Train one prototype per language from rows with a non-null ``lang`` and at least one letter in ``text``.

    Trigrams are weighted by the square root of their count so that the most frequent ones do not dominate.
    Raises ``ValueError`` for more than ``max_languages`` distinct labels, because every task holds all prototypes.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    labelled = examples.select("lang", "text").dropna()
    languages = sorted(
        lang
        for (lang,) in examples.select("lang")
        .dropna()
        .distinct()
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the examples hold more than {max_languages} languages")

    def count_trigrams(block: pa.RecordBatch) -> dict:
        trigrams, row_indices = _extract_trigrams(block["text"])
        language_ids = pd.Index(languages).get_indexer(block["lang"].to_pylist())[
            row_indices
        ]
        codes, unique_trigrams = pd.factorize(trigrams)
        pair_codes, unique_pairs = pd.factorize(codes * len(languages) + language_ids)
        trigram_ids, language_ids = np.divmod(unique_pairs, len(languages))
        return {
            "language": language_ids,
            "trigram": unique_trigrams[trigram_ids],
            "n": np.bincount(pair_codes),
        }

    def bundle_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(languages), dimensions))
        for batch in batches:
            language_ids, trigrams, counts = (
                column.to_numpy() for column in batch.columns
            )
            total += bundle_trigrams(
                trigrams, language_ids, len(languages), dimensions, counts
            )
        return total

    counts = map_blocks(
        labelled,
        count_trigrams,
        "language long, trigram long, n long",
        block_bytes=1 << 20,
    )
    totals = counts.groupBy("language", "trigram").agg(F.sum("n"))
    bundles = sum_partition_vectors(
        totals, bundle_counts, len(languages) * dimensions
    ).reshape(-1, dimensions)
    trained_ids = np.flatnonzero(bundles.any(axis=1))
    return LanguageProfiles(
        tuple(languages[index] for index in trained_ids),
        _l2_normalize(bundles[trained_ids]),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and cosine similarity ``score`` in [0, 1].

    Returns ``und`` and 0 if the text is null or has no letters, or if ``profiles`` is empty.
    Ties are broken alphabetically. Long texts are not truncated, and duplicate rows and null ids each get a result.
    Other columns are ignored, and empty input returns no rows.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict(block: pa.RecordBatch) -> dict:
        doc_vectors = bundle_trigrams(
            *_extract_trigrams(block["text"]),
            block.num_rows,
            profiles.prototypes.shape[1],
        )
        scores = np.column_stack(
            [
                _l2_normalize(doc_vectors) @ profiles.prototypes.T,
                np.full(block.num_rows, -np.inf),
            ]
        )
        return {
            "lang_pred": labels[scores.argmax(axis=1)],
            "score": scores.max(axis=1).clip(0, 1).round(6),
        }

    texts = docs.select(
        "doc_id", "text", F.col("text").rlike(r"\p{L}").alias("has_letter")
    )
    return map_blocks(
        texts,
        predict,
        "doc_id long, has_letter boolean, lang_pred string, score double",
    ).select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def bundle_trigrams(
    trigrams: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
    dimensions: int,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weighted sum of trigram vectors per group. Each distinct trigram is bound once, in batches."""
    codes, uniques = pd.factorize(trigrams)
    batch_ids, columns = np.divmod(codes, _TRIGRAM_BATCH_SIZE)
    bins = group_ids * _TRIGRAM_BATCH_SIZE + columns
    total = np.zeros((n_groups, dimensions))
    for batch_id, start in enumerate(range(0, len(uniques), _TRIGRAM_BATCH_SIZE)):
        vectors = _bind_trigrams(
            uniques[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        mask = batch_ids == batch_id
        batch_counts = np.bincount(
            bins[mask],
            None if counts is None else counts[mask],
            n_groups * _TRIGRAM_BATCH_SIZE,
        )
        # Quantise weights to sixteenths so sums are exact and a profile does not depend on other rows in its block.
        weights = np.rint(
            16 * np.sqrt(batch_counts.reshape(n_groups, -1)[:, : len(vectors)])
        )
        total += (weights.astype(np.float32) if counts is None else weights) @ vectors
    return total


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase trigram centred on each letter and its row index. Non-letters are encoded as 0."""
    characters = CodePointBuffer(texts)
    is_letter = characters.kinds >= LOWER
    letters = np.pad(characters.folded.view(np.int64) * is_letter, 1)
    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    return trigrams[is_letter], offsets_to_segment_ids(characters.offsets)[is_letter]


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Build trigram vectors from hashed letter code points. Signs are stored as bits, so multiplication is XOR."""
    word_indices = np.arange(1, dimensions // 64 + 1)
    bits = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(3):
        letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        bits ^= splitmix64_mix(letters[:, None] << 32 | np.roll(word_indices, position))
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

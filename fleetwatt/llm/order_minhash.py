"""Order MinHash sketches for finding near-duplicate candidates, and banded alignment for verifying them.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019. A k-mer is a
word n-gram, labelled with its occurrence number in the text. A sketch consists of the few labelled k-mers with the
lowest hashes, in text order. Two texts share a sketch only if those k-mers agree in content, occurrence and order.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetwatt.llm.text import (
    CodePointBuffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64_mix,
    span_hashes,
)


class Kmers(NamedTuple):
    """K-mer hashes for a batch, without and with occurrence labels. Those of text ``i`` start at ``offsets[i]``."""

    plain: np.ndarray
    labelled: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.plain, self.offsets[1:-1])


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector based on Order MinHash sketches and k-mer alignment.

    Two texts are near duplicates if the best alignment of their k-mers matches at least ``threshold`` of its columns.
    This similarity is ``1 - (insertions + deletions) / alignment length``. It equals the Jaccard similarity of the
    labelled k-mers if they appear in the same order, and is lower otherwise. With the defaults, a pair exactly at the
    threshold has about a one in thirty million chance of sharing no sketch.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    n_sketches: int = 24
    sketch_kmers: int = 3

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.kmer_words, self.n_sketches, self.sketch_kmers) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the counts must be positive"
            )

    @property
    def matches_per_kmer(self) -> Fraction:
        """The minimum ratio of matches to combined k-mer count for two texts to be near duplicates."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold / (1 + threshold)

    def kmers(self, texts: pa.Array) -> Kmers:
        """Hash k-mers, ignoring case and whitespace. A text with too few words yields one, or none if it has no words."""
        code_points = CodePointBuffer(texts)
        words = code_points.words()
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.kmer_words + 1, n_words > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        lengths = np.repeat(np.minimum(n_words, self.kmer_words), counts)
        plain = span_hashes(code_points.hashes(words), starts, starts + lengths)

        per_text_keys = plain + offsets_to_segment_ids(offsets).astype(np.uint64)
        duplicate_indices = np.flatnonzero(pd.Index(per_text_keys).duplicated())
        duplicate_indices = duplicate_indices[
            np.argsort(per_text_keys[duplicate_indices], kind="stable")
        ]
        occurrences = (
            1
            + np.arange(len(duplicate_indices))
            - np.searchsorted(
                per_text_keys[duplicate_indices], per_text_keys[duplicate_indices]
            )
        )
        labelled = plain.copy()
        labelled[duplicate_indices] = splitmix64_mix(
            plain[duplicate_indices] + occurrences.astype(np.uint64)
        )
        return Kmers(plain, labelled, offsets)

    def sketches(self, kmers: Kmers) -> np.ndarray:
        """Return one row of sketch hashes per text. Rows for texts without words are placeholders."""
        counts = np.diff(kmers.offsets)
        starts = kmers.offsets[:-1][counts > 0]
        sizes = counts[counts > 0]
        # Pack each k-mer's rank into the high bits and its position into the low bits, so the min also gives the argmin.
        positions = np.arange(len(kmers.labelled), dtype=np.uint64)
        position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
        high_bits = kmers.labelled & ~np.uint64(0xFFFFFFFF)
        multipliers = splitmix64_mix(np.arange(1, self.n_sketches + 1)) | np.uint64(1)
        selected_positions = np.empty(
            (self.n_sketches, len(starts), self.sketch_kmers), np.intp
        )
        for sketch, multiplier in zip(selected_positions, multipliers, strict=True):
            ranks = high_bits * multiplier | positions
            for slot in range(self.sketch_kmers):
                argmin = (np.minimum.reduceat(ranks, starts) & position_mask).astype(
                    np.intp
                )
                sketch[:, slot] = np.where(sizes > slot, argmin, starts)
                ranks[sketch[:, slot]] = np.iinfo(np.uint64).max

        hashes = multipliers[:, None]
        for ordered_positions in np.sort(selected_positions).transpose(2, 0, 1):
            hashes = splitmix64_mix(hashes + kmers.labelled[ordered_positions])
        result = np.zeros((len(counts), self.n_sketches), np.int64)
        result[counts > 0] = hashes.view(np.int64).T
        return result

    def align(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two k-mer sequences are near duplicates."""
        return can_match(
            first, second, math.ceil(self.matches_per_kmer * (len(first) + len(second)))
        )


def can_match(first: np.ndarray, second: np.ndarray, min_matches: int) -> bool:
    """Return whether any alignment has at least ``min_matches`` matches, widening the band as needed."""
    codes, uniques = pd.factorize(np.concatenate([first, second]))
    first, second = codes[: len(first)], codes[len(first) :]
    common_counts = np.minimum(
        np.bincount(first, minlength=len(uniques)),
        np.bincount(second, minlength=len(uniques)),
    )
    if common_counts.sum() < min_matches:
        return False
    # Drop elements unique to one side, which never match, and trim the common prefix and suffix, which always do.
    shorter, longer = sorted(
        (first[common_counts[first] > 0], second[common_counts[second] > 0]), key=len
    )
    for _ in ("start", "end"):
        prefix_length = int(np.append(shorter != longer[: len(shorter)], True).argmax())
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
        min_matches = min_matches - prefix_length

    # An alignment that skips at most max_unmatched elements of the shorter sequence stays within that band margin.
    max_unmatched = len(shorter) - min_matches
    margin = 16
    while (
        min_matches > 0
        and _matches_in_band(shorter, longer, max(min(margin, max_unmatched), 0))
        < min_matches
    ):
        if margin >= max_unmatched:
            return False
        margin *= 16
    return True


def _matches_in_band(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Return the longest common subsequence length within ``margin`` of the diagonals between the matrix corners."""
    lcs_lengths = np.zeros(len(longer) + 1, np.int32)
    for row, element in enumerate(shorter):
        start = max(row - margin, 0)
        end = min(row + len(longer) - len(shorter) + margin + 1, len(longer))
        row_scores = np.maximum(
            lcs_lengths[start + 1 : end + 1],
            lcs_lengths[start:end] + (longer[start:end] == element),
        )
        lcs_lengths[start + 1 : end + 1] = np.maximum.accumulate(row_scores)
    return int(lcs_lengths[-1])

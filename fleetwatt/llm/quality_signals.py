"""Inputs to the quality classifier: votes from heuristic labelling functions, and hashed features."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetwatt.llm.label_model import ABSTAIN, BAD, GOOD
from fleetwatt.llm.text import (
    DIGIT,
    STOP,
    SYMBOL,
    UPPER,
    CodePointBuffer,
    splitmix64_mix,
    word_hashes,
)

# Common English insults.
INSULTS = """
    asshole bastard bitch clown cretin dimwit disgusting dumb dumbass idiot idiots imbecile jerk loser losers lowlife
    moron morons pathetic scum scumbag stupid trash worthless
"""

# Stop words used to detect English. The absence of the insults above is only informative for English text.
ENGLISH_MARKERS = "and for from is it of that the this to with"

# Ratios computed over fewer words than this are too noisy to vote on.
MIN_WORDS_TO_VOTE = 10


class TextSignals:
    """A tokenized block of texts, with the signals shared by labelling functions and feature extractors."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePointBuffer(texts)
        self.words = self.characters.words()
        self.n_words = np.diff(self.words.offsets)
        self.terms = self.characters.runs(self.characters.kinds >= DIGIT)

    @cached_property
    def term_hashes(self) -> np.ndarray:
        return self.characters.hashes(self.terms)

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """The character classes of each word's first two and last two characters."""
        starts, ends = self.words.starts, self.words.ends
        return [
            self.characters.kinds[positions]
            for positions in (starts, starts + 1, ends - 2, ends - 1)
        ]

    @cached_property
    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Three per-word masks: equals the previous word, equals the word two back, and ends a repeated bigram."""
        word_keys = self.characters.hashes(self.words) + self.words.owners.astype(
            np.uint64
        )
        padded = np.pad(word_keys, (2, 0))
        return (
            word_keys == padded[1:-1],
            word_keys == padded[:-2],
            pd.Index(3 * word_keys + padded[1:-1]).duplicated(),
        )

    def share_of_words(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.words.owners[mask], minlength=len(self.n_words)
        ) / np.maximum(self.n_words, 1)

    def count_terms(self, word_list: str) -> np.ndarray:
        is_match = pd.Index(word_hashes(word_list)).get_indexer(self.term_hashes) >= 0
        return np.bincount(self.terms.owners[is_match], minlength=len(self.n_words))


@dataclass(frozen=True)
class DefectType:
    """A category of quality defect, with its labelling functions and the features used to train its scorer.

    ``features`` returns the text index and hash of every feature occurrence. If ``by_share`` is set, a feature's value
    is the square root of its frequency relative to the text's word count; otherwise it is 1.
    """

    name: str
    votes: Callable[[TextSignals], dict[str, np.ndarray]]
    features: Callable[[TextSignals], tuple[np.ndarray, np.ndarray]]
    by_share: bool

    def vote_matrix(self, signals: TextSignals) -> np.ndarray:
        return np.column_stack(list(self.votes(signals).values()))

    def feature_matrix(
        self, signals: TextSignals, vocabulary: pd.Index | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return a sparse matrix as (rows, 32-bit hashes, values), one row per text, limited to any ``vocabulary``."""
        rows, hashes = self.features(signals)
        hashes = hashes.astype(np.int32)
        if vocabulary is not None:
            in_vocabulary = vocabulary.get_indexer(hashes) >= 0
            rows = rows[in_vocabulary]
            hashes = hashes[in_vocabulary]
        cell_keys, counts = np.unique(
            rows << 32 | hashes.view(np.uint32), return_counts=True
        )
        rows = cell_keys >> 32
        values = (
            np.sqrt(counts / (signals.n_words[rows] + MIN_WORDS_TO_VOTE))
            if self.by_share
            else np.ones(len(rows))
        )
        return rows, cell_keys.astype(np.int32), values.astype(np.float32)


def _junk_votes(signals: TextSignals) -> dict[str, np.ndarray]:
    first, second, second_last, last = signals.edges
    repeats_previous, repeats_two_back, repeats_bigram = signals.repeats

    def vote(
        mask: np.ndarray, good_threshold: float, bad_threshold: float
    ) -> np.ndarray:
        ratio = signals.share_of_words(mask)
        too_short = signals.n_words < MIN_WORDS_TO_VOTE
        return np.select(
            [too_short, ratio > bad_threshold, ratio < good_threshold],
            [ABSTAIN, BAD, GOOD],
        )

    return {
        "symbols": vote((first == SYMBOL) | (last == SYMBOL), 0.05, 0.2),
        "ragged_endings": vote((last < DIGIT) & (second_last < DIGIT), 0.1, 0.25),
        "few_plain_words": vote((first <= DIGIT) | (last <= DIGIT), 0.4, 0.55),
        "numbers": vote(first == DIGIT, 0.2, 0.5),
        "shouting": vote((first == UPPER) & (second == UPPER), 0.1, 0.3),
        "broken_sentences": vote(last == STOP, 0.25, 0.5),
        "stutter": vote(repeats_previous, 0.1, 0.25),
        "echo": vote(repeats_previous | repeats_two_back, 0.15, 0.3),
        "repeated_pairs": vote(repeats_bigram, 0.3, 0.65),
    }


def _junk_features(signals: TextSignals) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's shape and repetition flags, both individually and as a feature cross."""
    first, second, second_last, last = (
        char_classes.astype(np.int64) for char_classes in signals.edges
    )
    repeat_bits = sum(mask << bit for bit, mask in enumerate(signals.repeats))
    parts = [8 * first + second, 8 * second_last + last, repeat_bits]
    codes = [
        4 * code + i
        for i, code in enumerate([*parts, parts[0] << 12 | parts[1] << 6 | parts[2]])
    ]
    return np.tile(signals.words.owners, len(codes)), splitmix64_mix(
        np.concatenate(codes)
    )


def _toxicity_votes(signals: TextSignals) -> dict[str, np.ndarray]:
    n_insults = signals.count_terms(INSULTS)
    fallback = np.where(
        signals.count_terms(ENGLISH_MARKERS) > 0.1 * signals.n_words, GOOD, ABSTAIN
    ) * (n_insults == 0)
    return {
        "any_insult": np.where(n_insults > 0, BAD, fallback),
        "several_insults": np.where(n_insults > 1, BAD, fallback),
        "dense_insults": np.where(n_insults > 0.005 * signals.n_words, BAD, fallback),
    }


def _toxicity_features(signals: TextSignals) -> tuple[np.ndarray, np.ndarray]:
    """Hash each term, plus a five-character stem of longer terms so that inflected forms share a feature."""
    long_terms = np.flatnonzero(signals.terms.ends - signals.terms.starts >= 5)
    stems = np.zeros(len(long_terms), np.uint64)
    for offset in range(5):
        stems = (
            stems * np.uint64(1_000_003)
            + signals.characters.folded[signals.terms.starts[long_terms] + offset]
        )
    return np.append(signals.terms.owners, signals.terms.owners[long_terms]), np.append(
        signals.term_hashes, splitmix64_mix(stems)
    )


JUNK = DefectType("junk", _junk_votes, _junk_features, by_share=True)
TOXICITY = DefectType("toxic", _toxicity_votes, _toxicity_features, by_share=False)

"""Vectorised character classification, tokenization and hashing for blocks of texts, using NumPy."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

# Character classes. Classes >= DIGIT are alphanumeric, and classes >= LOWER are letters.
SPACE, SYMBOL, PUNCTUATION, STOP, DIGIT, LOWER, UPPER = range(7)

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_STOPS = ".!?。！？؟।"
_PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡…、，"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Spans:
    """Character ranges within a block. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)


class CodePointBuffer:
    """A block of texts as one array of code points, with a space after each text. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        strings = [text or "" for text in texts.to_pylist()]
        self.points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.kinds = _kind_table()[self.points]
        self.offsets = lengths_to_offsets([len(text) + 1 for text in strings])

    @cached_property
    def folded(self) -> np.ndarray:
        """The lowercased code points."""
        return _lower_table()[self.points]

    def words(self) -> Spans:
        """Return the word spans, splitting on ASCII whitespace."""
        return self.runs(self.kinds != SPACE)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters where ``mask`` is true. It must be false for whitespace."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], self.offsets),
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a case-insensitive hash of each span."""
        return span_hashes(self.folded + np.uint64(1), spans.starts, spans.ends)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each ``values[start:end]``, in constant time per span."""
    powers, inverse_powers = _powers(len(values).bit_length())
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return splitmix64_mix(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def word_hashes(words: str) -> np.ndarray:
    """Hash each word in a whitespace-separated string using ``CodePointBuffer.hashes``."""
    characters = CodePointBuffer(pa.array([words]))
    return characters.hashes(characters.words())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@cache
def _powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_BASE, _BASE_INVERSE)
    )


@cache
def _kind_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    is_letter = np.char.isalpha(characters)
    char_classes[is_letter] = LOWER
    char_classes[is_letter & np.char.isupper(characters)] = UPPER
    char_classes[np.char.isdecimal(characters)] = DIGIT
    # Treat combining marks (accents and vowel signs) in alphabetic scripts as letters so they do not split words.
    char_classes[
        [
            code
            for code in range(0x2000)
            if unicodedata.category(chr(code)).startswith("M")
        ]
    ] = LOWER
    for char_class, members in (
        (SPACE, _WHITE_SPACE),
        (STOP, _SENTENCE_STOPS),
        (PUNCTUATION, _PROSE_PUNCTUATION),
    ):
        char_classes[list(map(ord, members))] = char_class
    return char_classes


@cache
def _lower_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    uppercase = np.flatnonzero(_kind_table() == UPPER)
    code_points[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]
    return code_points

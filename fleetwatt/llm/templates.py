"""Normalise texts to templates by replacing numbers, names and units with typed placeholders."""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetwatt.llm.text import (
    DIGIT,
    UPPER,
    CodePointBuffer,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    word_hashes,
)

# Token types. Types >= NUMBER are slots. Pronouns vary with names, so they share a placeholder but are not slots.
LITERAL, PRONOUN, NUMBER, NAME, UNIT = range(5)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half
"""

# Units of length, mass, volume, time, currency, etc. They are treated as units only when they follow a number.
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen pesos rupees
    percent degrees mph kph w kw kwh watts volts joules calories
"""

PRONOUNS = "he she they him her them his hers their theirs himself herself themselves"

# Common words that are capitalised only because they start a sentence. Other capitalised words are treated as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given how i if
    in is it its let now of on or question since so solve suppose that the then there these this those to we what when
    where which while who why with you
"""

WINDOWS_SCHEMA = "start long, hash long, verbatim boolean, slots array<long>"


class Tokens:
    """Case-insensitive alphanumeric tokens for a block of texts. A number such as 1,200.5 is a single token."""

    def __init__(self, texts: pa.Array):
        characters = CodePointBuffer(texts)
        in_token = characters.kinds >= DIGIT
        digit_positions = np.flatnonzero(characters.kinds == DIGIT)
        between_digits = digit_positions[:-1][np.diff(digit_positions) == 2] + 1
        in_token[
            between_digits[
                np.isin(characters.points[between_digits], [ord("."), ord(",")])
            ]
        ] = True
        self.spans = characters.runs(in_token)
        self.values = characters.hashes(self.spans)

        lexicon = _build_lexicon()
        first_char_class = characters.kinds[self.spans.starts]
        lexicon_indices = lexicon.index.get_indexer(self.values)
        fallback_types = np.select(
            [first_char_class == UPPER, first_char_class == DIGIT],
            [NAME, NUMBER],
            LITERAL,
        )
        self.types = np.where(
            lexicon_indices >= 0, lexicon.to_numpy()[lexicon_indices], fallback_types
        )
        after_number = np.append(False, self.types == NUMBER)
        after_number[self.spans.offsets] = False
        self.types[(self.types == UNIT) & ~after_number[:-1]] = LITERAL

    def windows(
        self,
        lengths: np.ndarray | int,
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> pa.Table:
        """Return each text's sliding windows of the given length, as ``WINDOWS_SCHEMA`` plus the text's ``row`` index.

        Each window is emitted verbatim, and also as a template if that differs and at most half its tokens are slots.
        A template's ``slots`` holds the hashes of the replaced tokens. ``hash_filter`` selects windows by hash.
        """
        counts = np.maximum(np.diff(self.spans.offsets) - lengths + 1, 0)
        starts = concat_ranges(self.spans.offsets[:-1], counts)
        ends = starts + np.repeat(np.broadcast_to(lengths, counts.shape), counts)
        is_slot = self.types >= NUMBER
        slot_offsets = lengths_to_offsets(is_slot)
        n_slots = slot_offsets[ends] - slot_offsets[starts]
        verbatim = span_hashes(self.values, starts, ends)
        template = span_hashes(
            np.where(self.types == LITERAL, self.values, self.types.astype(np.uint64)),
            starts,
            ends,
        )

        hashes = np.concatenate([verbatim, template]).view(np.int64)
        is_valid = np.concatenate(
            [
                np.ones(len(starts), bool),
                (template != verbatim) & (2 * n_slots <= ends - starts),
            ]
        )
        selected = np.flatnonzero(
            is_valid & hash_filter(hashes) if hash_filter else is_valid
        )
        is_template, window_indices = np.divmod(selected, max(len(starts), 1))
        selected_starts = starts[window_indices]
        n_slot_values = n_slots[window_indices] * is_template
        slot_values = self.values[is_slot].view(np.int64)[
            concat_ranges(slot_offsets[selected_starts], n_slot_values)
        ]
        rows = np.searchsorted(self.spans.offsets, selected_starts, "right") - 1
        return pa.table(
            {
                "row": rows,
                "start": selected_starts - self.spans.offsets[rows],
                "hash": hashes[selected],
                "verbatim": is_template == 0,
                "slots": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_slot_values), slot_values
                ),
            }
        )


def with_owner(
    windows: Sequence[pa.Table], block: pa.RecordBatch, id_col: str
) -> dict[str, pa.Array]:
    """Return the concatenated window columns, plus ``id_col`` from each window's source row in ``block``."""
    table = pa.concat_tables(windows)
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    return {**columns, id_col: block[id_col].take(columns["row"])}


@cache
def _build_lexicon() -> pd.Series:
    words_by_type = {
        NUMBER: NUMBER_WORDS,
        UNIT: UNIT_WORDS,
        PRONOUN: PRONOUNS,
        LITERAL: SENTENCE_OPENERS,
    }
    return pd.concat(
        pd.Series(token_type, word_hashes(words))
        for token_type, words in words_by_type.items()
    )

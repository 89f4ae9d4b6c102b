"""Replacing personal data by format-preserving pseudonyms.

A valid value is replaced by another valid value of its format, under a permutation that only the secret decides.
Equal values therefore stay equal across documents and runs, and different ones stay different, with no table of
replacements and no shuffle.
"""

import re
from bisect import bisect, insort
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetwatt.llm.feistel import Feistel
from fleetwatt.llm.pii_formats import FORMATS
from fleetwatt.llm.tasks import map_blocks

# Every format needs one of these within its line, so other texts and lines need no closer look.
_PII_PREFILTER_PATTERN = """[0-9@="'_]|AKIA"""


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Each row's ``doc_id`` and pseudonymised ``text``, with ``n_replaced`` and the ``spans`` of the pseudonyms.

    A span has a ``kind``, which is a format of ``pii_formats``, and the ``start`` and ``end`` of the pseudonym in the
    new text, in code points from 0. Look-alikes that fail validation stay, such as a card number with a wrong check
    digit. A null text stays null; it and any other text without personal data have no spans.
    Long texts are searched whole, and repeated rows and null ids each get a result.
    Other columns are ignored, and an empty table gives no rows.
    """
    cipher = Feistel(secret)

    def replace(block: pa.RecordBatch) -> dict:
        cued = pc.match_substring_regex(
            block["text"], _PII_PREFILTER_PATTERN
        ).to_pylist()
        texts = block["text"].to_pylist()
        spans = [[] for _ in cued]
        for row, text in enumerate(texts):
            if cued[row]:
                texts[row], spans[row] = _apply_replacements(
                    text, _find_replacements(text, cipher)
                )
        return {"text": texts, "n_replaced": list(map(len, spans)), "spans": spans}

    schema = "doc_id long, text string, n_replaced long, spans array<struct<kind: string, start: int, end: int>>"
    return map_blocks(docs.select("doc_id", "text"), replace, schema)


def depseudonymise(pseudonymised: DataFrame, secret: str) -> DataFrame:
    """The ``doc_id`` and original ``text`` of each row that ``pseudonymise`` made with the same secret."""
    cipher = Feistel(secret, backwards=True)
    formats = {permute.__name__: permute for permute in FORMATS}

    def originals(text: str, spans: list[dict]) -> Iterator[tuple[int, int, str, str]]:
        for kind, start, end in (span.values() for span in spans):
            yield start, end, kind, formats[kind](text[start:end], cipher)

    def restore(block: pa.RecordBatch) -> dict:
        rows = zip(block["text"].to_pylist(), block["spans"].to_pylist(), strict=True)
        return {
            "text": [
                _apply_replacements(text, originals(text, spans))[0] if spans else text
                for text, spans in rows
            ]
        }

    return map_blocks(
        pseudonymised.select("doc_id", "text", "spans"),
        restore,
        "doc_id long, text string",
    )


def _find_replacements(
    text: str, cipher: Feistel
) -> Iterator[tuple[int, int, str, str]]:
    """The start, end, kind and pseudonym of each valid value, in order."""
    line_start = 0
    for line in text.split("\n"):
        found: list[tuple[int, int, str, str]] = []
        for permute, pattern in (
            FORMATS.items() if re.search(_PII_PREFILTER_PATTERN, line) else ()
        ):
            for match in re.finditer(pattern, line):
                start, end = (line_start + place for place in match.span(1))
                before = bisect(found, (end,))
                if (not before or found[before - 1][1] <= start) and (
                    pseudonym := permute(match[1], cipher)
                ):
                    insort(found, (start, end, permute.__name__, pseudonym))
        yield from found
        line_start += len(line) + 1


def _apply_replacements(
    text: str, replacements: Iterator[tuple[int, int, str, str]]
) -> tuple[str, list[dict]]:
    pieces, spans, copied, written = [], [], 0, 0
    for start, end, kind, value in replacements:
        pieces += [text[copied:start], value]
        written += start - copied + len(value)
        spans.append({"kind": kind, "start": written - len(value), "end": written})
        copied = end
    return "".join([*pieces, text[copied:]]), spans

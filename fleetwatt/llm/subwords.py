"""Subword tokenization using a public byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# The vocabulary's pre-tokenization regex, minus its rules for whitespace runs, as words are joined by single spaces.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


@dataclass(frozen=True)
class Subwords:
    """A BPE tokenizer that embeds the contents of a ``.tiktoken`` rank file, so executors do not need the file."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Subwords":
        """Load a rank file, defaulting to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )

    @property
    def end(self) -> int:
        """The end-of-text token id, which is the first id after those in the rank file."""
        return _build_encoder(self.ranks)[0].n_vocab

    def spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, with a leading space, as token ids. Words must be non-empty and contain no spaces."""
        encoder, is_word_start = _build_encoder(self.ranks)
        ids = encoder.encode_to_numpy(
            " ".join(["", *words.to_pylist()]), disallowed_special=()
        )
        return pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_word_start[ids]), len(ids)),
            ids.astype(np.uint16),
        )


@cache
def _build_encoder(content: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    if len(ranks) > np.iinfo(np.uint16).max:
        raise ValueError("the vocabulary's ids must fit in 16 bits")
    is_word_start = np.zeros(len(ranks), bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    return (
        tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ),
        is_word_start,
    )

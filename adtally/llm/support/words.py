"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from adtally.llm.support.arrays import binary_array, lengths_to_offsets, flat_bytes

# Translation tables that normalize each byte and map every separator to a space.
PRESERVE_CASE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text `i` contains `distinct[codes[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array, translation_table: bytes) -> EncodedWords:
    """Normalize texts with `translation_table` and split on separators. Nulls yield no words."""
    data, text_offsets = flat_bytes(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )

"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linelake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    mix64,
    find_true_runs,
)
from linelake.llm.batches import binary_array, flatten_binary

SPACE = ord(" ")
_BYTES = bytes(range(256))
_WHITE_SPACE = b" \t\n\v\f\r"


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


# Translation tables for `split_words`. Non-ASCII bytes are always part of a word.
PRESERVE_CASE = _build_translation_table(_WHITE_SPACE, lower_case=False)
LOWER_CASE = _build_translation_table(_WHITE_SPACE, lower_case=True)
LETTERS_AND_DIGITS = _build_translation_table(
    bytes(code for code in _BYTES[:128] if not chr(code).isalnum()), lower_case=True
)
LETTERS = _build_translation_table(
    bytes(code for code in _BYTES[:128] if not chr(code).isalpha()), lower_case=True
)
LINES = bytes.maketrans(b" \n", b"\n ")


class Words(NamedTuple):
    """The words of a batch of texts, stored in a flat buffer.

    `data` holds every word followed by one space, and `offsets` holds their byte offsets.
    Text i contains the words from `bounds[i]` up to, but excluding, `bounds[i + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def array(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return binary_array(self.data, self.offsets)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words with their trailing spaces."""
        encoded = self.array().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        lengths = np.diff(self.offsets) - 1
        block_counts = (lengths + 7) >> 3
        block_offsets = concat_ranges(0, block_counts) << 3
        blocks = sliding_uint64(self.data)[
            np.repeat(self.offsets[:-1], block_counts) + block_offsets
        ]
        remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
        blocks <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        blocks += (remaining_bytes + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
        return np.add.reduceat(mix64(blocks), lengths_to_offsets(block_counts)[:-1])

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each [start, end) range, joined by spaces."""
        view = memoryview(self.data)
        byte_starts = self.offsets[starts]
        byte_ends = self.offsets[ends] - 1
        return pa.array(
            [
                view[start : max(start, end)]
                for start, end in zip(byte_starts, byte_ends)
            ],
            pa.large_binary(),
        )


def split_words(texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> Words:
    data, text_bounds = _translate_and_delimit(texts, translation_table)
    keep_mask = data != SPACE
    starts, ends = find_true_runs(keep_mask)
    keep_mask[ends] = True
    return Words(
        data[keep_mask],
        lengths_to_offsets(ends - starts + 1),
        np.searchsorted(starts, text_bounds),
    )


def find_word_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte offset in `flatten_binary(texts)` and the word indices that delimit each text."""
    data, text_bounds = _translate_and_delimit(texts, PRESERVE_CASE)
    starts, _ = find_true_runs(data != SPACE)
    bounds = np.searchsorted(starts, text_bounds)
    return starts - np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds


def _translate_and_delimit(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes with a space appended to each text, and the offsets that delimit each text."""
    data, bounds = flatten_binary(texts)
    translated = (
        np.insert(data, bounds[1:], translation_table.index(SPACE))
        .tobytes()
        .translate(translation_table)
    )
    return np.frombuffer(translated, np.uint8), bounds + np.arange(len(bounds))

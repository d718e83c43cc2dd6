"""Structural text features that measure how closely a text resembles prose, regardless of language or topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from linelake.llm.arrays import run_start_mask, list_sums, parent_indices
from linelake.llm.batches import flatten_binary
from linelake.llm.words import LINES, LOWER_CASE, Words, split_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if code in members
        ),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
# Minimum length, in bytes, of each word class.
_WORD_CLASSES = {
    "single_bytes": 1,
    "short_words": 2,
    "medium_words": 5,
    "long_words": 10,
    "very_long_words": 25,
}

FEATURES = (
    *_BYTE_CLASSES,
    "symbols",
    *_WORD_CLASSES,
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
    "evidence",
)
# Text length, in bytes, at which the `evidence` weight is 0.5.
_HALF_EVIDENCE = 128


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute `FEATURES` over each full text: fractions in [0, 1], followed by a length-based confidence weight."""
    data, bounds = flatten_binary(texts)
    words = split_words(texts, LOWER_CASE)
    lines = split_words(texts, LINES)
    word_classes = (
        np.searchsorted(
            list(_WORD_CLASSES.values()), np.diff(words.offsets) - 1, "right"
        )
        - 1
    )
    hashes = words.hashes()
    text_idx = parent_indices(words.counts)
    prev_hashes = np.where(run_start_mask(text_idx), np.uint64(0), np.roll(hashes, 1))
    return np.column_stack(
        [
            _class_fractions(
                np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8),
                len(_BYTE_CLASSES) + 1,
                bounds,
            ),
            _class_fractions(word_classes, len(_WORD_CLASSES), words.bounds),
            list_sums(hashes == prev_hashes, words.bounds)
            / np.maximum(words.counts, 1),
            _duplicate_fraction(hashes + 3 * prev_hashes, words),
            _duplicate_fraction(lines.hashes(), lines),
            np.diff(bounds) / (np.diff(bounds) + _HALF_EVIDENCE),
        ]
    )


def _class_fractions(
    class_ids: np.ndarray, num_classes: int, bounds: np.ndarray
) -> np.ndarray:
    lengths = np.diff(bounds)
    class_counts = np.bincount(
        np.repeat(num_classes * np.arange(len(lengths)), lengths) + class_ids,
        minlength=num_classes * len(lengths),
    )
    return class_counts.reshape(-1, num_classes) / np.maximum(lengths, 1)[:, None]


def _duplicate_fraction(hashes: np.ndarray, segments: Words) -> np.ndarray:
    """Return the fraction of each text's segments (words or lines) whose hash occurs earlier in that text."""
    keys = np.sort(
        parent_indices(segments.counts) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    return list_sums(~run_start_mask(keys), segments.bounds) / np.maximum(
        segments.counts, 1
    )

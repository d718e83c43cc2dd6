"""A subword segmentation lattice with the forward-backward algorithm in log space.

Each word is represented by its bytes with a leading space. The lattice has a node at every byte
boundary and an edge for each occurrence of a piece. Computation is vectorized across a batch of words.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from linelake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
)
from linelake.llm.batches import flatten_binary
from linelake.llm.words import SPACE


class Trie(NamedTuple):
    """A byte-level trie of subword pieces.

    `steps[i]` is the transition into node i + 1, encoded as 256 * parent + byte. `pieces[i]` is the
    id of the piece ending at that node, or -1 if there is none.
    """

    steps: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Trie:
        transitions, terminal_indices = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_indices.append(node - 1)
        piece_ids = np.full(len(transitions), -1)
        piece_ids[terminal_indices] = np.arange(len(terminal_indices))
        return cls(pd.Index(list(transitions)), piece_ids)


class Lattice:
    """The segmentation lattice for a batch of words. Every byte must be a piece, so that each word has a path."""

    def __init__(self, words: pa.Array, trie: Trie, log_weights: np.ndarray) -> None:
        data, bounds = flatten_binary(words)
        data = np.insert(data, bounds[:-1], SPACE)
        lengths = np.diff(bounds) + 1
        word_idx = parent_indices(lengths)
        offset = concat_ranges(0, lengths)
        start, size, piece_ids = _find_piece_matches(
            data, lengths[word_idx] - offset, trie
        )
        # Edges with the same size and offset within their words share no nodes, so they form one vectorized step.
        step_key = offset[start] * (size.max() + 1) + size
        order = np.argsort(
            step_key.astype(np.min_scalar_type(step_key.max())), kind="stable"
        )
        start, size = start[order], size[order]
        self._steps = [
            slice(*span)
            for span in pairwise(
                [*np.flatnonzero(run_start_mask(step_key[order])), len(order)]
            )
        ]
        self._word = word_idx[start]
        self._piece = piece_ids[order]
        self._pieces = len(log_weights)
        self._source, self._target = start + self._word, start + self._word + size
        self._weight = log_weights[self._piece]
        self._node_bounds = lengths_to_offsets(lengths + 1)

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's total weight over all its segmentations."""
        return self._forward()[self._node_bounds[1:] - 1]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by `word_counts`."""
        forward = self._forward()
        backward = self._sweep(
            self._node_bounds[1:] - 1, self._steps[::-1], self._target, self._source
        )
        marginals = backward[self._node_bounds[:-1]]
        posteriors = np.exp(
            forward[self._source]
            + self._weight
            + backward[self._target]
            - marginals[self._word]
        )
        return np.bincount(
            self._piece, posteriors * word_counts[self._word], self._pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._node_bounds[:-1], self._steps, self._source, self._target
        )

    def _sweep(
        self,
        start_nodes: np.ndarray,
        steps: list[slice],
        source: np.ndarray,
        target: np.ndarray,
    ) -> np.ndarray:
        log_sums = np.full(self._node_bounds[-1], -np.inf)
        log_sums[start_nodes] = 0
        for step in steps:
            log_sums[target[step]] = np.logaddexp(
                log_sums[target[step]], log_sums[source[step]] + self._weight[step]
            )
        return log_sums


def _find_piece_matches(
    data: np.ndarray, remaining_bytes: np.ndarray, trie: Trie
) -> list[np.ndarray]:
    """Return the start, size and id of every piece occurrence in `data`.

    `remaining_bytes` is the number of bytes from each position to the end of its word.
    """
    start = np.arange(len(data))
    node = np.zeros(len(data), np.int64)
    matches = []
    while len(start):
        size = len(matches) + 1
        transition = trie.steps.get_indexer(node << 8 | data[start + size - 1])
        start = start[transition >= 0]
        transition = transition[transition >= 0]
        match_idx = np.flatnonzero(trie.pieces[transition] >= 0)
        matches.append(
            (
                start[match_idx],
                np.full(len(match_idx), size),
                trie.pieces[transition[match_idx]],
            )
        )
        can_extend = remaining_bytes[start] > size
        start = start[can_extend]
        node = transition[can_extend] + 1
    return [np.concatenate(column) for column in zip(*matches)]

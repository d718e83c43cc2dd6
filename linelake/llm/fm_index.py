"""A word-level FM-index that each task builds for its shard. Search is vectorized across all query texts."""

from __future__ import annotations

import numpy as np

from linelake.llm.arrays import lengths_to_offsets, run_start_mask

# Terminates every indexed text. In a query text it represents any out-of-vocabulary symbol.
SEPARATOR = 0
_LEAF = -1


class WaveletTree:
    """A wavelet tree that answers rank queries on a sequence, using space close to its entropy.

    Each node splits its symbol range into halves of similar frequency, so common symbols have short paths.
    All nodes share one packed bit vector, with a cumulative popcount before each 64-bit word.
    """

    def __init__(self, symbols: np.ndarray, cum_counts: np.ndarray) -> None:
        """Build the tree for an alphabet of at least two symbols.

        `cum_counts[s]` is the number of symbols less than s, and the last entry is the total.
        """
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        num_nodes = 1
        while len(low):
            size = cum_counts[high] - cum_counts[low]
            split = np.clip(
                np.searchsorted(cum_counts, cum_counts[low] + size // 2),
                low + 1,
                high - 1,
            )
            goes_right = symbols >= np.repeat(split, size)
            # The next level stores all left children first, then all right children.
            symbols = np.concatenate([symbols[~goes_right], symbols[goes_right]])
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]
            bits.append(goes_right)
            sizes.append(size)
            splits.append(split)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T
            )
            num_nodes += len(low)

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._starts = lengths_to_offsets(np.concatenate(sizes))[:-1]
        self._ones_before_node = self._ones_before(self._starts)

    @property
    def size_in_bits(self) -> int:
        return 64 * len(self._words)

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in the column `ends[:, i]`."""
        ranks = np.empty_like(ends)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            goes_right = symbols >= self._splits[node]
            ones = (
                self._ones_before(self._starts[node] + ends)
                - self._ones_before_node[node]
            )
            ends = np.where(goes_right, ones, ends - ones)
            node = self._children[2 * node + goes_right]
            if node.min() == _LEAF:
                done = np.flatnonzero(node == _LEAF)
                active = np.flatnonzero(node != _LEAF)
                ranks[:, query_ids[done]] = ends.take(done, axis=1)
                query_ids = query_ids[active]
                node = node[active]
                symbols = symbols[active]
                ends = ends.take(active, axis=1)
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = ~(-1 << (positions & 63))
        return self._ones_before_word[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask.view(np.uint64)
        )


class FMIndex:
    """An index over texts of positive symbols, stored as the wavelet tree of their Burrows-Wheeler transform.

    A *row* is a suffix's position in sorted order. Neither the texts nor their suffix array are stored.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        owner_ids: np.ndarray,
        min_length: int,
    ) -> None:
        """Build the index. `owner_ids` has one id per text. At least one text must be non-empty."""
        sequence = np.insert(symbols, bounds[1:], SEPARATOR)
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(sequence)
        self._firsts = lengths_to_offsets(np.bincount(sequence))
        self._preceding = WaveletTree(sequence[suffix_array - 1], self._firsts)
        self._enclosing = np.stack(
            [
                _find_nearest_smaller(self._shared, -1),
                _find_nearest_smaller(self._shared, 1),
            ]
        )
        self._enclosing[:, 0] = 0, len(sequence)
        self._class_starts = np.flatnonzero(self._shared[:-1] < min_length)
        row_owner_ids = np.repeat(owner_ids, np.diff(bounds) + 1)[suffix_array]
        self._class_owners = np.minimum.reduceat(row_owner_ids, self._class_starts)

    def least_owner(self, rows: np.ndarray) -> np.ndarray:
        """Return the minimum owner id among the texts that contain each row's first `min_length` symbols."""
        return self._class_owners[
            np.searchsorted(self._class_starts, rows, "right") - 1
        ]

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, and a matching row.

        Backward search extends a match to the left. On a mismatch, the match is truncated on the
        right to its parent LCP interval, and the symbol is retried (Ohlebusch, Gog and Kügel,
        "Computing matching statistics and maximal exact matches on compressed full-text indexes", 2010).
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int64)
        pos, text_start = bounds[1:] - 1, bounds[:-1]
        length = np.zeros_like(pos)
        interval = self._enclosing.take(np.zeros_like(pos), axis=1).astype(np.int64)
        while len(active := np.flatnonzero(pos >= text_start)):
            pos = pos[active]
            text_start = text_start[active]
            length = length[active]
            interval = interval.take(active, axis=1)
            symbol = symbols[pos]
            extended = self._firsts[symbol] + self._preceding.rank(symbol, interval)
            is_known = symbol != SEPARATOR
            can_extend = is_known & (extended[0] < extended[1])
            should_retry = is_known & ~can_extend & (length > 0)
            start_lcp, end_lcp = self._shared[interval]
            boundary = np.where(
                should_retry, np.where(start_lcp >= end_lcp, *interval), 0
            )
            interval = np.where(
                can_extend, extended, self._enclosing.take(boundary, axis=1)
            )
            length = np.where(
                can_extend, length + 1, np.maximum(self._shared[boundary], 0)
            )
            lengths[pos], rows[pos] = length, interval[0]
            pos = pos - ~should_retry
        return lengths, rows


def _build_suffix_and_lcp_arrays(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Separators compare as distinct, so no common prefix crosses one. The LCP array has a -1 sentinel
    at the first row and one past the last.
    """
    size = len(sequence)
    is_separator = sequence == SEPARATOR
    keys = np.where(is_separator, np.arange(size), size + sequence)
    rank_levels = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))
        if ranks[suffix_array[-1]] == size:
            break
        step = 1 << len(rank_levels)
        rank_levels.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-step] |= ranks[step:]

    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) * np.int32(1 << level)
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _find_nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of the nearest smaller value in `direction` for each interior position.

    The first and last values must be smaller than all interior values.
    """
    nearest = np.arange(len(values), dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    nearest[pending] += direction
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest

"""A positional inverted index, partitioned by document, with phrase and proximity search.

Each row of the index is a *segment*: a batch of documents, their distinct terms, and a posting list
of positions for each term. Phrases never span documents, so segments are searched independently.
Neither indexing nor searching shuffles postings, and frequent terms cause no task skew.

Terms are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    inline,
    octet_length,
    pmod,
    xxhash64,
)

from linelake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_by_weight,
)
from linelake.llm.batches import (
    Batches,
    Columns,
    binary_array,
    flatten_binary,
    map_batches,
    map_chunks,
    numbers,
    lookup_indices,
)
from linelake.llm.corpus import get_texts_by_id
from linelake.llm.words import LETTERS_AND_DIGITS, SPACE, split_words
from linelake.sources.storage import materialize

_SEGMENT_SCHEMA = "doc_ids array<bigint>, doc_words array<int>, terms binary, frequencies binary, gaps binary"
_MATCH_SCHEMA = "doc_id bigint, item_id string, start int, end int"
# Segments are large rows, so use small row groups to limit memory usage on write and read.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Maximum number of windows and of candidate positions that a task processes per batch.
_WINDOWS_AT_ONCE = 1 << 16
_CANDIDATES_AT_ONCE = 1 << 20


def write_index(docs: DataFrame, path: str, segment_bytes: int = 1 << 20) -> DataFrame:
    """Index all documents, write the index to a new `path` and return it. Reload it with `spark.read.parquet`.

    A null text has no terms. A text longer than `segment_bytes` produces an oversized segment. Null and
    duplicate ids are handled as in `deduplicate_by_id`, and empty input produces an empty index.
    """
    return materialize(
        map_chunks(
            get_texts_by_id(docs), _build_segment, _SEGMENT_SCHEMA, segment_bytes
        ),
        path,
        **_PARQUET_OPTIONS,
    )


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return `doc_id` and `n_words` for every indexed document, without reading any postings."""
    lengths = index.select(inline(arrays_zip("doc_ids", "doc_words")))
    return lengths.select(
        col("doc_ids").alias("doc_id"), col("doc_words").cast("bigint").alias("n_words")
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Search for the items' phrases and return `doc_id`, `item_id` as a string, and the word span [`start`, `end`).

    The phrases of an item (`item_id`, `text`) are its sliding windows of `window` terms; a shorter item
    is a single phrase, and an item without terms has none. `slop` is the total number of extra words
    allowed between a phrase's terms, and the shortest match from each start is used. Overlapping
    matches of the same item are merged. To support any number of items, they are broadcast in blocks
    of about `block_bytes`, with one index scan per block.
    """
    spark = index.sparkSession
    items = (
        items.filter(col("text").isNotNull())
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()[0] or 0
    ) // block_bytes + 1
    items = materialize(items) if num_blocks > 1 else items
    match_dfs = []
    for block in range(num_blocks):
        items_bc = spark.sparkContext.broadcast(
            items.filter(pmod(xxhash64(*items), num_blocks) == block).toArrow()
        )
        search = partial(_search_segments, items=items_bc, window=window, slop=slop)
        match_dfs.append(materialize(map_batches(index, search, _MATCH_SCHEMA)))
        items_bc.destroy()
    return reduce(DataFrame.union, match_dfs)


def _build_segment(docs: pa.RecordBatch) -> Columns:
    """Build one segment row. Positions are segment-relative, sorted by term and delta-encoded with wraparound."""
    words = split_words(docs["text"], LETTERS_AND_DIGITS)
    codes, terms = words.encoded()
    positions = np.sort(codes << 32 | np.arange(len(codes))).astype(np.uint32)
    frequencies = np.bincount(codes)
    gaps = np.diff(positions, prepend=np.uint32(0))
    row = (
        numbers(docs["doc_id"]),
        words.counts.tolist(),
        flatten_binary(terms)[0].tobytes(),
        _pack_byte_planes(frequencies),
        _pack_byte_planes(gaps),
    )
    return [[value] for value in row]


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes, least significant first. The high planes compress very well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def _unpack_byte_planes(packed: pa.BinaryScalar) -> np.ndarray:
    return (
        np.stack(np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )


class _Phrases(NamedTuple):
    """Phrase i belongs to row `items[i]` and spans `lengths[i]` of the flattened item terms, from `starts[i]`."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> _Phrases:
        return _Phrases(*(column[chosen] for column in self))


class _Segment:
    """A decoded index row. Postings are stored as one sorted array of packed (term id, position) keys."""

    def __init__(self, row: pa.StructScalar) -> None:
        term_bytes = np.frombuffer(row["terms"].as_buffer(), np.uint8)
        self.terms = binary_array(
            term_bytes, np.append(0, np.flatnonzero(term_bytes == SPACE) + 1)
        )
        self.doc_ids = numbers(row["doc_ids"].values)
        self.doc_bounds = lengths_to_offsets(numbers(row["doc_words"].values))
        self._frequencies = _unpack_byte_planes(row["frequencies"]).astype(np.int64)
        self._list_bounds = lengths_to_offsets(self._frequencies)
        keys = parent_indices(self._frequencies) << 32 | np.cumsum(
            _unpack_byte_planes(row["gaps"]), dtype=np.uint32
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def matches(
        self, term_ids: np.ndarray, phrases: _Phrases, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield (item, start, end) arrays. `term_ids` has each item term's id in this segment, or -1 if missing."""
        cum_missing = lengths_to_offsets(term_ids < 0)
        candidates = phrases.take(
            cum_missing[phrases.starts + phrases.lengths] == cum_missing[phrases.starts]
        )
        for batch_start in range(0, len(candidates.items), _WINDOWS_AT_ONCE):
            items, starts, lengths = candidates.take(
                slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            )
            # Pad short phrases by repeating their last offset, which adds no constraint.
            offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
            phrase_terms = term_ids[starts[:, None] + offsets].astype(np.int64)
            for chunk in split_by_weight(
                self._frequencies[phrase_terms].min(axis=1) * (slop + 1),
                _CANDIDATES_AT_ONCE,
            ):
                phrase_idx, start = self._intersect(
                    phrase_terms[chunk], offsets[chunk], slop
                )
                end = self._ends(
                    phrase_terms[chunk],
                    phrase_idx,
                    start,
                    lengths[chunk][phrase_idx],
                    slop,
                )
                in_bounds = end <= np.minimum(
                    start + lengths[chunk][phrase_idx] + slop,
                    self.doc_bounds[self.doc_at(start) + 1],
                )
                yield np.stack([items[chunk][phrase_idx], start, end])[:, in_bounds]

    def _intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect offset-adjusted posting lists, rarest term first. Return phrase indices and candidate starts."""
        frequency_order = np.argsort(self._frequencies[term_ids], axis=1)
        term_ids, offsets = (
            np.take_along_axis(matrix, frequency_order, axis=1).T
            for matrix in (term_ids, offsets)
        )
        counts = self._frequencies[term_ids[0]]
        max_start = (
            self._keys[concat_ranges(self._list_bounds[term_ids[0]], counts)]
            & 0xFFFFFFFF
        ) - np.repeat(offsets[0], counts)
        phrase_idx = parent_indices(counts * (slop + 1))
        start = (max_start[:, None] - np.arange(slop + 1)).ravel()
        for term_id, offset in zip(term_ids, offsets):
            max_distance = np.where(offset[phrase_idx] > 0, slop, 0)
            is_match = (start >= 0) & (
                self._distance_to(term_id[phrase_idx], start + offset[phrase_idx])
                <= max_distance
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        return phrase_idx, start

    def _ends(
        self,
        term_ids: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        lengths: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Return each match's end position, greedily taking every term's first occurrence after the previous term."""
        if not slop:
            return start + lengths
        end = start
        for offset, term_id in enumerate(term_ids.T):
            end = np.where(
                offset < lengths,
                end
                + np.minimum(self._distance_to(term_id[phrase_idx], end), slop + 1)
                + 1,
                end,
            )
        return end

    def _distance_to(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence, or more than any segment's length if there is none."""
        keys = (term_ids << 32) + positions
        return self._keys[np.searchsorted(self._keys, keys)] - keys


def _search_segments(
    batches: Batches, items: Broadcast[pa.Table], window: int, slop: int
) -> Iterator[Columns]:
    item_ids, texts = (column.combine_chunks() for column in items.value.columns)
    words = split_words(texts, LETTERS_AND_DIGITS)
    (codes, terms), lengths = words.encoded(), np.clip(words.counts, 1, window)
    phrase_counts = words.counts - lengths + 1
    phrases = _Phrases(
        parent_indices(phrase_counts),
        concat_ranges(words.bounds[:-1], phrase_counts),
        np.repeat(lengths, phrase_counts),
    )
    for batch in batches:
        for segment in map(_Segment, batch.to_struct_array()):
            matches = np.zeros((3, 0), np.int64)
            for new_matches in segment.matches(
                lookup_indices(terms, segment.terms)[codes], phrases, slop
            ):
                matches = _merge_matches(np.hstack([matches, new_matches]))
            doc_idx = segment.doc_at(matches[1])
            yield segment.doc_ids[doc_idx], item_ids.take(matches[0]), *(
                matches[1:] - segment.doc_bounds[doc_idx]
            )


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    item, start, end = matches[:, np.lexsort(matches[1::-1])]
    running_max_end = np.maximum.accumulate(item << 32 | end)
    group_starts = np.flatnonzero(
        (item << 32 | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )

"""Exact substring deduplication: remove passages that occur in an earlier document, using an FM-index per shard.

A *window* is `min_words` consecutive words. Querying every shard's index with every document would
take quadratic time, so each snippet is routed only to the shard that can contain a match:

1. A window's *anchor* (minimizer) is the minimum hash of its word n-grams. Equal windows have equal
   anchors, and adjacent windows usually share one. An anchor's *home* is the document with the
   smallest id that contains it.
2. Each shard indexes the text around its home documents' anchors and is queried with the text around
   the same anchors in other documents. A span is reported where the matching statistics reach
   `min_words` in an earlier document. The home snippet of a frequent anchor is replicated across shards.
3. Windows missing from their home document can still match each other. They go through another pass,
   anchored by the hash of the whole window, until none remain; only a hash collision causes a third pass.

Hashes are used only for routing. Every match is verified word by word in an index, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linelake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    list_sums,
    parent_indices,
    concat_ranges,
    mix64,
    rolling_hashes,
    sliding_reduce,
)
from linelake.llm.batches import (
    Batches,
    Columns,
    binary_array,
    flatten_binary,
    iter_chunks,
    flatten_struct_lists,
    map_batches,
    map_chunks,
    numbers,
    lookup_indices,
)
from linelake.llm.corpus import get_texts_by_id
from linelake.llm.fm_index import FMIndex
from linelake.llm.words import split_words, find_word_offsets
from linelake.operators.joins import broadcast_if_small, null_safe_join
from linelake.sources.storage import materialize, scratch_tables

# Target size of a shard, counting both indexed text and query text.
_SHARD_BYTES = 4 << 20
# Maximum windows per snippet, which bounds the number of steps in a search.
_STRETCH_WINDOWS = 512
# Long home documents are split across shards in sections of this many words.
_SECTION_WORDS = 4096
# Home snippets are replicated so that each replica serves at most about this many queries.
_VISITORS = 64

_ANCHOR_SCHEMA = (
    "doc_id bigint, start int, anchor bigint, first int, windows int, is_new boolean"
)
_SNIPPET_SCHEMA = "route bigint, copies int, is_home boolean, is_contested boolean, doc_id bigint, start int, text string"
_SEARCH_RESULT_SCHEMA = "doc_id bigint, start int, end int, text string"


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, `n_removed`, and `text` with duplicate spans removed.

    Each word is removed together with its trailing whitespace; all other bytes are preserved. Null
    text becomes an empty string. See `find_duplicate_spans` for matching rules and input handling.
    """
    texts = get_texts_by_id(docs)
    spans = _find_spans(texts, min_words)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(
        broadcast_if_small(spans_by_doc, measured=spans), "doc_id", "left"
    )
    return map_chunks(
        texts_with_spans,
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def find_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) covering every window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. Spans are end-exclusive
    and may overlap. Repeats within a document are ignored. Null, empty and short texts have no
    windows, and long texts are searched in full. Null and duplicate ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input produces an empty result.
    """
    return _find_spans(get_texts_by_id(docs), min_words)


def _find_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Search until no pieces remain. A *piece* is text with unresolved windows, plus its word offset in the document."""
    spark = texts.sparkSession
    pieces = texts.withColumn("start", lit(0))
    anchor_words = max(min_words // 3, 1)
    spans_by_pass = []
    with scratch_tables(spark, "repeats") as save:
        while not spans_by_pass or not pieces.isEmpty():
            find_anchors = partial(
                _select_anchors,
                min_words=min_words,
                anchor_words=anchor_words,
                seed=len(spans_by_pass),
            )
            with scratch_tables(spark, "anchors") as save_anchors:
                shards = _build_shards(
                    pieces,
                    save_anchors(map_chunks(pieces, find_anchors, _ANCHOR_SCHEMA)),
                    min_words,
                )
                results = save(
                    map_batches(
                        shards,
                        partial(_search_shards, min_words=min_words),
                        _SEARCH_RESULT_SCHEMA,
                    )
                )
            spans_by_pass.append(results.filter(col("text").isNull()).drop("text"))
            pieces, anchor_words = (
                results.filter(col("text").isNotNull()).drop("end"),
                min_words,
            )
        return materialize(reduce(DataFrame.union, spans_by_pass))


def _build_shards(pieces: DataFrame, anchors: DataFrame, min_words: int) -> DataFrame:
    """Partition the snippets around anchors shared between documents by route, sorting home snippets before queries."""
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("home"),
        F.max("doc_id").alias("last"),
        F.min(col("start") + col("first")).alias("position"),
        count_if("is_new").alias("holders"),
    )
    # Round up to a power of four so adjacent anchors usually get the same count and merge into one snippet.
    num_replicas = F.pow(4, ceil(log(4.0, ceil(col("holders") / _VISITORS))))
    routes = anchor_stats.filter(col("home") < col("last")).select(
        "anchor",
        "home",
        xxhash64("home", floor(col("position") / _SECTION_WORDS)).alias("route"),
        least(num_replicas, lit(num_partitions)).cast("int").alias("copies"),
        (col("holders") > 2).alias("is_contested"),
    )
    run = struct(
        "first",
        "windows",
        "route",
        "copies",
        col("doc_id") == col("home"),
        "is_contested",
    )
    runs = null_safe_join(anchors, routes, ["anchor"], "inner").groupBy(
        "doc_id", "start"
    )
    routed = pieces.join(
        runs.agg(sort_array(collect_list(run)).alias("runs")), ["doc_id", "start"]
    )
    snippets = map_chunks(
        routed, partial(_extract_snippets, min_words=min_words), _SNIPPET_SCHEMA
    )

    all_salts = sequence(lit(0), col("copies") - 1)
    query_salt = array(pmod(F.hash("doc_id"), "copies"))
    replicated = snippets.withColumn(
        "copy", explode(when(col("is_home"), all_salts).otherwise(query_salt))
    )
    salted = replicated.withColumn("route", xxhash64("route", "copy")).drop(
        "copy", "copies"
    )
    return salted.repartition("route").sortWithinPartitions("route", desc("is_home"))


def _select_anchors(
    pieces: pa.RecordBatch, min_words: int, anchor_words: int, seed: int
) -> Columns:
    """Return one row per run of windows with the same anchor. `is_new` flags one run per document and anchor."""
    words = split_words(pieces["text"])
    min_hashes = sliding_reduce(
        rolling_hashes(words.hashes(seed), anchor_words),
        min_words - anchor_words + 1,
        np.minimum,
    )
    window_counts = np.maximum(words.counts - min_words + 1, 0)
    piece_idx = parent_indices(window_counts)
    window_idx = concat_ranges(0, window_counts)
    anchor = min_hashes[concat_ranges(words.bounds[:-1], window_counts)]
    run_starts = np.flatnonzero(
        run_start_mask(anchor) | (window_idx % _STRETCH_WINDOWS == 0)
    )
    doc_id, start = (
        numbers(pieces[name])[piece_idx[run_starts]] for name in ("doc_id", "start")
    )
    is_new = np.zeros(len(run_starts), bool)
    order = np.argsort(anchor[run_starts] ^ mix64(doc_id.view(np.uint64)))
    is_new[order] = run_start_mask(anchor[run_starts][order], doc_id[order])
    return (
        doc_id,
        start,
        anchor[run_starts].view(np.int64),
        window_idx[run_starts],
        np.diff(run_starts, append=len(anchor)),
        is_new,
    )


def _extract_snippets(pieces: pa.RecordBatch, min_words: int) -> Columns:
    """Extract the text of each piece's runs, merging adjacent runs that share a route."""
    words = split_words(pieces["text"])
    (
        piece_idx,
        first_window,
        window_counts,
        route,
        num_replicas,
        is_home,
        is_contested,
    ) = flatten_struct_lists(pieces["runs"])
    skipped_windows = first_window - lengths_to_offsets(window_counts)[:-1]
    group_starts = np.flatnonzero(
        run_start_mask(
            piece_idx,
            skipped_windows,
            first_window // _STRETCH_WINDOWS,
            route,
            num_replicas,
            is_home,
        )
    )
    piece_idx = piece_idx[group_starts]
    first_window = first_window[group_starts]
    word_starts = words.bounds[piece_idx] + first_window
    return (
        route[group_starts],
        num_replicas[group_starts],
        is_home[group_starts],
        np.logical_or.reduceat(is_contested, group_starts),
        numbers(pieces["doc_id"])[piece_idx],
        numbers(pieces["start"])[piece_idx] + first_window,
        words.passages(
            word_starts,
            word_starts + np.add.reduceat(window_counts, group_starts) + min_words - 1,
        ),
    )


def _search_shards(batches: Batches, min_words: int) -> Iterator[Columns]:
    """Search each chunk as a shard. Home snippets of its last route are reindexed for queries in the next chunk."""
    carryover = []
    for chunk in iter_chunks(batches, _SHARD_BYTES):
        is_home = numbers(chunk["is_home"])
        home_snippets = pa.concat_batches([*carryover, chunk.filter(is_home)])
        carryover = [
            home_snippets.filter(
                numbers(home_snippets["route"]) == chunk["route"][-1].as_py()
            )
        ]
        if not is_home.all():
            yield from _probe_index(home_snippets, chunk.filter(~is_home), min_words)


def _probe_index(
    home_snippets: pa.RecordBatch, queries: pa.RecordBatch, min_words: int
) -> Iterator[Columns]:
    """Index the home snippets and yield the queries' duplicate spans (null text), then unresolved spans (with text)."""
    home_words = split_words(home_snippets["text"])
    query_words = split_words(queries["text"])
    codes, vocabulary = home_words.encoded()
    index = FMIndex(
        codes + 1, home_words.bounds, numbers(home_snippets["doc_id"]), min_words
    )
    match_lengths, match_rows = index.matching_statistics(
        lookup_indices(query_words.array(), vocabulary) + 1, query_words.bounds
    )

    query_idx = parent_indices(query_words.counts)
    doc_ids = numbers(queries["doc_id"])
    is_duplicate = match_lengths >= min_words
    is_duplicate[is_duplicate] = (
        index.least_owner(match_rows[is_duplicate]) < doc_ids[query_idx[is_duplicate]]
    )
    is_window_start = (
        np.arange(len(query_idx)) + min_words <= query_words.bounds[1:][query_idx]
    )
    # Unless a third document shares the anchor, a window missing from the home document cannot occur elsewhere.
    is_unresolved = (
        is_window_start & ~is_duplicate & numbers(queries["is_contested"])[query_idx]
    )
    doc_offsets = numbers(queries["start"]) - query_words.bounds[:-1]
    for mask in (is_duplicate, is_unresolved):
        run_starts = np.flatnonzero(run_start_mask(query_idx, mask))
        starts = run_starts[mask[run_starts]]
        ends = np.append(run_starts[1:], len(mask))[mask[run_starts]] + min_words - 1
        span_query_idx = query_idx[starts]
        text = (
            pa.nulls(len(starts))
            if mask is is_duplicate
            else query_words.passages(starts, ends)
        )
        yield doc_ids[span_query_idx], starts + doc_offsets[
            span_query_idx
        ], ends + doc_offsets[span_query_idx], text


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    (data, text_bounds), (word_offsets, word_bounds) = flatten_binary(
        docs["text"]
    ), find_word_offsets(docs["text"])
    doc_idx, start, end = flatten_struct_lists(docs["spans"])
    start_counts, end_counts = (
        np.bincount(word_bounds[doc_idx] + endpoint, minlength=len(word_offsets) + 1)
        for endpoint in (start, end)
    )
    is_removed_word = np.cumsum(start_counts - end_counts)[:-1] > 0
    # Segment each text into its leading whitespace (always kept), then each word with its trailing whitespace.
    segment_lengths = np.diff(
        np.insert(word_offsets, word_bounds[:-1], text_bounds[:-1]), append=len(data)
    )
    is_removed_byte = np.repeat(
        np.insert(is_removed_word, word_bounds[:-1], False), segment_lengths
    )
    deduplicated_texts = binary_array(
        data[~is_removed_byte],
        text_bounds - lengths_to_offsets(list_sums(is_removed_byte, text_bounds)),
    )
    return (
        docs["doc_id"],
        np.diff(word_bounds),
        list_sums(is_removed_word, word_bounds),
        deduplicated_texts,
    )

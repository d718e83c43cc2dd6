"""Near-duplicate detection with b-bit MinHash, without materializing the pairs in an LSH bucket.

1. Compute each document's packed signature and band keys, then deduplicate identical word sequences.
2. The document with the smallest id in a bucket is its *leader*. Buckets with the same leader form a *group*,
   so a text is shuffled once per leader rather than once per band, and every candidate pair shares a group.
3. A task processes a group's documents as one *tile*. It estimates similarity by popcount, verifies
   likely matches on the full shingle sets, and emits only the edges that merge two components.
4. A large group is split into tiles that each include the leader, which connects most of the group. Most
   documents outside its main component provably share too few shingles with any other (e.g. just one common
   line) and are pruned. The rest are compared with all other documents in the group, again in bounded tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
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
)
from linelake.llm.batches import (
    Batches,
    Columns,
    binary_array,
    flatten_binary,
    iter_chunks,
    list_array,
    map_batches,
    map_chunks,
    numbers,
)
from linelake.llm.corpus import deduplicate_by_id, get_texts_by_id, exclude_doc_ids
from linelake.llm.minhash import MinHash
from linelake.llm.words import LOWER_CASE, split_words
from linelake.operators.graphs import label_components
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import Materializer, materialize, scratch_tables

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, weight bigint, digest binary, signature binary, bands array<bigint>"
_SHINGLE_POSTING_SCHEMA = "leader bigint, shingle bigint, least_label bigint, greatest_label bigint, outsiders array<bigint>"
# Added to each document's byte size, so that limiting a tile's weight also limits its document count.
_DOCUMENT_OVERHEAD_BYTES = 2048
# The second pass replicates each block once per other block, so it uses larger blocks.
_SECOND_TILE_FACTOR = 2


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = 1 << 19
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Words are split on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id in the
    connected component, and that document is marked `kept`. There are no false positives; a pair exactly
    at the threshold is missed about once in 100,000 times, and more similar pairs far less often.
    Null and empty texts never match, even each other. Long texts are not truncated.
    Null and duplicate ids are handled as in `deduplicate_by_id`, other columns are ignored, and
    empty input produces an empty result.
    """
    texts = get_texts_by_id(docs)
    with scratch_tables(docs.sparkSession, "minhash") as save:
        hashed_docs = save(
            map_chunks(
                texts, partial(_compute_signatures, minhash=minhash), _SIGNATURE_SCHEMA
            )
        )
        non_empty_docs = hashed_docs.filter(col("n_shingles") > 0)
        by_content = non_empty_docs.groupBy(
            "digest", "n_shingles", "weight", "signature", "bands"
        )
        unique_docs = save(by_content.agg(F.min("doc_id").alias("doc_id")))
        members = save(_build_candidate_groups(unique_docs, tile_bytes))
        signatures = unique_docs.select("doc_id", "signature").join(
            members, "doc_id", "left_semi"
        )
        candidates = save(texts.join(signatures, "doc_id"))

        labels = label_components(
            _find_edges(_assign_initial_tiles(members), candidates, minhash), save
        )
        components = _relabel_components(
            unique_docs.select("digest", col("doc_id").alias("label")), labels
        )
        split_groups = members.filter(col("blocks") > 1).withColumn(
            "label", col("doc_id")
        )
        if not split_groups.isEmpty():
            edges = _find_cross_component_edges(
                _relabel_components(split_groups, labels),
                candidates,
                minhash,
                _SECOND_TILE_FACTOR * tile_bytes,
                save,
            )
            components = _relabel_components(components, label_components(edges, save))

        component_id = coalesce("label", "doc_id")
        return materialize(
            null_safe_join(hashed_docs, components, ["digest"]).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`, with all their columns."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, minhash).filter(~col("kept")),
    )


def _build_candidate_groups(unique_docs: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each group's members with their sizes, their `leader` and the number of `blocks` the group needs."""
    doc_bands = unique_docs.select("doc_id", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    member_ids = (
        null_safe_join(doc_bands, buckets.filter(col("size") > 1), ["band"], "inner")
        .select("leader", "doc_id")
        .distinct()
    )
    members = member_ids.join(
        unique_docs.select("doc_id", "n_shingles", "weight"), "doc_id"
    )
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("weight") / tile_bytes).alias("blocks")
    )
    return null_safe_join(members, block_counts, ["leader"], "inner")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    is_leader = col("doc_id") == col("leader")
    blocks = when(is_leader, _below(col("blocks"))).otherwise(
        array(_assign_block("blocks"))
    )
    assignments = members.withColumn("block", explode(blocks))
    return assignments.select(
        xxhash64("leader", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("label"),
    )


def _find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block_bytes: int,
    save: Materializer,
) -> DataFrame:
    """Find edges between a split group's components, pruning first if its non-main components exceed one block."""
    multi_component = save(_filter_multi_component_groups(members))
    needs_pruning = col("outside_weight") > block_bytes
    if not multi_component.filter(needs_pruning).isEmpty():
        pruned = _prune_candidates(
            multi_component.filter(needs_pruning), candidates, minhash, save
        )
        multi_component = multi_component.filter(~needs_pruning).union(
            pruned.select(multi_component.columns)
        )
    return _find_edges(_second_tiles(multi_component, block_bytes), candidates, minhash)


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return the members of multi-component groups, with `is_inside` flagging the largest component by weight."""
    components = members.groupBy("leader", "label").agg(F.sum("weight").alias("weight"))
    main_label = F.max(struct("weight", "label"))["label"].alias("main")
    groups = components.groupBy("leader").agg(
        main_label, (F.sum("weight") - F.max("weight")).alias("outside_weight")
    )
    multi_component = null_safe_join(
        members, groups.filter(col("outside_weight") > 0), ["leader"], "inner"
    )
    return multi_component.withColumn("is_inside", col("label") == col("main"))


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, save: Materializer
) -> DataFrame:
    """Drop members that cannot match a document in another component of their group.

    A shingle exclusive to one component cannot contribute to cross-component overlap, so the remaining
    shingles give an upper bound. Shingles are compared by hash; a collision can only retain extra documents.
    """
    texts = null_safe_join(members, candidates, ["doc_id"], "inner").repartition(
        "leader", _assign_block("blocks")
    )
    postings = save(
        map_chunks(
            texts.sortWithinPartitions("leader"),
            partial(_build_shingle_postings, minhash=minhash),
            _SHINGLE_POSTING_SCHEMA,
        )
    )
    shingles = postings.groupBy("shingle").agg(
        (F.min("least_label") == F.max("greatest_label")).alias("is_private")
    )
    exclusive_postings = null_safe_join(
        postings.filter(F.size("outsiders") > 0),
        shingles.filter("is_private"),
        ["shingle"],
        "left_semi",
    )
    exclusive_counts = (
        exclusive_postings.select("leader", explode("outsiders").alias("doc_id"))
        .groupBy("leader", "doc_id")
        .count()
    )

    size = col("n_shingles")
    max_overlap = size - coalesce("count", lit(0))
    eligible = save(
        null_safe_join(members, exclusive_counts, ["leader", "doc_id"]).filter(
            100 * max_overlap >= minhash.percent * size
        )
    )
    min_sizes = eligible.groupBy("leader").agg(F.min(size).alias("smallest"))
    min_union = size + col("smallest") - max_overlap
    return null_safe_join(eligible, min_sizes, ["leader"], "inner").filter(
        100 * max_overlap >= minhash.percent * min_union
    )


def _second_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build second-pass tiles that pair each block outside a group's main component with every other block."""
    is_inside = col("is_inside")
    block = col("block")
    num_outside_blocks = col("outside")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / block_bytes)

    block_counts = members.groupBy("leader").agg(
        count_blocks(is_inside), count_blocks(~is_inside)
    )
    with_counts = null_safe_join(
        members,
        block_counts.toDF("leader", "inside", "outside").filter(num_outside_blocks > 0),
        ["leader"],
        "inner",
    )
    assigned_block = when(
        is_inside, num_outside_blocks + _assign_block("inside")
    ).otherwise(_assign_block("outside"))
    assignments = with_counts.withColumn("block", assigned_block)
    partner_blocks = _below(
        when(block < num_outside_blocks, num_outside_blocks + col("inside")).otherwise(
            num_outside_blocks
        )
    )
    block_pairs = assignments.withColumn("partner", explode(partner_blocks)).filter(
        col("partner") != block
    )
    tile = xxhash64("leader", least(block, "partner"), greatest(block, "partner"))
    return block_pairs.select(tile.alias("tile"), "doc_id", "label")


def _assign_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(blocks))


def _below(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _relabel_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = null_safe_join(rows, labels.toDF("label", "component"), ["label"])
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _find_edges(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the label pairs connected by near-duplicates. Each tile emits fewer edges than it has documents."""
    partitioned = (
        null_safe_join(tiles, candidates, ["doc_id"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    build_edges = partial(_build_edge_columns, minhash=minhash)
    return map_batches(
        partitioned,
        lambda batches: map(build_edges, _iter_tile_aligned_chunks(batches)),
        "a bigint, b bigint",
    )


def _compute_signatures(docs: pa.RecordBatch, minhash: MinHash) -> Columns:
    words = split_words(docs["text"], LOWER_CASE)
    minima = minhash.minima(words)
    text_offsets = words.offsets[words.bounds]
    row_offsets = np.arange(len(docs) + 1)
    signatures = minhash.packed(minima)
    bands = minhash.band_keys(minima)
    return (
        docs["doc_id"],
        np.diff(minhash.shingle_sets(words)[1]),
        np.diff(text_offsets) + _DOCUMENT_OVERHEAD_BYTES,
        [
            hashlib.blake2b(words.data[start:end], digest_size=16).digest()
            for start, end in pairwise(text_offsets)
        ],
        binary_array(signatures.ravel(), row_offsets * signatures.shape[1]),
        list_array(bands.ravel(), row_offsets * bands.shape[1]),
    )


def _build_shingle_postings(members: pa.RecordBatch, minhash: MinHash) -> Columns:
    """Return one row per group and shingle: its min and max label, plus doc ids if only one non-main component has it."""
    hashes, counts = minhash.shingle_hashes(split_words(members["text"], LOWER_CASE))
    member_idx = parent_indices(counts)
    leaders = numbers(members["leader"])
    shingle_keys = (hashes ^ mix64(leaders.view(np.uint64))[member_idx]).view(np.int64)
    order = np.argsort(shingle_keys, kind="stable")
    order = order[run_start_mask(shingle_keys[order], member_idx[order])]
    shingle_keys = shingle_keys[order]
    member_idx = member_idx[order]
    starts = np.flatnonzero(run_start_mask(shingle_keys, leaders[member_idx]))
    labels = numbers(members["label"])[member_idx]
    min_labels = np.minimum.reduceat(labels, starts)
    max_labels = np.maximum.reduceat(labels, starts)
    offsets = np.append(starts, len(member_idx))
    posting_mask = (
        np.repeat(min_labels == max_labels, np.diff(offsets))
        & ~numbers(members["is_inside"])[member_idx]
    )
    posting_lists = list_array(
        numbers(members["doc_id"])[member_idx[posting_mask]],
        lengths_to_offsets(list_sums(posting_mask, offsets)),
    )
    return (
        leaders[member_idx[starts]],
        shingle_keys[starts],
        min_labels,
        max_labels,
        posting_lists,
    )


def _iter_tile_aligned_chunks(batches: Batches) -> Batches:
    """Rechunk batches that are sorted by tile, splitting only at tile boundaries."""
    buffer = []
    for chunk in iter_chunks(batches):
        tiles = numbers(chunk["tile"])
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (buffer and buffer[-1]["tile"][-1].as_py() != tiles[0]):
            yield pa.concat_batches([*buffer, chunk[:last_tile_start]])
            buffer = []
        buffer.append(chunk[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _build_edge_columns(rows: pa.RecordBatch, minhash: MinHash) -> Columns:
    return (
        np.array(list(_iter_spanning_edges(rows, minhash)), np.int64).reshape(-1, 2).T
    )


def _iter_spanning_edges(
    rows: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield edges by comparing each document with the later ones in its tile that are not yet connected to it."""
    shingles, offsets = minhash.shingle_sets(split_words(rows["text"], LOWER_CASE))
    sizes = np.diff(offsets)
    in_current_doc = np.zeros(shingles.max() + 1, bool)
    signatures = flatten_binary(rows["signature"])[0].reshape(len(rows), -1)
    labels = numbers(rows["label"]).copy()
    tiles = numbers(rows["tile"])
    for i, tile_end in enumerate(np.searchsorted(tiles, tiles, "right").tolist()):
        later_labels = labels[i + 1 : tile_end]
        candidates = i + 1 + np.flatnonzero(later_labels != labels[i])
        if len(candidates):
            candidates = candidates[
                minhash.estimate(signatures[i], signatures[candidates])
                >= minhash.least_estimate
            ]
        if not len(candidates):
            continue
        doc_shingles = shingles[offsets[i] : offsets[i + 1]]
        in_current_doc[doc_shingles] = True
        overlap = list_sums(
            in_current_doc[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        in_current_doc[doc_shingles] = False
        is_match = 100 * overlap >= minhash.percent * (
            sizes[i] + sizes[candidates] - overlap
        )
        for label in set(labels[candidates[is_match]].tolist()):
            later_labels[later_labels == label] = labels[i]
            yield labels[i], label

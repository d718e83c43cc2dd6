"""Tests for Sainte-Lague apportionment against sequential allocation, and source mixing against its targets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from linelake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    build_mixed_corpus,
    apportion_sainte_lague,
)
from linelake.llm.queries import source_mix
from linelake.operators.ordered import SLICE_ROWS_SETTING
from tests.llm.corpora import collect_by_doc_id, documents, read_table_rows, words_of


def allocate_quotas_sequentially(votes: list[int], seats: int) -> list[int]:
    quotas = [0] * len(votes)
    for _ in range(seats):
        quotas[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * quotas[party] + 1),
            )
        ] += 1
    return quotas


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in targets
        if targets[source] > 2 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | redistribute_budget(sizes, uncapped_weights, budget - sum(capped.values()))
        if capped
        else targets
    )


def sum_taken_by_source(rows) -> Counter:
    return sum((Counter({row.source: row.taken}) for row in rows), Counter())


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double").coalesce(1)


def test_sainte_lague_quotas_match_sequential_allocation(spark, configure):
    configure(SLICE_ROWS_SETTING, 10)
    rng = random.Random(0)
    cases = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([1], 0),
        ([1000] + [1] * 90, 500),
        ([3, 1], 2),
    ]
    cases += [
        ([rng.randint(1, 99) for _ in range(rng.randint(1, 9))], rng.randrange(200))
        for _ in range(30)
    ]
    rows = [
        (key, *party_votes, seats)
        for key, (votes, seats) in enumerate(cases)
        for party_votes in enumerate(votes)
    ]
    quotas = apportion_sainte_lague(
        spark.createDataFrame(rows, "key int, party int, votes int, seats int"),
        ["key"],
        "party",
    )
    assert [row.quota for row in sorted(quotas.collect())] == [
        n for case in cases for n in allocate_quotas_sequentially(*case)
    ]


def test_mix_handles_skewed_source_across_shards_and_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["warm"] * 200 + [None] * 5 + ["unweighted", "zero"]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "w", None, "hot"),
        (-1, None, None, "hot"),
        (-2, "", None, "mute"),
    ]
    rows.append((-3, "w " * 9000, None, "hot"))
    weights = make_weights_df(
        spark,
        [
            ("hot", 1.0),
            ("hot", 1.0),
            ("warm", 1.0),
            (None, 1.0),
            ("zero", 0.0),
            ("mute", 1.0),
        ],
    )
    config = MixConfig(
        share=0.8, max_passes=2, block_words=16, run_blocks=4, shard_blocks=64
    )
    docs = documents(spark, rows)
    mix = mix_sources(docs, weights, config).collect()

    sizes = {row.source: row.source_size for row in mix}
    sampled_words = sum_taken_by_source(mix)
    targets = redistribute_budget(
        sizes, {"hot": 2, "warm": 1, None: 1}, 0.8 * sum(sizes.values())
    )
    assert {row.source: row.target for row in mix} == pytest.approx(
        dict.fromkeys(sizes, 0) | targets
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=16)
    assert (
        sampled_words["hot"] % 16,
        sampled_words["warm"] % 16,
        sampled_words[None],
    ) == (0, 0, 2 * sizes[None])
    assert all(row.taken <= row["size"] for row in mix if row.source == "hot")
    assert all(
        row["size"] <= row.taken <= 2 * row["size"]
        for row in mix
        if row.source == "warm"
    )
    assert collect_by_doc_id(mix_sources(docs.repartition(5), weights, config)) == {
        row.doc_id: row[1:] for row in mix
    }


def test_upsampling_duplicates_entire_rows(spark):
    docs = documents(
        spark, [(1, "a b", "en", "x"), (2, "c d e f", None, "y"), (3, "g h", None, "z")]
    )
    mixed = build_mixed_corpus(
        docs, make_weights_df(spark, [("x", 1.0), ("y", 1.0)]), MixConfig(max_passes=2)
    )
    first, second, _ = sorted(docs.collect())
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect()) == [first, first, second]


def mix_and_count(
    spark, doc_sizes: list[tuple], config: MixConfig, partitions: int = 2
) -> tuple[Counter, Counter]:
    """Mix (source, size) documents with equal source weights and return words per source and copies per doc_id."""
    docs = documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(doc_sizes)
        ],
    )
    weights = make_weights_df(spark, [(source, 1.0) for source in dict(doc_sizes)])
    mixed = build_mixed_corpus(docs.repartition(partitions), weights, config)
    word_counts, copy_counts = Counter(), Counter()
    for row in mixed.select("doc_id", "source", "text").collect():
        word_counts[row.source] += len(words_of(row.text))
        copy_counts[row.doc_id] += 1
    return word_counts, copy_counts


def test_document_sampling_meets_targets_with_many_sources_and_skew(spark, configure):
    rng = random.Random(2)
    config = MixConfig(share=1.5, max_passes=2)
    doc_sizes = [
        (source, rng.randint(40, 120))
        for source in ["hot"] * 5000 + [f"s{n}" for n in range(2000)] * 10
    ]
    source_sizes = Counter()
    for source, size in doc_sizes:
        source_sizes[source] += size
    targets = redistribute_budget(
        source_sizes, dict.fromkeys(source_sizes, 1), 1.5 * source_sizes.total()
    )
    word_counts, copy_counts = mix_and_count(spark, doc_sizes, config)
    # The tolerance is half the longest document plus one block.
    assert word_counts["hot"] == pytest.approx(targets["hot"], abs=60 + 3)
    assert dict(word_counts) == pytest.approx(targets, abs=60 + 3)
    assert max(copy_counts.values()) == 2
    configure(SLICE_ROWS_SETTING, 20)
    assert mix_and_count(spark, doc_sizes, config, partitions=5)[1] == copy_counts


def test_document_sampling_meets_targets_with_very_long_documents(spark):
    doc_sizes = [("books", 5000)] * 60 + [(None, 200_000)] + [(None, 50)] * 2000
    word_counts, copy_counts = mix_and_count(
        spark,
        doc_sizes,
        MixConfig(share=0.2, block_words=16, run_blocks=4, shard_blocks=64),
    )
    assert word_counts["books"] == 60_000
    assert word_counts[None] == pytest.approx(60_000, abs=25)
    assert max(copy_counts.values()) == 1


def test_empty_table(spark):
    docs = documents(spark, {})
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []


def test_report_meets_source_targets(spark, tables):
    rows = read_table_rows(tables, "documents")
    mix = source_mix(spark, tables).collect()
    assert {row.doc_id: row["size"] for row in mix} == {
        row["doc_id"]: len(words_of(row["text"])) for row in rows
    }
    sizes = sum(
        (Counter({row["source"]: len(words_of(row["text"]))}) for row in rows),
        Counter(),
    )
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes,
        {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)},
        1.5 * sizes.total(),
    )
    assert {row.source: row.source_size for row in mix} == sizes
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert dict(sum_taken_by_source(mix)) == pytest.approx(targets, rel=0.003)
    assert all(0 <= row.taken <= 2 * row["size"] for row in mix)

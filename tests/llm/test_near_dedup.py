"""Tests for b-bit MinHash deduplication and its connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linelake.llm import near_dedup
from linelake.llm.minhash import MinHash
from linelake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from linelake.llm.queries import near_copies
from linelake.llm.words import split_words
from tests.llm.corpora import (
    Texts,
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    mutate_words,
    random_words,
    read_table_rows,
    words_of,
)


def find_components_brute_force(texts: Texts, width: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(lowercase_ascii(text))
        starts = range(max(len(words) - width, 0) + 1)
        shingles[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        } - {""}
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, smaller), (b, larger) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            smaller
            and 5 * len(smaller) >= 4 * len(larger)
            and 9 * len(smaller & larger) >= 4 * (len(smaller) + len(larger))
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    }


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("union", [5, 200])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_estimates(bits, union):
    minhash = MinHash(shingle_words=1, bits=bits)
    sizes = (union, union * 4 // 5)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(500)
        for size in sizes
    ]
    min_hashes = minhash.minima(split_words(pa.array(texts)))
    signatures = minhash.packed(min_hashes)
    bands = minhash.band_keys(min_hashes)
    estimates = minhash.estimate(signatures[0::2], signatures[1::2])
    assert (bands[0::2] == bands[1::2]).any(axis=1).all()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > minhash.least_estimate
    assert np.abs(minhash.estimate(signatures[0], signatures[2:]).mean()) < 0.01


@pytest.mark.parametrize("tile_bytes", [5000, 1 << 19])
def test_large_cluster_near_similarity_threshold_matches_brute_force(spark, tile_bytes):
    rng = random.Random(3)
    variants = [random_words(rng, 100)]
    for _ in range(150):
        variants.append(mutate_words(rng, rng.choice(variants), rng.randrange(9)))
    rng.shuffle(variants)
    texts = {
        doc_id: " ".join(words) for doc_id, words in enumerate(variants, start=-20)
    }
    result = find_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=2), tile_bytes
    )
    assert collect_by_doc_id(result) == find_components_brute_force(texts, 2)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    compared_ids = set()
    original_second_tiles = near_dedup._second_tiles

    def spy_second_tiles(members, block_bytes):
        compared_ids.update(
            row.doc_id
            for row in members.filter("leader = 0 AND NOT is_inside").collect()
        )
        return original_second_tiles(members, block_bytes)

    monkeypatch.setattr(near_dedup, "_second_tiles", spy_second_tiles)
    rng = random.Random(5)
    boilerplate = random_words(rng, 100)
    texts = {
        doc_id: " ".join(boilerplate + random_words(rng, 15)) for doc_id in range(200)
    }
    texts |= {200 + doc_id: f"{texts[doc_id]} more" for doc_id in range(150, 155)}
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), tile_bytes=20_000)
    ) == find_components_brute_force(texts, 5)
    assert compared_ids <= {*range(150, 155), *range(350, 355)}


def test_short_long_and_empty_texts_and_threshold_boundary(spark):
    rng = random.Random(4)
    long_doc = random_words(rng, 100_000)
    doc_a = random_words(rng, 104)
    doc_b = random_words(rng, 104)
    texts = [
        long_doc,
        mutate_words(rng, long_doc, 50),
        long_doc[:50_000],
        doc_a,
        doc_a[:84],
        doc_b,
        doc_b[:83],
    ]
    texts = dict(
        enumerate(
            [
                *map(" ".join, texts),
                None,
                "",
                " \n",
                "",
                "One",
                "one\t",
                "one two",
                "Éa",
                "éa",
            ]
        )
    )
    result = collect_by_doc_id(find_near_duplicates(documents(spark, texts)))
    assert result == find_components_brute_force(texts, 5)
    assert [doc_id for doc_id in texts if not result[doc_id][2]] == [1, 4, 12]


def test_deduplication_keeps_all_columns_and_one_row_per_id(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "A  b"), (None, "c"), (3, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_by_doc_id(deduplicated)) == [1, 3]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, {})).collect() == []


def test_report_matches_brute_force(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    assert collect_by_doc_id(near_copies(spark, tables)) == find_components_brute_force(
        texts, 2
    )

"""Tests for the FM-index and substring deduplication, checked against brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linelake.expected import get_expected_sql
from linelake.llm import substring_dedup
from linelake.llm.arrays import lengths_to_offsets
from linelake.llm.fm_index import FMIndex, WaveletTree
from linelake.llm.queries import repeated_passages
from linelake.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    Texts,
    collect_by_doc_id,
    documents,
    mutate_words,
    random_words,
    words_of,
)


def encode_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [int(digit) for digit in "".join(texts)], np.int64
    ), lengths_to_offsets(np.array(list(map(len, texts))))


def deduplicate_brute_force(texts: Texts, width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        results[doc_id] = (
            len(words),
            len(removed),
            [word for index, word in enumerate(words) if index not in removed],
        )
        seen.update(windows)
    return results


def assert_matches_brute_force(spark, texts: Texts, width: int) -> None:
    actual = collect_by_doc_id(remove_duplicate_spans(documents(spark, texts), width))
    assert {
        key: (*row[:2], words_of(row[2])) for key, row in actual.items()
    } == deduplicate_brute_force(texts, width)


def test_wavelet_tree_ranks_correctly_and_size_is_near_entropy():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.5, 20_000) - 1, 999)
    tree = WaveletTree(symbols, lengths_to_offsets(np.bincount(symbols)))
    query_symbols = np.arange(1000)
    ends = np.random.default_rng(1).integers(0, 20_001, (2, 1000))
    expected = [
        [(symbols[:end] == symbol).sum() for symbol, end in zip(query_symbols, row)]
        for row in ends
    ]
    assert tree.rank(query_symbols, ends).tolist() == expected
    assert (
        tree.size_in_bits
        < (1 - np.log2(np.bincount(symbols)[symbols] / len(symbols))).sum()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("123", min_size=1, max_size=30), min_size=1, max_size=4),
    st.lists(st.text("0112233"), min_size=1),
)
def test_matching_statistics_return_longest_matches(corpus, queries):
    corpus = [*corpus, "3"]
    index = FMIndex(*encode_symbols(corpus), np.arange(len(corpus)), min_length=3)
    lengths, rows = index.matching_statistics(*encode_symbols(queries))
    suffixes = [text[start:] for text in queries for start in range(len(text))]
    for suffix, length, min_doc_id in zip(
        suffixes, lengths, index.least_owner(rows), strict=True
    ):
        assert length == max(
            size for size in range(len(suffix) + 1) if suffix[:size] in " ".join(corpus)
        )
        assert length < 3 or min_doc_id == min(
            doc_id for doc_id, text in enumerate(corpus) if suffix[:3] in text
        )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 900), (9, 3)])
def test_removes_random_duplicates_across_many_small_shards(
    spark, monkeypatch, width, vocabulary
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "_STRETCH_WINDOWS", 16)
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(random_words(rng, rng.randrange(60), vocabulary))
        for doc_id in range(-50, 100)
    }
    assert_matches_brute_force(spark, texts, width)


def test_handles_near_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(2)
    original = random_words(rng, 200)
    passage = random_words(rng, 50)
    long = random_words(rng, 30_000)
    texts = [
        long,
        long[::-1],
        mutate_words(rng, long, 40),
        passage[:49],
        passage[1:],
        ["la"] * 3000,
        ["la"] * 50,
        [],
    ]
    texts += [mutate_words(rng, original, rng.randrange(4)) for _ in range(150)]
    texts += [random_words(rng, 5) + passage + random_words(rng, 5) for _ in range(150)]
    assert_matches_brute_force(
        spark,
        {doc_id: " ".join(words) for doc_id, words in enumerate(texts)} | {-1: None},
        50,
    )


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\n\na  b\tc y\N{NO-BREAK SPACE}z\n"),
        (4, "q a b c "),
    ]
    rows += [(3, "A b c"), (3, "A b c"), (None, "A b c")]
    assert collect_by_doc_id(remove_duplicate_spans(documents(spark, rows), 3)) == {
        1: (6, 0, "a b c a b c"),
        2: (5, 3, " x\n\ny\N{NO-BREAK SPACE}z\n"),
        3: (3, 0, "A b c"),
        4: (4, 3, "q "),
    }


def test_handles_empty_tables_and_empty_documents(spark):
    assert find_duplicate_spans(documents(spark, {})).collect() == []
    assert collect_by_doc_id(
        remove_duplicate_spans(documents(spark, {1: None, 2: ""}))
    ) == {1: (0, 0, ""), 2: (0, 0, "")}


def test_report_matches_reference_sql(spark, tables):
    assert_matches_sql(
        repeated_passages(spark, tables), get_expected_sql("repeated_passages"), tables
    )

"""Tests for inverted-index phrase and proximity search against a brute-force scan. Benchmark items are synthetic."""

from __future__ import annotations

import random

import pytest

from linelake.expected import get_expected_sql
from linelake.llm import inverted_index
from linelake.llm.decontamination import detect_contamination, drop_contaminated
from linelake.llm.inverted_index import find_matches, write_index
from linelake.llm.queries import benchmark_overlap
from tests.comparing import assert_matches_sql
from tests.llm.corpora import collect_by_doc_id, documents, random_words


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(1)


def find_matches_brute_force(
    doc_words: list[str], item_words: list[str], window: int, slop: int
) -> set[int]:
    phrase_len = min(window, len(item_words))
    matched_positions = set()
    for phrase in (
        item_words[i : i + phrase_len]
        for i in range(len(item_words) - phrase_len + 1)
        if item_words
    ):
        for start in (pos for pos, word in enumerate(doc_words) if word == phrase[0]):
            lookahead = iter(
                enumerate(doc_words[start : start + phrase_len + slop], start)
            )
            positions = [
                next((pos for pos, word in lookahead if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                matched_positions.update(range(start, positions[-1] + 1))
    return matched_positions


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(inverted_index, "_WINDOWS_AT_ONCE", 7)
    monkeypatch.setattr(inverted_index, "_CANDIDATES_AT_ONCE", 100)
    rng = random.Random(slop)
    texts, items = (
        [random_words(rng, rng.randrange(word_limit), 6) for _ in range(count)]
        for count, word_limit in [(80, 30), (25, 9)]
    )
    index = write_index(
        documents(spark, enumerate(map(" ".join, texts))),
        str(tmp_path / "index"),
        segment_bytes=500,
    )
    matches = find_matches(
        index,
        benchmark(spark, enumerate(map(" ".join, items))),
        4,
        slop,
        block_bytes=200,
    ).collect()
    assert {
        (row.doc_id, int(row.item_id), pos)
        for row in matches
        for pos in range(row.start, row.end)
    } == {
        (doc_id, item_id, pos)
        for doc_id, doc_words in enumerate(texts)
        for item_id, item_words in enumerate(items)
        for pos in find_matches_brute_force(doc_words, item_words, 4, slop)
    }


def test_contamination_threshold_and_edge_cases(spark):
    item_words = [f"q{i}" for i in range(13)]
    rows = [
        (1, " ".join(["x"] * 247 + item_words)),
        (2, " ".join(["x"] * 248 + item_words)),
        (3, " ".join(item_words[:12])),
        (4, "q12 Tiny-ITEM; " + "_".join(item_words).upper()),
        (5, None),
        (6, " ".join(["x"] * 600_000 + item_words)),
        (7, "nameless"),
        (7, "nameless"),
        (None, "tiny item"),
    ]
    items = [
        (9, " ".join(item_words)),
        (9, " ".join(item_words)),
        (10, "tiny item"),
        (11, None),
        (12, "?!"),
        (None, "nameless"),
    ]
    assert collect_by_doc_id(
        detect_contamination(documents(spark, rows), benchmark(spark, items)).drop(
            "spans"
        )
    ) == {
        1: (260, 13, ["9"], True),
        2: (261, 13, ["9"], False),
        3: (12, 0, [], False),
        4: (16, 15, ["10", "9"], True),
        5: (0, 0, [], False),
        6: (600_013, 13, ["9"], False),
        7: (1, 1, [], True),
    }


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, {}), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, {1: "", 2: None}), benchmark(spark, [(1, "a")])
        ).count()
        == 2
    )
    docs = documents(spark, {1: "a"})
    assert drop_contaminated(docs, benchmark(spark, [])).collect() == docs.collect()


def test_report_matches_reference_sql(spark, tables):
    assert_matches_sql(
        benchmark_overlap(spark, tables), get_expected_sql("benchmark_overlap"), tables
    )

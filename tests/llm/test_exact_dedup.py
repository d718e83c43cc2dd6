"""Tests for radix-partitioned exact deduplication against a group-by on the full text."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from linelake.expected import get_expected_sql
from linelake.llm.exact_dedup import find_exact_duplicates
from linelake.llm.queries import exact_copies
from tests.comparing import assert_matches_sql
from tests.llm.corpora import Texts, collect_by_doc_id, documents


def expected_duplicate_groups(texts: Texts) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def test_handles_texts_ending_at_any_offset_in_radix_digit(spark):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(rng.choices("aaaaaaaaé \t\v", k=rng.randrange(22)))
        for doc_id in range(-300, 300)
    }
    texts |= {1000 + length: "a" * (length // 2) for length in range(44)} | {
        2000: None,
        2001: "\0",
        2002: " ",
    }
    assert collect_by_doc_id(
        find_exact_duplicates(documents(spark, texts), first_digit_bytes=2)
    ) == expected_duplicate_groups(texts)


def test_long_texts_are_compared_in_full(spark):
    long_text = "word " * 60_000
    texts = {
        1: long_text + "a",
        2: long_text + "b",
        3: long_text.replace(" ", "\r\n") + "a",
        4: long_text,
        5: long_text.strip(),
    }
    assert collect_by_doc_id(
        find_exact_duplicates(documents(spark, texts))
    ) == expected_duplicate_groups(texts)


def test_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "a"), (2, "b"), (3, "b")]
    assert collect_by_doc_id(find_exact_duplicates(documents(spark, rows))) == {
        1: (1, 1, True),
        2: (2, 2, True),
        3: (2, 2, False),
    }


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []


def test_report_matches_reference_sql(spark, tables):
    assert_matches_sql(
        exact_copies(spark, tables), get_expected_sql("exact_copies"), tables
    )

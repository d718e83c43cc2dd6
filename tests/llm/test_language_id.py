"""Tests for language identification on held-out documents and for false-positive correction."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linelake.llm.language_id import (
    LanguageFilters,
    identify_languages,
    filter_known_languages,
    fit_language_filters,
)
from linelake.llm.queries import document_languages
from tests.llm.corpora import collect_by_doc_id, documents, read_table_rows

# Ten synthetic languages, so the bitmask needs more than one byte.
ALPHABETS = ["abc", "cde", "efg", "ghi", "ijk", "klm", "mno", "éèa", "абв", "日本語"]


def random_text(rng: random.Random, alphabet: str, num_words: int = 40) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rng = random.Random(0)
    rows = [(1, random_text(rng, alphabet, 2000), alphabet) for alphabet in ALPHABETS]
    mislabelled = [
        (2, random_text(rng, "abc", 100), "mno"),
        (3, random_text(rng, "xyz"), None),
        (4, None, "mute"),
    ]
    return fit_language_filters(documents(spark, rows + mislabelled))


def test_identification_is_case_insensitive_and_uses_full_text(spark, filters):
    rng = random.Random(1)
    texts = [random_text(rng, alphabet).upper() for alphabet in ALPHABETS]
    texts.append(random_text(rng, "abc", 40_000) + random_text(rng, "mno", 60_000))
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), filters)
    )
    assert sorted(filters.languages) == sorted(ALPHABETS)
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == [
        *ALPHABETS,
        "mno",
    ]
    assert predictions[0][1] > 0.95
    assert predictions[10][1] == pytest.approx(0.6, abs=0.02)


def test_texts_without_known_language_are_filtered_out(spark, filters):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 €"),
            (4, "xyz zyx"),
            (None, "abc"),
            (None, "abc"),
        ],
    )
    predictions = identify_languages(docs, filters).collect()
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        1: 0,
        2: 0,
        3: 0,
    }
    assert (
        filter_known_languages(docs, filters).collect()
        == docs.filter("doc_id IS NULL").collect()
    )


def test_saturated_bloom_filter_is_corrected_for_false_positives(filters):
    abc_bits = (
        filters.masks[filters.languages.index("abc") // 8]
        >> filters.languages.index("abc") % 8
        & 1
    )
    saturated_bits = np.random.default_rng(0).random(len(abc_bits)) < 0.9
    combined_filters = LanguageFilters(
        ["crowded", "abc"],
        np.array([saturated_bits | abc_bits << 1]),
        np.array([0.9**3, 0]),
    )
    rng = random.Random(2)
    text = random_text(rng, "abc", 2000) + random_text(rng, "pqrstuvwxyz", 2000)
    assert combined_filters.shares(pa.array([text]))[0] == pytest.approx(
        [0, 0.5], abs=0.12
    )


def test_tie_break_prefers_language_with_more_training_text(spark):
    docs = documents(spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")])
    assert {
        row.lang_pred
        for row in identify_languages(docs, fit_language_filters(docs)).collect()
    } == {"b"}


def test_empty_training_set(spark):
    empty_filters = fit_language_filters(documents(spark, {}))
    assert collect_by_doc_id(
        identify_languages(documents(spark, {1: "abc"}), empty_filters)
    ) == {1: ("und", 0)}
    assert identify_languages(documents(spark, {}), empty_filters).collect() == []


def test_accuracy_on_held_out_documents(spark, tables):
    predictions = collect_by_doc_id(document_languages(spark, tables))
    rows = read_table_rows(tables, "documents")
    assert all(
        predictions[row["doc_id"]][0] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if predictions[row["doc_id"]][0] and row["text"] and row["lang"]
    ]
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in eval_rows])
        > 0.98
    )

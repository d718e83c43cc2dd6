"""Tests for lattice likelihoods against brute-force segmentation, and word counts against a Counter."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from linelake.llm.lattice import Lattice, Trie
from linelake.llm.lm_scoring import Vocabulary, score_documents
from linelake.llm.queries import (
    SUBWORD_VOCABULARY,
    document_likelihoods,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    Texts,
    collect_by_doc_id,
    documents,
    lowercase_ascii,
    read_table_rows,
    words_of,
)

SMALL_VOCABULARY = Vocabulary.of(
    {
        b" ": 3,
        b" a": 5,
        b"a": 4,
        b"b": 4,
        b"ab": 6,
        b"bab": 2,
        b" abab": 1,
        "é".encode(): 0.01,
    }
)


def enumerate_segmentations(word_bytes: bytes) -> list[list[int]]:
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word_bytes[len(piece) :])
    ]


def marginal_likelihood(word: str, weights: np.ndarray) -> float:
    return sum(
        weights[path].prod() for path in enumerate_segmentations(f" {word}".encode())
    )


def expected_unigram_scores(texts: Texts, train_ids: set[int]) -> dict[int, tuple]:
    tokens_by_doc = {
        doc_id: [*words_of(lowercase_ascii(text)), " "]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in train_ids for token in tokens_by_doc[doc_id])
    total = counts.total()
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_lattice_marginals_and_expected_counts_match_brute_force():
    words = ["a", "abab", "bababab", "éxab", "ababababab"]
    word_counts = np.arange(1, 6)
    lattice = Lattice(
        pa.array(words),
        Trie.of(SMALL_VOCABULARY.pieces),
        np.log(SMALL_VOCABULARY.probabilities),
    )
    assert lattice.log_marginals() == pytest.approx(
        [
            math.log(marginal_likelihood(word, SMALL_VOCABULARY.probabilities))
            for word in words
        ]
    )
    piece_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in zip(words, word_counts):
        for path in enumerate_segmentations(f" {word}".encode()):
            np.add.at(
                piece_counts,
                path,
                count
                * SMALL_VOCABULARY.probabilities[path].prod()
                / marginal_likelihood(word, SMALL_VOCABULARY.probabilities),
            )
    assert lattice.expected_counts(word_counts) == pytest.approx(piece_counts)


@pytest.mark.parametrize("broadcast_words", [0, 2])
def test_document_score_sums_word_and_eos_log_probabilities(spark, broadcast_words):
    texts = {
        1: "ab AB\nabab a ab a",
        2: None,
        3: "bé ab",
        4: "",
        5: "ab unseen É",
        6: "abab " * 100_000,
    }
    docs = documents(spark, [*texts.items(), (1, texts[1]), (None, "ab")])
    scores = collect_by_doc_id(
        score_documents(
            docs,
            SMALL_VOCABULARY,
            col("doc_id") <= 3,
            em_steps=0,
            broadcast_words=broadcast_words,
        )
    )
    assert {
        doc_id: row[:4] for doc_id, row in scores.items()
    } == expected_unigram_scores(texts, {1, 2, 3})
    eos_prob = (3 + 1) / (8 + 3 + 2)
    for doc_id, text in texts.items():
        word_counts = Counter(words_of(lowercase_ascii(text))).items()
        words_log_prob = sum(
            count
            * math.log10(
                marginal_likelihood(
                    word, SMALL_VOCABULARY.probabilities * (1 - eos_prob)
                )
            )
            for word, count in word_counts
        )
        assert scores[doc_id][4] == pytest.approx(words_log_prob + math.log10(eos_prob))


def test_scores_very_long_word_without_training_data(spark):
    [row] = score_documents(
        documents(spark, {1: "ab" * 5000}), SMALL_VOCABULARY, lit(None).cast("boolean")
    ).collect()
    assert row[1:5] == (2, 0, 0, 0)
    assert -10_000 < row.score < -1000


def test_empty_table(spark):
    assert (
        score_documents(documents(spark, {}), SMALL_VOCABULARY, lit(True)).collect()
        == []
    )


def test_report_counts_are_exact_and_training_improves_held_out_likelihood(
    spark, tables
):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    scores = collect_by_doc_id(document_likelihoods(spark, tables))
    assert {doc_id for doc_id, row in scores.items() if row[0]} == held_out
    assert {
        doc_id: row[1:5] for doc_id, row in scores.items()
    } == expected_unigram_scores(texts, texts.keys() - held_out)

    initial_vocab = Vocabulary.load(resolve_tokenizer_path(SUBWORD_VOCABULARY))
    words = pa.array(
        [
            word
            for doc_id in held_out
            for word in words_of(lowercase_ascii(texts[doc_id]))
        ]
    )
    baseline_score = Lattice(
        words, Trie.of(initial_vocab.pieces), np.log(initial_vocab.probabilities)
    ).log_marginals().sum() / math.log(10)
    assert baseline_score < sum(scores[doc_id][5] for doc_id in held_out) < 0

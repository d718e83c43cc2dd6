"""Tests for the document quality classifier, trained with positive-unlabelled (PU) learning."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from linelake.llm.quality import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from linelake.llm.queries import quality_scores
from linelake.sources.storage import materialize
from tests.llm.corpora import collect_by_doc_id, documents, read_table_rows


def random_sentence(rng: random.Random, num_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices("etaoinshr", k=rng.randint(1, 9)))
            for _ in range(num_words)
        )
        + "."
    )


def make_corpus(good_share: float) -> tuple[dict[int, str], set[int]]:
    """Return synthetic texts, some deliberately corrupted, and the IDs of the uncorrupted ones."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ~~ "),
        lambda text: text[:20] * 40,
        lambda text: "404 " * 50,
    ]
    good_ids = {doc_id for doc_id in range(1500) if rng.random() < good_share}
    texts = {
        doc_id: random_sentence(rng, rng.randint(30, 200)) for doc_id in range(1500)
    }
    return {
        doc_id: text if doc_id in good_ids else rng.choice(corruptions)(text)
        for doc_id, text in texts.items()
    }, good_ids


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_recovers_class_prior_and_labels_without_negative_examples(spark, good_share):
    texts, good_ids = make_corpus(good_share)
    features = extract_document_features(documents(spark, texts))
    model = fit_quality_model(
        features.filter(col("doc_id").isin(sorted(good_ids)[::2])),
        features,
        sample_size=1000,
    )
    scores = collect_by_doc_id(features.select("doc_id", model.score()))
    assert model.prior == pytest.approx(good_share, abs=0.06)
    assert (
        np.mean(
            [
                (score >= 0.3) == (doc_id in good_ids)
                for doc_id, (score,) in scores.items()
            ]
        )
        > 0.98
    )


def test_fit_uses_all_unlabelled_rows_regardless_of_sample_size(spark, monkeypatch):
    texts, good_ids = make_corpus(0.7)
    features = materialize(extract_document_features(documents(spark, texts)))
    positives = features.filter(col("doc_id").isin(sorted(good_ids)[:100]))
    full_sample_model = fit_quality_model(positives, features, sample_size=len(texts))
    monkeypatch.setattr("linelake.llm.quality._TASK_ROWS", 500, raising=False)
    distributed_model = fit_quality_model(positives, features, sample_size=100)
    assert distributed_model.weights == pytest.approx(
        full_sample_model.weights, abs=1e-9
    )
    assert distributed_model.prior == pytest.approx(full_sample_model.prior)


def test_edge_case_scores_depend_only_on_full_text(spark):
    texts, good_ids = make_corpus(0.7)
    good_text = texts[min(good_ids)]
    rows = [
        *texts.items(),
        (-1, None),
        (-2, ""),
        (-3, good_text + " SHOUT" * 100_000),
        (None, good_text),
        (None, good_text),
    ]
    rows.append((-4, "etaoin" * 50_000))
    positives = spark.createDataFrame(
        [(doc_id,) for doc_id in [None, -99, min(good_ids), *good_ids]], "doc_id bigint"
    )
    result = score_quality(documents(spark, rows), positives).collect()
    scores = dict(result)
    assert len(result) == len(rows)
    assert 0 <= scores[-3] < 0.3 < scores[None] == scores[min(good_ids)] <= 1
    assert scores[-4] < scores[None]
    assert 0 <= scores[-1] == scores[-2] <= 1


def test_empty_training_set(spark):
    empty_docs = documents(spark, {})
    assert score_quality(empty_docs, empty_docs).collect() == []
    assert collect_by_doc_id(
        score_quality(documents(spark, {1: "a text", 2: None}), empty_docs)
    ) == {1: (0.5,), 2: (0.5,)}


def test_accuracy_on_held_out_labels(spark, tables):
    predictions = collect_by_doc_id(quality_scores(spark, tables))
    labels = read_table_rows(tables, "labels")
    assert len(predictions) == len(read_table_rows(tables, "documents"))
    for quality in (0, 1):
        held_out = [
            predictions[row["doc_id"]]
            for row in labels
            if row["quality"] == quality and predictions[row["doc_id"]][0]
        ]
        assert np.mean([predicted == quality for _, _, predicted in held_out]) >= 0.9

"""Tests that each pipeline stage takes effect and the last writes the retained rows. Documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from linelake.sources.storage import materialize
from tests.llm.corpora import documents, read_table_rows


def random_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("etaoin", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def ids_after_each_stage(spark, docs, folder) -> list[Counter]:
    columns, stage_id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    return stage_id_counts


def test_bad_documents_are_dropped_at_expected_stage(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_sentence(rng, 20)
    clean_rows = [
        (doc_id, random_sentence(rng, 200), "en", "ab"[doc_id % 2])
        for doc_id in range(20)
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    bad_texts = {
        20: None,
        21: "12 34",
        22: "жук жук жук",
        23: clean_rows[0][1] + " tie",
        24: f"{random_sentence(rng, 80)} {benchmark_text}",
    }
    rows = [
        *clean_rows,
        clean_rows[1],
        (None, random_sentence(rng, 50)),
        *bad_texts.items(),
    ]

    docs = documents(spark, rows)
    language_filtered, deduplicated, decontaminated, mixed, written = (
        ids_after_each_stage(spark, docs, str(tmp_path))
    )
    assert language_filtered == Counter([*range(20), 1, None, 23, 24])
    assert deduplicated == Counter([*range(20), 24])
    assert decontaminated == Counter(range(20))
    assert written == mixed == Counter([*range(20), *range(0, 20, 2)])


def test_empty_table(spark, tables):
    assert not any(ids_after_each_stage(spark, documents(spark, {}), tables))


def test_run_writes_contiguous_token_array(spark, tables):
    result = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    assert [row.start for row in result] == [
        0,
        *(row.start + row.n_tokens for row in result[:-1]),
    ]
    assert [row.doc_id for row in result] == sorted(row.doc_id for row in result)
    assert (
        0.7
        < len({row.doc_id for row in result})
        / len(read_table_rows(tables, "documents"))
        < 0.95
    )

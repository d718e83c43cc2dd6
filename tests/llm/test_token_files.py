"""Tests for Elias-Fano coding and token files. Stored IDs must match the tokenizer's output for each full text."""

from __future__ import annotations

import random
import string
import sys
import unicodedata
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linelake.llm import token_files, tokenizing
from linelake.llm.elias_fano import EliasFano, encode
from linelake.llm.queries import TOKENIZER, stored_tokens, resolve_tokenizer_path
from linelake.llm.token_files import TokenFile, read_token_files, write_token_files
from linelake.llm.tokenizing import WordEncoder, load_encoder
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    read_table_rows,
)

# Text fragments that normalizers and pre-tokenizers treat specially.
EDGE_CASE_STRINGS = [
    *" \t\n\v\x01\x1c\0ΣİßǄ한😀'sa1.,éя",
    "'ll",
    "<|endoftext|>",
    "</w>",
    "Word",
    " ",
]
EDGE_CASE_STRINGS += "\N{NO-BREAK SPACE}\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"
# These sequences have a precomposed form only in lowercase.
EDGE_CASE_STRINGS += ["J\u030c", "H\u0331", "T\u0308", "W\u030a", "Y\u030a"]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1).map(
        sorted
    )
)
def test_elias_fano_round_trips_sorted_integers(values):
    encoded = EliasFano(encode(np.array(values)))
    assert list(encoded) == encoded.between(0, len(values)).tolist() == values


def test_elias_fano_bits_per_value_are_near_log2_of_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    encoded = encode(values)
    assert 8 * len(encoded) / len(values) < 10 + 2.2
    assert [EliasFano(encoded)[index] for index in range(0, 10_000, 17)] == values[
        ::17
    ].tolist()
    with pytest.raises(ValueError, match="ascend"):
        encode(values[::-1])


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_under_cache_eviction(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 5000)
    rng = random.Random(0)
    encoder = load_encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert isinstance(encoder, WordEncoder) == by_word
    batches = [
        ["".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(12))) for _ in range(3)]
        for _ in range(500)
    ]
    expected = iter(
        reference_token_ids(name, [text for batch in batches for text in batch])
    )
    for batch in batches:
        ids, offsets = encoder(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            next(expected) for _ in batch
        ]


def test_encoder_matches_reference_for_uppercase_letters_with_combining_marks():
    marks = [
        mark for mark in map(chr, range(sys.maxunicode)) if unicodedata.combining(mark)
    ]
    texts = [
        f"{letter}{mark}ab Word" for letter in string.ascii_uppercase for mark in marks
    ]
    ids, offsets = load_encoder(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )(pa.array(texts))
    cases = zip(
        texts,
        np.split(ids, offsets[1:-1]),
        reference_token_ids(TOKENIZER, texts),
        strict=True,
    )
    assert [
        text for text, actual, expected in cases if actual.tolist() != expected
    ] == []


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, monkeypatch, end_id
):
    monkeypatch.setattr(token_files, "_CHUNK_BYTES", 500)
    rng = random.Random(1)
    output_dir = str(tmp_path / "my tokens")
    rows = [
        (-(2**62), None),
        (-1, ""),
        (0, "twice"),
        (0, "twice"),
        (2**62, " ".join(random_words(rng, 50_000))),
    ]
    rows[4:4] = [
        (doc_id * 7, " ".join(random_words(rng, 10))) for doc_id in range(1, 200)
    ]
    docs_df = documents(spark, [*rows, (None, "nameless")])
    manifest_df = write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(TOKENIZER), end_id, file_tokens=800
    )
    manifest = manifest_df.orderBy("start").collect()

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        [*ids, end_id]
        for ids in reference_token_ids(TOKENIZER, [text for _, text in rows])
    ]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    assert len(manifest) > 8
    with pa.memory_map(f"{output_dir}/{manifest[0].file}") as source:
        assert TokenFile(source)[2].tolist() == expected[2]


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    write_token_files(
        documents(spark, {}), str(tmp_path), resolve_tokenizer_path(TOKENIZER), 2
    )
    # Simulate a corrupt file left behind by a lost task.
    (tmp_path / "00000-00000-lost.tokens").write_bytes(bytes(100))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_tokens_report_matches_reference(spark, tables):
    rows = sorted(read_table_rows(tables, "documents"), key=lambda row: row["doc_id"])
    expected, start = {}, 0
    for row, ids in zip(
        rows, reference_token_ids(TOKENIZER, [row["text"] for row in rows])
    ):
        expected[row["doc_id"]] = (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 2], "<u4")),
        )
        start += len(ids) + 1
    assert collect_by_doc_id(stored_tokens(spark, tables)) == expected

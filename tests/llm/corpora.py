"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row rank count start end score size group label weight copies found kept spans origin task col".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Texts = Mapping[int, str | None]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"m{rng.randrange(3)}"
    return words


def documents(spark: SparkSession, rows: Texts | Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame with extra conflicting columns. lang and source are optional."""
    rows = [
        (*row, None, None)[:4]
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(2)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, tuple]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:] for row in rows}


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()

"""Per-document reports that run the corpus operators on a directory of `documents`, `benchmark` and `labels` tables.

Texts and token ids are reported as digests, so that runs or versions are cheap to compare. Operators
that train a model hold out a fixed fold of the documents for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, trim

from linelake.llm.corpus import in_fold, collapse_whitespace, get_texts_by_id
from linelake.llm.decontamination import detect_contamination
from linelake.llm.exact_dedup import find_exact_duplicates
from linelake.llm.language_id import identify_languages, fit_language_filters
from linelake.llm.lm_scoring import Vocabulary, score_documents
from linelake.llm.minhash import MinHash
from linelake.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from linelake.llm.near_dedup import find_near_duplicates
from linelake.llm.quality import score_quality
from linelake.llm.substring_dedup import remove_duplicate_spans
from linelake.llm.token_files import read_token_files, write_token_files
from linelake.sources.storage import new_scratch_path
from linelake.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(share=1.5, max_passes=2)
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; report the words removed and a digest of the remaining text."""
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return (
        remove_duplicate_spans(_read_documents(spark, sf_dir))
        .withColumn("kept_sha256", digest)
        .drop("text")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, which document is kept, and a digest of the normalized text."""
    docs = _read_documents(spark, sf_dir)
    digests = get_texts_by_id(docs).select(
        "doc_id", sha2(collapse_whitespace(col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on four of five folds."""
    docs = _read_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items match."""
    return detect_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's component at 80% Jaccard similarity on word bigrams, and whether it is kept."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), MinHash(shingle_words=2)
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's log10 probability under word-count and subword-lattice models fit on six of seven folds."""
    held_out = in_fold(7, 2)
    scores = score_documents(
        _read_documents(spark, sf_dir),
        Vocabulary.load(resolve_tokenizer_path(SUBWORD_VOCABULARY)),
        ~held_out,
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, sf_dir),
        folder,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return read_token_checksums(spark, folder)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampled word count in a mix of 150% of the corpus, with at most two passes per source."""
    docs = _read_documents(spark, sf_dir)
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    ).drop("spans")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained using the positive labels in four of five folds."""
    held_out = in_fold(5, 0)
    trusted = read_table(spark, sf_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = score_quality(_read_documents(spark, sf_dir), trusted)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files in `folder`, replacing each document's token ids with their CRC-32 checksum."""
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")

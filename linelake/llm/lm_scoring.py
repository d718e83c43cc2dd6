"""Score documents by their marginal probability under a unigram model of subword pieces.

The model samples pieces independently from an existing vocabulary until it emits an end-of-sequence
(EOS) token. A document's probability is the sum over all segmentations of its words. Pieces never
span words, so a document's lattice is a chain of word lattices: the forward algorithm runs once per
distinct word in the corpus, and the word scores are summed per document.

The most frequent words are broadcast, which also removes all hot keys from the join on the remaining words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
)
from sentencepiece import SentencePieceProcessor

from linelake.llm.arrays import lengths_to_offsets, list_sums
from linelake.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    list_array,
    map_batches,
    map_chunks,
    numbers,
    lookup_indices,
    sum_counts_by_key,
)
from linelake.llm.corpus import get_texts_by_id
from linelake.llm.lattice import Lattice, Trie
from linelake.llm.words import LOWER_CASE, split_words
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import materialize, scratch_tables

_TEXT_CHUNK_BYTES = 2 << 20
_LATTICE_CHUNK_BYTES = 1 << 17
# Together with `broadcast_words`, this caps the broadcast size.
_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Subword pieces as bytes, with their probabilities. A leading space starts a word, and every byte is a piece."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Vocabulary:
        """Build a vocabulary from weights, adding missing bytes at the minimum weight so any text can be tokenized."""
        weights = (
            dict.fromkeys((bytes([code]) for code in range(256)), min(weights.values()))
            | weights
        )
        return cls(
            list(weights), np.array(list(weights.values())) / sum(weights.values())
        )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a vocabulary from the pieces and scores of a SentencePiece model.

        A unigram model's scores are log probabilities. A BPE model's scores are negated integer
        ranks, which are converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        weights = (
            1 / (1 + np.clip(-scores, 0, len(ids)))
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        return cls.of(
            dict(
                zip(
                    (
                        piece.replace("▁", " ").encode()
                        for piece in model.id_to_piece(ids)
                    ),
                    weights,
                )
            )
        )


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    em_steps: int = 1,
    broadcast_words: int = 100_000,
) -> DataFrame:
    """Score each document and return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Tokens are the words, split on ASCII whitespace and with A-Z lowercased, followed by one EOS token.
    `is_training` is a predicate on `doc_id` and `text` that selects the training set. That set is used
    to count words and to adapt the vocabulary's probabilities over `em_steps` of expectation
    maximization; 0 steps leaves them unchanged. `score` is the log10 probability of the text, and
    `base_score` is the same under a word model with add-one smoothing. `n_known` counts the tokens seen
    in training, and `train_tokens` is the total number of training tokens.

    A null or empty text has only the EOS token. Long texts and words are not truncated. With no training
    documents, all tokens are unknown and the vocabulary is unchanged. Null and duplicate ids are handled
    as in `deduplicate_by_id`, other columns are ignored, and empty input produces an empty result.
    """
    sc = docs.sparkSession.sparkContext
    texts = get_texts_by_id(docs).withColumn(
        "is_training", coalesce(is_training, lit(False))
    )
    trie = sc.broadcast(tuple(Trie.of(vocabulary.pieces)))
    probabilities = vocabulary.probabilities
    with scratch_tables(docs.sparkSession, "lexicon") as save:
        partial_counts = map_batches(texts, _count_words, "word binary, count bigint")
        word_counts = save(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_eos = texts.filter("is_training").count()
        num_words, num_distinct, is_frequent = _summarize_word_counts(
            word_counts, broadcast_words
        )
        num_pieces = num_words
        for _ in range(em_steps):
            # The original probabilities act as a prior with a total weight of one pseudocount per piece.
            piece_counts = _compute_expected_piece_counts(
                word_counts, trie, probabilities
            )
            num_pieces = piece_counts.sum()
            probabilities = (
                piece_counts + len(piece_counts) * vocabulary.probabilities
            ) / (num_pieces + len(piece_counts))
        eos_probability = (num_eos + 1) / (num_pieces + num_eos + 2)

        score_words = partial(
            _score_words,
            trie=trie,
            log_weights=np.log(probabilities * (1 - eos_probability)),
        )
        lexicon = save(
            map_batches(
                word_counts, score_words, "word binary, count bigint, score double"
            )
        )
        frequent_bc = sc.broadcast(lexicon.filter(is_frequent).toArrow())
        schema = "doc_id bigint, words bigint, known bigint, base double, score double, rare array<binary>"
        partial_scores = save(
            map_chunks(
                texts,
                partial(_sum_frequent_word_scores, frequent=frequent_bc),
                schema,
                _TEXT_CHUNK_BYTES,
            )
        )
        totals = _add_rare_word_scores(partial_scores, lexicon)

        num_tokens = col("words") + 1
        smoothed_total = num_words + num_eos + num_distinct + (num_eos > 0) + 1
        return materialize(
            totals.select(
                "doc_id",
                num_tokens.alias("n_tokens"),
                (col("known") + int(num_eos > 0)).alias("n_known"),
                lit(num_words + num_eos).cast("bigint").alias("train_tokens"),
                (
                    col("base")
                    + math.log10(num_eos + 1)
                    - num_tokens * math.log10(smoothed_total)
                ).alias("base_score"),
                (col("score") + math.log10(eos_probability)).alias("score"),
            )
        )


def _summarize_word_counts(
    word_counts: DataFrame, broadcast_words: int
) -> tuple[int, int, Column]:
    """Return the total and distinct training word counts, and a filter for at most `broadcast_words` frequent words."""
    log_bucket = floor(16 * log2("count"))
    histogram = (
        word_counts.filter(col("count") > 0)
        .groupBy(log_bucket)
        .agg(F.max("count"), count("*"), F.sum("count"))
    )
    num_words, num_distinct, count_threshold = 0, 0, 0
    for _, bucket_max, bucket_size, bucket_total in sorted(
        histogram.collect(), reverse=True
    ):
        num_words = num_words + bucket_total
        num_distinct = num_distinct + bucket_size
        if num_distinct > broadcast_words:
            count_threshold = max(count_threshold, bucket_max)
    return (
        num_words,
        num_distinct,
        (col("count") > count_threshold)
        & (length("word") <= _MAX_BROADCAST_WORD_LENGTH),
    )


def _compute_expected_piece_counts(
    word_counts: DataFrame, trie: Broadcast, probabilities: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count over the training words (the E-step)."""

    def run_e_step(batches: Batches) -> Iterator[Columns]:
        piece_counts = np.zeros(len(probabilities))
        log_weights = np.log(probabilities)
        for chunk in iter_chunks(batches, _LATTICE_CHUNK_BYTES, "word"):
            piece_counts += Lattice(
                chunk["word"], Trie(*trie.value), log_weights
            ).expected_counts(numbers(chunk["count"]))
        yield np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

    partial_counts = map_batches(
        word_counts.filter(col("count") > 0), run_e_step, "piece bigint, uses double"
    )
    piece_ids, piece_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(
        piece_ids.to_numpy(), piece_counts.to_numpy(), len(probabilities)
    )


def _add_rare_word_scores(partial_scores: DataFrame, lexicon: DataFrame) -> DataFrame:
    rare_words = null_safe_join(
        partial_scores.select("doc_id", explode("rare").alias("word")),
        lexicon,
        ["word"],
        "inner",
    )
    is_known = (col("count") > 0).cast("bigint")
    base_score = log10(col("count") + 1)
    combined = partial_scores.drop("rare").union(
        rare_words.select("doc_id", lit(0), is_known, base_score, "score")
    )
    return combined.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in combined.columns[1:]]
    )


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Count words in the training documents. Words found only in other documents are included with a count of 0."""

    def count_chunk(docs: pa.RecordBatch) -> pa.Table:
        words = split_words(docs["text"], LOWER_CASE)
        codes, dictionary = words.encoded()
        counts = np.bincount(
            codes[np.repeat(numbers(docs["is_training"]), words.counts)],
            minlength=len(dictionary),
        )
        return pa.table({"word": pc.binary_slice(dictionary, 0, -1), "count": counts})

    return sum_counts_by_key(
        map(count_chunk, iter_chunks(batches, _TEXT_CHUNK_BYTES)), ["word"]
    )


def _score_words(
    batches: Batches, trie: Broadcast, log_weights: np.ndarray
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, _LATTICE_CHUNK_BYTES, "word"):
        yield *chunk.columns, Lattice(
            chunk["word"], Trie(*trie.value), log_weights
        ).log_marginals() / math.log(10)


def _sum_frequent_word_scores(
    docs: pa.RecordBatch, frequent: Broadcast[pa.Table]
) -> Columns:
    """Return each document's partial sums over its frequent words, and a list of its remaining words."""
    words = split_words(docs["text"], LOWER_CASE)
    codes, dictionary = words.encoded()
    distinct_words, (frequent_words, counts, scores) = (
        pc.binary_slice(dictionary, 0, -1),
        frequent.value.columns,
    )
    lookup_idx = lookup_indices(
        distinct_words, frequent_words.combine_chunks().cast(distinct_words.type)
    )[codes]
    # Lookup misses have index -1, which selects these appended zeros.
    counts, scores = np.append(counts.to_numpy(), 0), np.append(scores.to_numpy(), 0.0)
    sums = [
        list_sums(values[lookup_idx], words.bounds)
        for values in (counts > 0, np.log10(counts + 1), scores)
    ]
    rare_words = list_array(
        distinct_words.take(codes[lookup_idx < 0]),
        lengths_to_offsets(list_sums(lookup_idx < 0, words.bounds)),
    )
    return docs["doc_id"], words.counts, *sums, rare_words

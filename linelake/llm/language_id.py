"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored as one bitmask per slot, with a bit per language, so ANDing an n-gram's slots gives all
languages that contain it. A text's hits are counted per language and corrected for each filter's
expected false positives. The language with the highest corrected hit rate is predicted.

N-grams are extracted from the UTF-8 bytes of the lowercased text, after replacing each run of
non-letter ASCII characters with a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from linelake.llm.arrays import sliding_uint64, concat_ranges, mix64
from linelake.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    limit_arrow_batch_bytes,
    map_batches,
    numbers,
    sum_counts_by_key,
)
from linelake.llm.corpus import text_or_empty
from linelake.llm.words import LETTERS, SPACE, split_words
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import scratch_tables

UNDETERMINED = "und"

_NGRAM_BYTES = (3, 5)
_NGRAM_BITS = 8 * max(_NGRAM_BYTES)
# An n-gram's slots are three bit fields of one 64-bit hash.
_HASHES, _MOST_SLOT_BITS = 3, 21
# Caps the broadcast size. With more than 256 languages, each gets fewer slots.
_MAX_FILTER_BITS = 1 << 29
_CHUNK_BYTES = 1 << 17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    `masks[plane, slot]` holds the bits of eight `languages`, which are sorted by training text size, descending.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of `lang_pred` and `score`, computed from the `text` column alone.

        The score is the corrected fraction of the text's n-grams found in the language's filter, from
        0 to 1. Long texts are not truncated. Ties go to the language with more training text. The
        result is `UNDETERMINED` with a score of 0 if the text is null or has no letters, or if no
        language was learned.
        """
        limit_arrow_batch_bytes(spark)
        filters_bc = spark.sparkContext.broadcast(
            (self.languages, self.masks, self.false_positive_rates)
        )

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            filters = LanguageFilters(*filters_bc.value)
            chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            return pa.concat_arrays([filters.decide(chunk["text"]) for chunk in chunks])

        # Mark the UDF nondeterministic so Catalyst doesn't inline it into filters on its result and run it twice.
        return predict.asNondeterministic()(make_valid_utf8(text_or_empty()))

    def decide(self, texts: pa.Array) -> pa.StructArray:
        has_letter = numbers(pc.match_substring_regex(texts, r"\p{L}"))
        hit_rates = np.pad(self.shares(texts), ((0, 0), (0, 1)))
        best_idx = np.where(has_letter, hit_rates.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        scores = hit_rates[np.arange(len(best_idx)), best_idx]
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate for each text and language, corrected for expected false positives."""
        num_planes = len(self.masks)
        slot_bits = self.masks.shape[1].bit_length() - 1
        hits = np.zeros((len(texts), num_planes, 8))
        totals = np.zeros(len(texts))
        for ngrams, counts in _extract_ngrams(texts):
            slots, bin_offsets = _hash_slots(ngrams, slot_bits), np.repeat(
                256 * np.arange(len(texts)), counts
            )
            totals += counts
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, plane] += mask_counts @ _BYTE_TO_BITS
        hit_rates = (
            hits.reshape(len(texts), 8 * num_planes)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )


def fit_language_filters(
    docs: DataFrame, min_rate: float = 1e-6, min_ratio: float = 0.25
) -> LanguageFilters:
    """Fit one Bloom filter per language from `text` and `lang`. Rows are not deduplicated; other columns are ignored.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate`, and at
    least `min_ratio` times its highest rate in any language. `min_rate` bounds the filter's fill ratio;
    `min_ratio` excludes quotations and mislabeled text, which would saturate every filter in a large
    corpus. Rows without a `lang` or any n-grams are skipped, and empty input produces no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", make_valid_utf8(text_or_empty()).alias("text")
    )
    with scratch_tables(docs.sparkSession, "languages") as save:
        partial_counts = map_batches(
            labelled, _count_ngrams, "lang string, gram bigint, count bigint"
        )
        counts = save(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = [
            lang
            for lang, _ in sorted(
                totals.collect(), key=lambda row: (-row.total, row.lang)
            )
        ]
        slot_bits = min(
            _MOST_SLOT_BITS,
            (_MAX_FILTER_BITS // max(len(languages), 1)).bit_length() - 1,
        )

        def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
            bits = np.zeros(1 << slot_bits, bool)
            bits[
                np.concatenate(
                    _hash_slots(ngrams["gram"].to_numpy().view(np.uint64), slot_bits)
                )
            ] = True
            return pa.table(
                {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
            )

        rates = null_safe_join(counts, totals, ["lang"]).withColumn(
            "rate", col("count") / col("total")
        )
        frequent_ngrams = rates.filter(col("rate") >= min_rate)
        with_max_rate = frequent_ngrams.withColumn(
            "top", F.max("rate").over(Window.partitionBy("gram"))
        )
        typical_ngrams = with_max_rate.filter(
            col("rate") >= min_ratio * col("top")
        ).select("lang", "gram")
        filters = dict(
            typical_ngrams.groupBy("lang")
            .applyInArrow(build_bloom_filter, "lang string, bits binary")
            .collect()
        )

    masks = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, lang in enumerate(languages):
        bits = np.unpackbits(
            np.frombuffer(filters.get(lang, b"\0"), np.uint8), count=1 << slot_bits
        )
        masks[lang_idx // 8] |= bits << lang_idx % 8
        fill_ratios[lang_idx] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios**_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including rows with null or duplicate ids.

    Requires no shuffle. See `LanguageFilters.prediction` for edge cases.
    """
    return docs.select(
        "doc_id", filters.prediction(docs.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep the rows whose text scores at least `min_score` in a learned language, preserving all columns."""
    scored = docs.select(
        struct("*").alias("row"), filters.prediction(docs.sparkSession).alias("found")
    )
    is_known = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored.filter(is_known).select("row.*")


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the integer-encoded n-grams of all texts and the count per text."""
    words = split_words(pc.utf8_lower(texts), LETTERS)
    # Each text's trailing space doubles as the next text's leading space.
    byte_windows = sliding_uint64(np.insert(words.data, 0, SPACE))[:-1]
    bounds = words.offsets[words.bounds]
    for length in _NGRAM_BYTES:
        trim_counts = np.minimum(np.diff(bounds), length - 2)
        in_bounds = np.ones(len(byte_windows), bool)
        in_bounds[concat_ranges(bounds[1:] - trim_counts, trim_counts)] = False
        yield (byte_windows & np.uint64((1 << 8 * length) - 1))[in_bounds], np.diff(
            bounds
        ) - trim_counts


def _hash_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        (hashes >> _MOST_SLOT_BITS * field) & ((1 << slot_bits) - 1)
        for field in range(_HASHES)
    ]


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    def count_chunk(docs: pa.RecordBatch) -> pa.Table:
        langs = docs["lang"].dictionary_encode()
        lang_prefixes = numbers(langs.indices).astype(np.int64) << _NGRAM_BITS
        packed_keys = [
            ngrams.view(np.int64) | np.repeat(lang_prefixes, counts)
            for ngrams, counts in _extract_ngrams(docs["text"])
        ]
        keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        lang_idx, ngram = np.divmod(keys, 1 << _NGRAM_BITS)
        return pa.table(
            {"lang": langs.dictionary.take(lang_idx), "gram": ngram, "count": counts}
        )

    return sum_counts_by_key(map(count_chunk, iter_chunks(batches)), ["lang", "gram"])

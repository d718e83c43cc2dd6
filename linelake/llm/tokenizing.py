"""Batch tokenization with the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from linelake.llm.arrays import lengths_to_offsets, concat_ranges
from linelake.llm.batches import binary_array, flatten_binary, numbers, lookup_indices
from linelake.llm.words import LOWER_CASE, SPACE, Words, split_words

# Returns the concatenated token ids of all texts and the offsets that delimit each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A task clears its cache of words and token ids once it exceeds this size.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256
# Lowercase Latin, Greek and Cyrillic letters. Words made up of these need no normalization or splitting.
_PLAIN_LETTERS = ("az", "ßö", "øÿ", "αω", "ая")
_PLAIN_WORD = (
    "^[" + "".join(f"{first}-{last}" for first, last in _PLAIN_LETTERS) + "]+ $"
)
_PROBE_TEXT = (
    "It's A\tMIX,.\n\v\f\rof e.g. 12,5 É, e\N{COMBINING ACUTE ACCENT} <|words|> "
    + "".join(
        chr(code)
        for first, last in _PLAIN_LETTERS
        for code in range(ord(first), ord(last) + 1)
    )
)


def load_encoder(definition: str) -> Encoder:
    """Build an encoder that tokenizes full texts without special tokens, truncation or padding.

    Special-token strings in the input are treated as ordinary text. A `WordEncoder` is used if the
    tokenizer has an end-of-word suffix and both produce the same ids on a probe text.
    """
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    text_encoder = partial(_encode_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    has_custom_tokens = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if has_custom_tokens or not getattr(tokenizer.model, "end_of_word_suffix", None):
        return text_encoder
    word_encoder = WordEncoder(tokenizer)
    return (
        word_encoder
        if np.array_equal(word_encoder(probe)[0], text_encoder(probe)[0])
        else text_encoder
    )


class WordEncoder:
    """Caching encoder for tokenizers that lowercase, drop whitespace and split letters from punctuation.

    Such tokenizers encode each word independently of its context, so only cache misses need to be
    tokenized. For prose, those are a small fraction of the words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _lowercase_ascii(split_words(_separate_punctuation(texts)))
        codes, distinct_words = words.encoded()
        cache_idx = self._entries(distinct_words)
        lengths = self._bounds[cache_idx + 1] - self._bounds[cache_idx]
        # Gather this batch's token ids into a small table first, for better locality in the lookups below.
        token_ids = self._ids[concat_ranges(self._bounds[cache_idx], lengths)]
        starts = lengths_to_offsets(lengths)[:-1]
        lengths = lengths[codes]
        return (
            token_ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        word_idx = lookup_indices(self._words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx[word_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        is_plain = numbers(
            pc.match_substring_regex(
                distinct_words.take(misses).cast(pa.large_string()), _PLAIN_WORD
            )
        )
        cache_idx[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = distinct_words.take(misses[is_plain])
        other_words = distinct_words.take(misses[~is_plain])
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        for token_ids, bounds in (
            self._encode_plain(plain_words),
            _encode_texts(self._tokenizer, other_words),
        ):
            self._ids, self._bounds = np.append(self._ids, token_ids), np.append(
                self._bounds, len(self._ids) + bounds[1:]
            )
        return cache_idx

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode batches of words directly with the tokenizer's model, recovering boundaries from end-of-word tokens."""
        data, offsets = flatten_binary(words)
        token_ids, _ = _encode_texts(
            self._bare,
            binary_array(data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))),
        )
        bounds = np.append(0, np.flatnonzero(self._ends_word[token_ids]) + 1)
        return (
            (token_ids, bounds)
            if len(bounds) == len(offsets)
            else _encode_texts(self._tokenizer, words)
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    strings = numbers(texts.cast(pa.large_string()))
    token_ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in strings
    ]
    return np.fromiter(chain.from_iterable(token_ids), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, token_ids), np.int64)
    )


def _lowercase_ascii(words: Words) -> Words:
    """Lowercase ASCII letters, leaving words that contain a combining accent unchanged.

    A tokenizer may compose accents before lowercasing, and some accents compose only with lowercase letters.
    All accents that compose with ASCII letters are in U+0300 to U+036F, so their UTF-8 lead byte is CC or CD.
    """
    accent_offsets = np.flatnonzero((words.data == 0xCC) | (words.data == 0xCD))
    accented_idx = np.unique(
        np.searchsorted(words.offsets, accent_offsets, "right") - 1
    )
    preserved_offsets = concat_ranges(
        words.offsets[accented_idx],
        words.offsets[accented_idx + 1] - words.offsets[accented_idx],
    )
    data = np.frombuffer(bytearray(words.data).translate(LOWER_CASE), np.uint8)
    data[preserved_offsets] = words.data[preserved_offsets]
    return words._replace(data=data)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following comma or period, so the word reuses its unpunctuated cache entry."""
    data, bounds = flatten_binary(texts)
    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    punct_offsets = punct_offsets[
        (data[punct_offsets - 1] >= ord("a")) & (data[punct_offsets - 1] <= ord("z"))
    ]
    return binary_array(
        np.insert(data, punct_offsets, SPACE),
        bounds + np.searchsorted(punct_offsets, bounds),
    )

"""Subword tokenization with a pretrained tokenizer."""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from billsentry.llm.workers import pack_binary, unpack_binary

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

_WORD_CACHE_SIZE = 500_000
_OTHER_WORD_CACHE_SIZE = 100_000
_WORDS_PER_CALL = 50
_SPACING_PROBE = " It's 12  o'clock,\tÉmile!\n\nsee\x0bthe\x0cend\r\n"

# Ranges of Latin, Greek and Cyrillic letters that remain one character when composed and lowercased.
_LETTERS = ("AZ", "az", "ÀÖ", "Øö", "øį", "ıſ", "ΑΡ", "Σώ", "Ѐџ")
_CLOSING_MARKS = ".,;:!?"
_PLAIN_WORD = f"^[{''.join(map('-'.join, _LETTERS))}]+[{_CLOSING_MARKS}]*$"
_PLAIN_PROBE = "a The quick, BROWN fox. jumPs?! over... lazy; dogs: " + " ".join(
    f"{chr(code) * 2}."
    for first, last in _LETTERS
    for code in range(ord(first), ord(last) + 1)
)

# Byte-level models read bytes as Latin-1, but map non-printable bytes to code points from 256 up.
_NON_PRINTABLE_BYTE_MAP = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BYTE_ALPHABET = bytes(range(256)).decode("latin-1").translate(_NON_PRINTABLE_BYTE_MAP)


class SplitTexts(NamedTuple):
    """Texts split on ASCII whitespace. Each text has at least one word, which may be empty."""

    distinct: pa.BinaryArray
    # ``words`` holds dictionary indices into ``distinct``; ``edges`` holds text offsets into ``words``.
    words: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> SplitTexts:
        """Split UTF-8 texts into dictionary-encoded words."""
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = split.flatten().view(pa.binary()).dictionary_encode()
        return cls(words.dictionary, words.indices.to_numpy(), split.offsets.to_numpy())


class Subwords:
    """A ``tokenizers`` definition, read once and broadcast so workers do not need the file.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory given by ``TOKENIZER_DIR``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> None:
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, texts: pa.BinaryArray, split: SplitTexts | None = None
    ) -> pa.BinaryArray:
        """Encode each UTF-8 text as token ids followed by ``end_id``, packed as ``dtype``.

        Pass a precomputed ``split`` to avoid splitting the texts again.
        """
        ids, offsets = _get_encoder(self._definition.value, self.dtype).encode(
            texts, split
        )
        return pack_binary(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


class _TextEncoder:
    """Fallback encoder that works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self.tokenizer, self.dtype = tokenizer, dtype

    def encode(
        self, texts: pa.BinaryArray, split: SplitTexts | None
    ) -> tuple[np.ndarray, ...]:
        """Return a flat array of token ids and each text's offsets into it."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = [
            np.array(_token_ids(self.tokenizer, text), self.dtype).tobytes()
            for text in decoded
        ]
        return unpack_binary(pa.array(ids, pa.binary()), self.dtype)


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per word, for tokenizers that discard whitespace."""

    def __init__(
        self, tokenizer: Tokenizer, dtype: np.dtype, cache_size: int = _WORD_CACHE_SIZE
    ):
        super().__init__(tokenizer, dtype)
        self._room = cache_size
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.BinaryArray, split: SplitTexts | None
    ) -> tuple[np.ndarray, ...]:
        split = split or SplitTexts.of(texts)
        ids, word_offsets = unpack_binary(
            self.encode_words(split.distinct).take(split.words), self.dtype
        )
        return ids, word_offsets[split.edges]

    def encode_words(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each word."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(indices, self._tokenize([words[i] for i in indices])):
                encoded[i] = self._known[words[i]] = ids
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(len(self._known) - self._room):
            self._known.popitem()
        return pa.array(encoded, pa.binary())

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        decoded = b" ".join(words).decode(errors="replace")
        encoding = self.tokenizer.encode(decoded, add_special_tokens=False)
        word_starts = accumulate(
            (len(word) + 1 for word in decoded.split(" ")), initial=0
        )
        first_token_indices = np.searchsorted(
            [start for start, _ in encoding.offsets], list(word_starts)
        )
        buffer = np.array(encoding.ids, self.dtype).tobytes()
        offsets = first_token_indices * self.dtype.itemsize
        return [buffer[start:end] for start, end in pairwise(offsets.tolist())]


class _PlainWordEncoder(_WordEncoder):
    """Fast path for byte-level tokenizers that also lowercase and split on punctuation.

    Words matching ``_PLAIN_WORD`` are lowercased and split into letters and trailing punctuation a
    batch at a time, so all variants of a word share one cache entry. Cache misses go directly to
    the tokenizer's model, skipping the normalization and pre-tokenization that dominate runtime.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        super().__init__(tokenizer, dtype, _OTHER_WORD_CACHE_SIZE)
        self._pieces = _PieceEncoder(tokenizer, dtype)

    def encode_words(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(
            distinct_words.view(pa.string()), _PLAIN_WORD
        )
        plain_words = pc.utf8_lower(distinct_words.filter(is_plain).view(pa.string()))
        buffer, offsets = unpack_binary(plain_words, np.uint8)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(
            pc.ascii_rtrim(plain_words, _CLOSING_MARKS)
        ).to_numpy()
        pieces = pack_binary(buffer, split_offsets).dictionary_encode()
        encoded_pieces = self._pieces.encode_words(pieces.dictionary).take(
            pieces.indices
        )
        ids, piece_offsets = unpack_binary(encoded_pieces, self.dtype)
        fallback_ids = super().encode_words(distinct_words.filter(pc.invert(is_plain)))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(
            [pack_binary(ids, piece_offsets[::2]), fallback_ids]
        ).take(indices)


class _PieceEncoder(_WordEncoder):
    """Encoder for pieces of text that are already normalized and pre-tokenized."""

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        decoded, _ = charmap_decode(b" ".join(words), "strict", _BYTE_ALPHABET)
        tokenized = map(
            self.tokenizer.model.tokenize, decoded.split(_BYTE_ALPHABET[ord(" ")])
        )
        type_code = self.dtype.char
        return [
            array(type_code, [token.id for token in tokens]).tobytes()
            for tokens in tokenized
        ]


def _token_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str, dtype: np.dtype) -> _TextEncoder:
    """Return a compatible encoder, cached per worker process and reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    per_word_ids = [
        token_id
        for word in _SPACING_PROBE.split()
        for token_id in _token_ids(tokenizer, word)
    ]
    if _token_ids(tokenizer, _SPACING_PROBE) != per_word_ids:
        return _TextEncoder(tokenizer, dtype)
    # Added tokens are matched before the model runs, so check that the fast path preserves them too.
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([_PLAIN_PROBE, *added_tokens])
    fast_encoder = _PlainWordEncoder(tokenizer, dtype)
    ids_match = fast_encoder.encode(pa.array([probe.encode()]), None)[
        0
    ].tolist() == _token_ids(tokenizer, probe)
    return fast_encoder if ids_match else _WordEncoder(tokenizer, dtype)

"""Batch tokenization with a word-level cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import string
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabscore.llm.arrays import slices_by_weight

ID_TYPE = np.dtype("<u4")
# When a cache exceeds this size, the newer half is evicted, since it holds the rarer strings.
MAX_CACHE_BYTES = 16 * 1024 * 1024
_BATCH_BYTES = 5 * 1024 * 1024
# A plain word is Latin letters, which normalization never combines, followed by optional punctuation.
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)
_PUNCTUATION = string.punctuation
_PROBE_TEXT = f" It's  3 o'clock,\n\tsay the CAFÉ's 12 clocks?! {_LATIN_LETTERS}."


class _EncodingCache:
    """Applies ``encode`` to an array of strings and caches the results in compact Arrow arrays."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > MAX_CACHE_BYTES:
            self._keys, self._values = (
                cached[: len(cached) // 2] for cached in (self._keys, self._values)
            )
        # Dictionary encoding orders values by first appearance, so cached keys keep their indices.
        num_cached = len(self._keys)
        dict_encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        new_keys = dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        self._values = pa.concat_arrays(
            [self._values, pa.array(map(self._encode, new_keys), pa.binary())]
        )
        self._keys = dict_encoded.dictionary
        return self._values.take(dict_encoded.indices[num_cached:])


class Encoder:
    """Encodes texts exactly as a ``tokenizers`` definition does, without adding special tokens.

    If the tokenizer discards whitespace and splits punctuation from words, a text's ids are the concatenation of
    its words' ids. Words repeat so often that caching them saves 90% of the work, and an uncached plain word is
    passed directly to the tokenizer's model. This behavior is checked on a probe text, and tokenizers that fail
    the check fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {
            ord(letter): self._spell(letter) for letter in _LATIN_LETTERS
        }
        self._letters, self._others = _EncodingCache(
            self._encode_letters
        ), _EncodingCache(self._whole)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        may_split_words = any(
            content[0].isalpha() or " " in content for content in added_tokens
        )
        self.by_word = not may_split_words and self._word_by_word(
            pa.array([_PROBE_TEXT])
        ) == [self._whole(_PROBE_TEXT)]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        for rows in slices_by_weight(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
            yield from (
                self._word_by_word(texts[rows])
                if self.by_word
                else map(self._whole, texts[rows].to_pylist())
            )

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_plain = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        if self._spellings[ord("A")] == self._spellings[ord("a")]:
            letters = pc.ascii_lower(letters)
        encoded_parts = self._letters(pc.if_else(is_plain, letters, "")), self._others(
            pc.if_else(is_plain, suffixes, words)
        )
        ids = pc.binary_join_element_wise(*encoded_parts, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_letters(self, letters: str) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._spellings))
            ]
        )

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer is not None
            else normalized
        )


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return the worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

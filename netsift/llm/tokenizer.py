"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from netsift.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    slice_texts_by_size,
    to_list_array,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 32
_BYTES_PER_CALL = 2**15
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer's JSON file on the driver, by default the byte-level one in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across a space that is followed by a visible character. Texts are split there,
    and each distinct word is encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.content.isascii() and not (" " in token.content or token.rstrip)
                for token in added_tokens
            )
        )
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            _SPACE_LEAD_BYTES + [token.content.encode()[0] for token in added_tokens]
        ] = False
        token_to_id = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's token count. Null is treated as empty."""
        if not self._by_word:
            return flatten_lists(self._encode_each(texts.fill_null("")))
        data, offsets = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, tokens_per_word = flatten_lists(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids, np.diff(
            lengths_to_offsets(tokens_per_word)[np.searchsorted(word_offsets, offsets)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = self._starts_word[data[space_positions + 1]]
        return is_boundary

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_idx = np.array(pc.index_in(words, self._words).fill_null(-1))
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words at safe boundaries, encode them together, and split the ids by token byte length."""
        data, offsets = flatten_bytes(words)
        joins_previous = self._safe_cuts(data)[offsets] & np.append(
            np.diff(offsets) > 1, False
        )
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = flatten_lists(
            self._encode_each(
                to_binary_array(data, offsets[~joins_previous]).cast(pa.string())
            )
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ChunkedArray:
        batches = (
            texts[row_slice].to_pylist()
            for row_slice in slice_texts_by_size(texts, _BYTES_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.chunked_array(
            [
                pa.array([encoding.ids for encoding in batch], _TOKEN_IDS_TYPE)
                for batch in encoded_batches
            ],
            _TOKEN_IDS_TYPE,
        )

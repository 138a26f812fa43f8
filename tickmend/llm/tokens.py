"""Batch encoding of texts to token IDs using a `tokenizers` definition."""

import json
import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickmend.llm.batches import sizes_to_offsets, expand_group_indices, flatten_bytes

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_TEXT = 100
# Lookup by leading byte: True if a UTF-8 character starting with that byte can never be whitespace.
_STARTS_WORD = np.array(
    [value > 0x20 and value not in (0xC2, 0xE1, 0xE2, 0xE3) for value in range(256)]
)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


class TextEncoder:
    """Batch encoder that produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges across the space before a word or the punctuation after it. For such
    tokenizers, texts are split at those boundaries and each distinct word is encoded once and cached, which is
    several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_before_words(self._tokenizer)
        # A byte-level vocabulary uses one character per byte, so a token's length is its size in bytes.
        vocabulary = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in vocabulary])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token IDs and each text's offsets into them."""
        if not self._by_words:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _spaces_before_words(data)
        is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary).take(words.indices.to_numpy())
        token_counts = np.diff(self._bounds).take(cache_indices)
        word_indices, token_positions = expand_group_indices(token_counts)
        ids = self._ids.take(
            self._bounds.take(cache_indices).take(word_indices) + token_positions
        )
        return (
            ids,
            sizes_to_offsets(token_counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._entry_of: dict[str, int] = {}
        self._ids, self._bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any that are missing."""
        keys = words.to_numpy(zero_copy_only=False)
        if len(self._entry_of) > _WORD_CACHE_SIZE:
            self._forget()
        cache_indices = np.fromiter(
            map(self._entry_of.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._entry_of) + np.arange(len(misses))
        self._entry_of.update(zip(keys[misses], cache_indices[misses].tolist()))
        # Concatenate words with a leading space to encode them together, then split the tokens by byte length.
        data, offsets = flatten_bytes(words.take(misses))
        is_boundary = ~_spaces_before_words(data)[offsets]
        is_boundary[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(
            _to_string_array(data, offsets[is_boundary]).to_pylist()
        )
        end_offsets = len(self._ids) + np.searchsorted(
            sizes_to_offsets(self._token_bytes.take(ids)), offsets[1:]
        )
        self._ids, self._bounds = np.concatenate([self._ids, ids]), np.concatenate(
            [self._bounds, end_offsets]
        )
        return cache_indices


def _spaces_before_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each space that is followed by a word."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & _STARTS_WORD.take(data[1:])
    return mask


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_byte_level = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }.items() <= config.items()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    split_safe = (
        re.fullmatch(r"[<>|\w]+", token.content, re.ASCII)
        and not (token.lstrip or token.rstrip)
        for token in added_tokens
    )
    return is_byte_level and tokenizer.normalizer is None and all(split_safe)

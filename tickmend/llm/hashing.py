"""Vectorised 64-bit hashes of substrings, words and word n-grams."""

import numpy as np
import pyarrow as pa

from tickmend.llm.batches import sizes_to_offsets, expand_group_indices, flatten_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every substring of `width` bytes, indexed by start position."""
    hashed_width = min(width, 8)
    hashes = sliding_uint64(data) >> (64 - 8 * hashed_width)
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_width += step
    return mix64(hashes[: max(len(data) - width + 1, 0)])


def word_hashes(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each maximal run of word bytes in non-null texts, and the per-text offsets into the hashes.

    `is_word_byte` is a boolean lookup table indexed by byte value, and must be false for the space character.
    """
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    in_word = is_word_byte.take(data)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_chunks = (ends - starts + 7) // 8
    word_indices, chunk_indices = expand_group_indices(n_chunks)
    chunk_starts = starts[word_indices] + 8 * chunk_indices
    remaining_bytes = (ends[word_indices] - chunk_starts).astype(np.uint64)
    chunk_hashes = mix64(
        (
            sliding_uint64(data)[chunk_starts]
            >> (64 - 8 * np.minimum(remaining_bytes, 8))
        )
        + remaining_bytes * _GOLDEN
    )
    hashes = np.diff(prefix_sums(chunk_hashes)[sizes_to_offsets(n_chunks)])
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def ngram_hashes(token_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every n-gram of `token_hashes`, indexed by start position."""
    n_ngrams = max(len(token_hashes) - n + 1, 0)
    hashes = token_hashes[:n_ngrams]
    for offset in range(1, n):
        hashes = hashes * _GOLDEN + token_hashes[offset : offset + n_ngrams]
    return mix64(hashes)


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums modulo 2^64 with a leading zero, so a difference is an order-independent hash of a range."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    return sums

"""Helpers to view Arrow batches as flat NumPy arrays and to split them to bound task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` of text in the non-null `column`, or a single oversized row."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` to about `rows` rows per batch, keeping equal keys in one batch."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        keys, start = combined[key].to_numpy(), 0
        while start + rows < len(keys) and keys[start + rows] != keys[-1]:
            stop = np.searchsorted(keys, keys[start + rows], "right")
            yield combined.slice(start, stop - start)
            start = stop
        remainder = [combined.slice(start)]
    yield from (batch for batch in remainder if batch.num_rows)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null texts; text `i` is `data[offsets[i]:offsets[i + 1]]`."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of non-null lists and the list offsets into them."""
    return lists.flatten(), sizes_to_offsets(lists.value_lengths().to_numpy())


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets. This is the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )

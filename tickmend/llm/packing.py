"""Pack tokenised documents into fixed-capacity sequences using harmonic bin packing (Lee and Lee, 1985).

A piece with a length in (capacity / (j + 1), capacity / j] belongs to size class `j`, and a sequence of that class
holds exactly `j` pieces. Packing therefore reduces to counting, which runs independently in each hash partition (lane).

Packing whole documents this way wastes about a fifth of every sequence. A document that would need too much padding
is therefore split into the longest piece that fits its class within the padding limit, and a much shorter remainder.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    rank,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
)

from tickmend.llm.batches import expand_group_indices, split_batches_by_bytes
from tickmend.llm.frames import text_or_empty
from tickmend.llm.tokens import TextEncoder

ID_BYTES = 4
# Per-document overhead added to the text size when sizing lanes.
_ROW_BYTES = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    lane_bytes: int = 2**24,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign the pieces to sequences. Return one row per piece:

    - `doc_id`, and `doc_tokens`, the document's token count including the trailing `end_id`;
    - `start` and `length` within the document, and the token `ids` as little-endian unsigned 32-bit integers;
    - `sequence_id`, and the `offset` in that sequence. Pieces are contiguous from offset 0.

    Padding takes up at most the fraction `max_padding` of a sequence, except in the last sequence of each lane (about
    `lane_bytes` of text). A larger fraction means fewer splits. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just `end_id`. Every row is treated as a document, including duplicates and rows
    with a null id, and empty input produces no pieces. Only `doc_id` and `text` are read, and `tokenizer_file` is read
    only on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text", 2**21):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            ids, doc_bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_bounds[1:], end_id).astype("<u4")
            doc_bounds = doc_bounds + np.arange(len(doc_bounds))
            piece_bounds = compute_piece_bounds(doc_bounds, capacity, max_padding)
            doc_idx = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
            buffers = [
                None,
                pa.py_buffer((piece_bounds * ID_BYTES).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "doc_tokens": np.diff(doc_bounds)[doc_idx],
                    "start": piece_bounds[:-1] - doc_bounds[doc_idx],
                    "length": np.diff(piece_bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    pieces = texts.mapInArrow(
        tokenise_and_split,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
    )
    (n_bytes,) = docs.select(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()
    return _assign_to_sequences(
        pieces, capacity, lanes=math.ceil((n_bytes or 1) / lane_bytes)
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `doc_ids`, `lengths` and the padded `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(padding_id.to_bytes(ID_BYTES, "little"))
    )
    columns = (
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        padded.alias("ids"),
    )
    return (
        pieces.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


def compute_piece_bounds(
    doc_bounds: np.ndarray, capacity: int, max_padding: float
) -> np.ndarray:
    """Split non-empty documents into pieces that fit their size classes within `max_padding`; return the boundaries."""
    lengths = np.arange(1, capacity + 1)
    allowed_lengths = lengths[capacity % lengths <= max_padding * capacity]
    doc_idx, piece_idx = expand_group_indices(np.diff(doc_bounds) // capacity + 1)
    piece_bounds = [doc_bounds[doc_idx] + piece_idx * capacity]
    ends = doc_bounds[1:]
    remainders = np.diff(doc_bounds) % capacity
    while remainders.any():
        ends = ends[remainders > 0]
        remainders = remainders[remainders > 0]
        remainders = (
            remainders
            - allowed_lengths[np.searchsorted(allowed_lengths, remainders, "right") - 1]
        )
        piece_bounds.append(ends - remainders)
    return np.unique(np.concatenate(piece_bounds))


def _assign_to_sequences(pieces: DataFrame, capacity: int, lanes: int) -> DataFrame:
    """Assign pieces to sequences by row number within each lane and size class. All windows share one shuffle, by lane.

    A lane's leftover pieces (less than one sequence per class) are concatenated and split at `capacity`.
    """
    # Hash documents with a null id by content, or they would all land in one lane and cause skew.
    lane_sql = (
        f"pmod(xxhash64(doc_id, start, IF(doc_id IS NULL, ids, NULL)), {lanes}) AS lane"
    )
    classified = pieces.selectExpr("*", lane_sql, f"{capacity} DIV length AS class")
    lane_window = Window.partitionBy("lane").orderBy(
        "class", "doc_id", "start", "length"
    )
    running_window = lane_window.rowsBetween(Window.unboundedPreceding, 0)
    class_window = Window.partitionBy("lane").orderBy("class")
    numbered = classified.withColumns(
        {
            "row": row_number().over(lane_window),
            "class_start": rank().over(class_window),
            "class_end": count("*").over(class_window),
            "laid": F.sum("length").over(running_window) - col("length"),
        }
    )
    with_slots = numbered.selectExpr(
        "*",
        "(row - class_start) % class AS slot",
        "row - slot + class - 1 > class_end AS is_left",
    )
    is_bin_start = expr("slot = 0 AND NOT is_left")
    with_bins = with_slots.withColumns(
        {
            "bin": count_if(is_bin_start).over(running_window) - 1,
            "bin_start": F.max(when(is_bin_start, col("laid"))).over(running_window),
            "left_end": F.sum(when(col("is_left"), col("length"))).over(running_window),
        }
    )
    # Each lane has two independent offset ranges: one for full bins and one for leftover pieces.
    with_offsets = with_bins.selectExpr(
        "*",
        f"IF(is_left, left_end - length, bin * {capacity} + laid - bin_start) AS at",
        f"least(length, {capacity} - at % {capacity}) AS head",
    )
    segments_sql = "array(struct(0L AS skip, head AS size), struct(head AS skip, length - head AS size))"
    return (
        with_offsets.selectExpr("*", f"inline({segments_sql})")
        .filter("size > 0")
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "start + skip AS start",
            "size AS length",
            f"substring(ids, int(skip * {ID_BYTES} + 1), int(size * {ID_BYTES})) AS ids",
            f"(((at + skip) DIV {capacity}) * 2 + int(is_left)) * {lanes} + lane AS sequence_id",
            f"(at + skip) % {capacity} AS offset",
        )
    )

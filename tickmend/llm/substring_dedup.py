"""Deduplicate long substrings, keeping only the first occurrence.

A *window* is the `min_length` bytes starting at one position of a text. It is a duplicate if its longest previous
factor is the whole window. A single suffix array over the corpus would shuffle one record per byte, so suffixes are
first partitioned into buckets by their *anchor* (minimizer), the minimum hash of the short substrings in their window.
Equal windows have equal anchors, and adjacent windows usually do too, so they are shuffled together as one *segment*.
A segment whose anchor occurs nowhere else does not need to be shuffled. Each bucket then gets its own suffix array and
longest-previous-factor array. Hashes are used only for partitioning; duplicates are confirmed by comparing bytes.

A bucket that is too large for one task is split into slices by salting. Windows that are the first occurrence within
their slice are reprocessed with a longer, more selective anchor until no bucket is too large.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    expr,
    inline,
    length,
    sort_array,
    struct,
)

from tickmend.llm.batches import (
    unflatten_lists,
    expand_group_indices,
    flatten_bytes,
    flatten_lists,
    split_batches_by_bytes,
    rebatch_by_key,
)
from tickmend.llm.frames import broadcast_join_if_small, select_doc_texts, staged_result
from tickmend.llm.hashing import substring_hashes
from tickmend.llm.suffix_array import longest_previous_factors
from tickmend.operators.frames import look_up, union_all
from tickmend.session import stage

# Anchor length as a fraction of the window length in the first passes. Later passes hash whole windows.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8)
_WINDOWS_PER_SEGMENT = 128
_SCAN_CHUNK_BYTES = 2**15


def remove_repeats(
    docs: DataFrame, min_length: int = 100, bucket_segments: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches may overlap,
    never cross document boundaries, and are evaluated against the original input. Returns one row per document:

    - `doc_id`, and `n_bytes` before removal;
    - `removed`, the maximal removed spans as (`start`, `end`) byte offsets, with `end` exclusive;
    - `kept`, the remaining bytes, and `text`, those bytes decoded with U+FFFD replacing any truncated character.

    Null text is treated as empty. Only `doc_id` and `text` are read. A duplicate row is treated as the same document,
    not as a later copy. Rows with a null `doc_id` are dropped, and empty input produces empty output.
    `bucket_segments` bounds the size of each suffix array and does not affect the result.
    """
    if min_length < 1 or bucket_segments < 2:
        raise ValueError(
            "min_length must be at least 1 and bucket_segments at least 2."
        )
    texts = select_doc_texts(docs).selectExpr("doc_id", "CAST(text AS BINARY) AS data")
    repeated_spans = _find_repeated_spans(
        texts.selectExpr("doc_id", "0 AS start", "data"), min_length, bucket_segments
    )
    span_cols = (
        coalesce(name, array()).cast("array<long>").alias(name)
        for name in ("starts", "ends")
    )
    with_spans = broadcast_join_if_small(
        texts, repeated_spans, "doc_id", "left"
    ).select("doc_id", length("data").alias("n_bytes"), *span_cols, "data")
    return with_spans.mapInArrow(
        _remove_spans, with_spans.drop("data").schema.add("kept", "binary").toNullable()
    ).selectExpr(
        "doc_id",
        "bigint(n_bytes)",
        "zip_with(starts, ends, (start, end) -> struct(start, end)) AS removed",
        "kept",
        "make_valid_utf8(string(kept)) AS text",
    )


@staged_result
def _find_repeated_spans(
    pieces: DataFrame, min_length: int, bucket_segments: int
) -> DataFrame:
    """Return the `starts` and `ends` of the merged spans of duplicate windows, for each document that has any."""
    pass_results = []
    for anchor_ratio in chain(_ANCHOR_LENGTH_RATIOS, repeat(1)):
        segments = _find_candidate_segments(
            pieces,
            min_length,
            max(round(anchor_ratio * min_length), 1),
            bucket_segments,
        )
        buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
        find_duplicates = partial(_judge, min_length=min_length)
        pass_results.append(
            stage(
                buckets.mapInArrow(
                    find_duplicates, "doc_id long, start int, end int, data binary"
                )
            )
        )
        pieces = pass_results[-1].filter("data IS NOT NULL").drop("end")
        if not pieces.count():
            break
    duplicates = union_all(pass_results).filter("data IS NULL")
    spans = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    # All windows have the same length, so spans sorted by start are also sorted by end.
    return spans.selectExpr(
        "doc_id",
        "filter(spans, (span, i) -> (span.start <= get(spans, i - 1).end) IS NOT TRUE).start AS starts",
        "filter(spans, (span, i) -> (get(spans, i + 1).start <= span.end) IS NOT TRUE).end AS ends",
    )


def _find_candidate_segments(
    pieces: DataFrame, min_length: int, anchor_length: int, bucket_segments: int
) -> DataFrame:
    """Return the segments of `pieces` (`doc_id`, `start`, `data`) with a repeated anchor, including their bytes."""
    locations = _locate_candidate_segments(
        pieces, min_length, anchor_length, bucket_segments
    )
    return pieces.join(locations, ["doc_id", "start"]).mapInArrow(
        partial(_extract_segments, min_length=min_length),
        "bucket long, is_sliced boolean, doc_id long, start int, data binary",
    )


@staged_result
def _locate_candidate_segments(
    pieces: DataFrame, min_length: int, anchor_length: int, bucket_segments: int
) -> DataFrame:
    """Return the offsets of the candidate segments in each piece, with the bucket or bucket slice assigned to each."""
    describe = partial(
        _describe_segments, min_length=min_length, anchor_length=anchor_length
    )
    schema = "doc_id long, start int, segments array<struct<anchor: long, offset: int, windows: int, echoes: boolean>>"
    segments = stage(pieces.mapInArrow(describe, schema)).select(
        "doc_id", "start", inline("segments")
    )
    anchor_counts = segments.groupBy("anchor").agg(
        expr("count(*) AS n"), expr("any(echoes) AS echoes")
    )
    buckets = anchor_counts.filter("n > 1 OR echoes").selectExpr(
        "anchor", f"ceil(n / {bucket_segments}) AS slices"
    )
    candidates = look_up(segments, stage(buckets), "anchor")
    bucket_expr = (
        "xxhash64(anchor, pmod(xxhash64(doc_id, start + offset), slices)) AS bucket"
    )
    location = expr(f"struct({bucket_expr}, slices > 1 AS is_sliced, offset, windows)")
    return candidates.groupBy("doc_id", "start").agg(
        collect_set(location).alias("cuts")
    )


def _scan_anchors(
    data: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, their anchors, and the offsets where an anchor recurs."""
    hashes_per_window = min_length - anchor_length + 1
    starts = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    recurrences = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(data) - min_length + 1, _SCAN_CHUNK_BYTES):
        scan_start = max(chunk_start - 1, 0)
        min_hashes = hashes = substring_hashes(
            data[scan_start : chunk_start + _SCAN_CHUNK_BYTES + min_length - 1],
            anchor_length,
        )
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        changes = np.flatnonzero(
            np.concatenate([[chunk_start == 0], min_hashes[1:] != min_hashes[:-1]])
        )
        starts.append(scan_start + changes)
        anchors.append(min_hashes[changes])
        recurrences.append(
            scan_start
            + 1
            + np.flatnonzero(hashes[hashes_per_window:] == min_hashes[:-1])
        )
    return np.concatenate(starts), np.concatenate(anchors), np.concatenate(recurrences)


def _describe_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """List each piece's segments: runs of windows with the same anchor, with long runs split into several parts.

    `echoes` flags a segment that contains its anchor more than once and so may contain duplicates of its own windows.
    """
    for batch in split_batches_by_bytes(batches, "data"):
        data, bounds = flatten_bytes(batch["data"])
        changes, anchors, recurrences = _scan_anchors(data, min_length, anchor_length)
        window_stops = np.maximum(bounds[1:] - min_length + 1, bounds[:-1])
        run_bounds = np.sort(
            np.concatenate([changes, bounds, window_stops]), kind="stable"
        )
        run_idx, part_idx = expand_group_indices(
            -(-np.diff(run_bounds) // _WINDOWS_PER_SEGMENT)
        )
        starts = run_bounds[run_idx] + part_idx * _WINDOWS_PER_SEGMENT
        stops = np.minimum(starts + _WINDOWS_PER_SEGMENT, run_bounds[run_idx + 1])
        piece_idx = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts < window_stops[piece_idx]
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        piece_idx = piece_idx[in_bounds]
        fields = {
            "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(
                np.int64
            ),
            "offset": (starts - bounds[piece_idx]).astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
            "echoes": np.searchsorted(recurrences, stops)
            > np.searchsorted(recurrences, starts, "right"),
        }
        segments = unflatten_lists(
            pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, bounds)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "start": batch["start"], "segments": segments}
        )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data"):
        data, bounds = flatten_bytes(batch["data"])
        locations, location_bounds = flatten_lists(batch["cuts"])
        piece_idx, _ = expand_group_indices(np.diff(location_bounds))
        offsets = locations.field("offset").to_numpy()
        starts = bounds[piece_idx] + offsets
        yield pa.record_batch(
            {
                "bucket": locations.field("bucket"),
                "is_sliced": locations.field("is_sliced"),
                "doc_id": batch["doc_id"].take(piece_idx),
                "start": batch["start"].to_numpy()[piece_idx] + offsets,
                "data": _slice_bytes(
                    data,
                    starts,
                    starts + locations.field("windows").to_numpy() + min_length - 1,
                ),
            }
        )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _judge(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows with null `data`, and unresolved runs from sliced buckets with their `data`."""
    for segments in rebatch_by_key(batches, "bucket", rows=256):
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids = segments["doc_id"].to_numpy()
        starts = segments["start"].to_numpy()
        data, bounds = flatten_bytes(segments["data"])
        is_new_segment = np.concatenate(
            [[True], (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1])]
        )
        segment_idx, offsets = expand_group_indices(
            (np.diff(bounds) - min_length + 1) * is_new_segment
        )
        window_starts = bounds[segment_idx] + offsets
        is_duplicate = (
            longest_previous_factors(
                sliding_window_view(data, min_length)[window_starts]
            )
            == min_length
        )
        run_start_idx = np.flatnonzero(
            (offsets == 0) | (is_duplicate != np.roll(is_duplicate, 1))
        )
        lengths = np.diff(run_start_idx, append=len(window_starts)) + min_length - 1
        run_starts = (
            starts[segment_idx[run_start_idx]] + offsets[run_start_idx]
        ).astype(np.int32)
        run_ends = (run_starts + lengths).astype(np.int32)
        runs = pa.record_batch(
            {
                "doc_id": doc_ids[segment_idx[run_start_idx]],
                "start": run_starts,
                "end": run_ends,
            }
        )
        duplicate_runs = runs.filter(is_duplicate[run_start_idx])
        yield duplicate_runs.append_column(
            "data", pa.nulls(duplicate_runs.num_rows, pa.binary())
        )
        is_unresolved = (
            ~is_duplicate[run_start_idx]
            & segments["is_sliced"].to_numpy(zero_copy_only=False)[
                segment_idx[run_start_idx]
            ]
        )
        if is_unresolved.any():
            data_starts = window_starts[run_start_idx[is_unresolved]]
            yield runs.filter(is_unresolved).append_column(
                "data",
                _slice_bytes(data, data_starts, data_starts + lengths[is_unresolved]),
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data"):
        remaining_bytes = [
            b"".join(
                data[start:stop] for start, stop in zip([0, *ends], [*starts, None])
            )
            for data, starts, ends in zip(
                *(batch[name].to_pylist() for name in ("data", "starts", "ends"))
            )
        ]
        yield batch.drop_columns("data").append_column(
            "kept", pa.array(remaining_bytes)
        )

"""Detect documents that contain benchmark items, including reordered or lightly edited copies.

Tokens are lowercased runs of letters and digits, or single characters in scripts that are written without spaces.
A *seed* is an n-gram of `min_match` tokens. A shorter item is a single seed and must match in full. One token is too
short to count as a passage, so a single-token item only matches documents that consist of just that token.

1. A fixed-size Bloom filter of the benchmark's seeds reduces each document to the fragments that could match.
   A benchmark that is too large for the filter causes more false positives but does not change the result.
2. A join on seeds generates candidate document-item pairs. Each item's most frequent seeds are excluded as long as
   they could not reach the threshold on their own, so common phrases do not generate candidates.
3. Each pair is verified with greedy string tiling. It is a leak if the tiles cover enough of the item.

Only `doc_id`, `item_id` and `text` are read. Null texts and texts without tokens never match, so there are no leaks
if either table is empty. Items with identical tokens are tiled once but counted individually. Duplicate rows get the
same result, and documents with a null `doc_id` are dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    make_valid_utf8,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickmend.llm.batches import (
    unflatten_lists,
    sizes_to_offsets,
    split_batches_by_bytes,
)
from tickmend.llm.frames import (
    broadcast_join_if_small,
    select_doc_texts,
    staged_result,
    text_or_empty,
)
from tickmend.llm.hashing import ngram_hashes, word_hashes
from tickmend.llm.tiling import find_greedy_tiles
from tickmend.operators.frames import select_matching_columns, look_up
from tickmend.session import stage

_IS_TOKEN_BYTE = np.array(
    [value >= 128 or bytes([value]).isalnum() for value in range(256)]
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)


@dataclass(frozen=True)
class OverlapConfig:
    """Leak detection thresholds: tiles of at least `min_match` tokens must cover `min_coverage` of an item.

    The tiles must also cover `min_tokens` tokens, or the whole item if it is shorter. The Bloom filter has
    `filter_words` 64-bit words; one word per four benchmark seeds is sufficient.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 8
    filter_words: int = 2**20


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `contaminated` and `n_items`, the number of leaked items.

    `item_id`, `coverage` and `n_tiles` describe the item with the highest coverage, with ties broken by smallest id.
    `item_ids` lists the smallest id of each distinct leaked text. These four columns are null for clean documents.
    """
    sort_key = struct(-col("coverage"), "item_id")
    top_match = min_by(
        struct("item_id", "coverage", size("tiles").alias("n_tiles")), sort_key
    ).alias("worst")
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    doc_leaks_df = (
        _find_distinct_item_leaks(docs, benchmark, overlap)
        .groupBy("doc_id")
        .agg(F.sum("n_items").alias("n"), top_match, item_ids)
    )
    flagged_df = (
        select_doc_texts(docs).select("doc_id").join(doc_leaks_df, "doc_id", "left")
    )
    summary_exprs = "n IS NOT NULL AS contaminated", "coalesce(n, 0) AS n_items"
    return flagged_df.selectExpr("doc_id", *summary_exprs, "worst.*", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that do not leak any benchmark item."""
    contaminated_ids_df = _find_distinct_item_leaks(docs, benchmark, overlap).select(
        "doc_id"
    )
    return select_matching_columns(
        broadcast_join_if_small(
            docs.filter("doc_id IS NOT NULL"),
            contaminated_ids_df,
            "doc_id",
            "left_anti",
        ),
        docs,
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and leaked item: `doc_id`, `item_id`, `coverage` and `tiles` (in tokens)."""
    item_ids_df = (
        _tokenize_items(benchmark, overlap.min_match)
        .select("item", "item_id")
        .distinct()
    )
    leaks_df = look_up(
        _find_distinct_item_leaks(docs, benchmark, overlap).drop("item_id"),
        item_ids_df,
        "item",
    )
    return leaks_df.select("doc_id", "item_id", "coverage", "tiles")


@staged_result
def _find_distinct_item_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Like `find_leaks`, but collapse items with identical tokens into one row and count them in `n_items`."""
    items_df = stage(_deduplicate_items(benchmark, overlap))
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items_df, overlap.filter_words)
    )
    lengths = {
        overlap.min_match,
        *(length for (length,) in items_df.select("seed_length").distinct().collect()),
    }
    texts_df = select_doc_texts(docs).withColumn("text", make_valid_utf8("text"))
    fragment_schema = (
        "doc_id long, seeds array<long>, positions array<long>, doc_tokens array<long>"
    )
    fragments_df = stage(
        texts_df.mapInArrow(
            partial(_extract_fragments, bloom=bloom, lengths=lengths), fragment_schema
        )
    )
    doc_seeds_df = fragments_df.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    )
    candidates_df = (
        look_up(doc_seeds_df, _select_candidate_seeds(items_df), "seed")
        .select("doc_id", "item")
        .distinct()
    )
    joined_df = look_up(
        candidates_df.join(fragments_df.drop("seeds"), "doc_id"),
        items_df.drop("seeds"),
        "item",
    )
    leaks_df = joined_df.mapInArrow(
        _compute_tilings,
        "doc_id long, item long, item_id long, n_items long, coverage double, "
        "tiles array<struct<item_start: long, doc_start: long, length: long>>",
    )
    return leaks_df.distinct()


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return `item_id`, `tokens`, their hash `item`, and `seeds` in position order for each row that has tokens."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            tokens, offsets = _tokenize(batch["text"])
            tokens_per_item = (tokens[start:stop] for start, stop in pairwise(offsets))
            seeds = [
                ngram_hashes(item_tokens, max(min(min_match, len(item_tokens)), 1))
                for item_tokens in tokens_per_item
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "tokens": unflatten_lists(tokens.view(np.int64), offsets),
                    "seeds": unflatten_lists(
                        np.concatenate(seeds).view(np.int64),
                        sizes_to_offsets([len(item_seeds) for item_seeds in seeds]),
                    ),
                }
            )

    texts_df = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    items_df = texts_df.mapInArrow(
        tokenize_batches, "item_id long, tokens array<long>, seeds array<long>"
    )
    return items_df.filter("size(tokens) > 0").withColumn("item", xxhash64("tokens"))


def _deduplicate_items(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Deduplicate items by tokens, returning the smallest id, the id count and the token count `needed` for a leak."""
    threshold_expr = f"greatest(ceil({overlap.min_coverage}BD * size(tokens)), least({overlap.min_tokens}, size(tokens)))"
    return (
        _tokenize_items(benchmark, overlap.min_match)
        .groupBy("item", "tokens", "seeds")
        .agg(
            F.min("item_id").alias("item_id"),
            count_distinct(struct("item_id")).alias("n_items"),
        )
        .selectExpr(
            "*",
            f"bigint({threshold_expr}) AS needed",
            "size(tokens) - size(seeds) + 1 AS seed_length",
        )
    )


def _build_bloom_filter(items_df: DataFrame, n_words: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    bitmasks_df = items_df.select(explode("seeds").alias("seed")).selectExpr(
        f"shiftrightunsigned(seed, 12) % {n_words} AS word",
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)) AS bits",
    )
    nonzero_words = (
        bitmasks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_words = np.zeros(n_words, np.int64)
    bloom_words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_words.view(np.uint64)


def _bloom_might_contain(hashes: np.ndarray, bloom_words: np.ndarray) -> np.ndarray:
    word = bloom_words.take(((hashes >> 12) % len(bloom_words)).view(np.int64))
    return ((word >> (hashes & 63)) & (word >> ((hashes >> 6) & 63)) & 1).astype(bool)


def _select_candidate_seeds(items_df: DataFrame) -> DataFrame:
    """Select (`item`, `seed`) pairs such that any document that leaks an item contains at least one of its seeds.

    Seeds are excluded in descending order of frequency, as long as together they cover fewer than `needed` tokens.
    """
    seeds_df = items_df.select(
        "item", "needed", "seed_length", posexplode("seeds").alias("start", "seed")
    )
    seeds_df = look_up(
        seeds_df, seeds_df.groupBy("seed").agg(count("*").alias("uses")), "seed"
    )
    seed_tokens_df = seeds_df.withColumn(
        "token", explode(sequence("start", expr("start + seed_length - 1")))
    )
    token_freq_df = seed_tokens_df.groupBy("item", "needed", "token").agg(
        F.max("uses").alias("uses")
    )
    n_covered = row_number().over(Window.partitionBy("item").orderBy(desc("uses")))
    cutoffs_df = (
        token_freq_df.withColumn("covered", n_covered)
        .filter("covered = needed")
        .selectExpr("item", "uses AS most_uses")
    )
    return stage(
        seeds_df.join(cutoffs_df, "item")
        .filter("uses <= most_uses")
        .select("item", "seed")
        .distinct()
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"{_OTHER_SEPARATORS}|({_UNSPACED_SCRIPTS})", r" \1 "
    )
    return word_hashes(normalized, _IS_TOKEN_BYTE)


def _filter_starts_in_bounds(
    starts: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Keep the `starts` whose n-gram of `length` tokens does not cross a text boundary."""
    return starts[starts + length <= offsets[np.searchsorted(offsets, starts, "right")]]


def _iter_matching_seeds(
    tokens: np.ndarray, offsets: np.ndarray, bloom_words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each seed length, yield the starts, hashes and covered positions of the seeds that pass the Bloom filter."""
    for length in lengths:
        seeds = ngram_hashes(tokens, length)
        starts = _filter_starts_in_bounds(
            np.flatnonzero(_bloom_might_contain(seeds, bloom_words)), offsets, length
        )
        if length == 1 < max(lengths):
            starts = np.intersect1d(starts, offsets[:-1][np.diff(offsets) == 1])
        yield starts, seeds[starts], (starts[:, None] + np.arange(length)).ravel()


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], bloom: Broadcast, lengths: set[int]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's seeds that pass the Bloom filter, with the tokens they cover and the token positions."""
    for batch in split_batches_by_bytes(batches, "text"):
        tokens, offsets = _tokenize(batch["text"])
        starts, seeds, covered_positions = map(
            np.concatenate,
            zip(*_iter_matching_seeds(tokens, offsets, bloom.value, lengths)),
        )
        order = starts.argsort()
        positions = np.unique(covered_positions)
        token_offsets = np.searchsorted(positions, offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "seeds": unflatten_lists(
                seeds[order].view(np.int64), np.searchsorted(starts[order], offsets)
            ),
            "positions": unflatten_lists(
                positions - np.repeat(offsets[:-1], np.diff(token_offsets)),
                token_offsets,
            ),
            "doc_tokens": unflatten_lists(
                tokens[positions].view(np.int64), token_offsets
            ),
        }
        yield pa.record_batch(columns).filter(np.diff(token_offsets) > 0)


def _compute_tilings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leak_indices, coverages, tilings = [], [], []
        for row_index in range(batch.num_rows):
            (pair,) = batch.slice(row_index, 1).to_pylist()
            # Mark each gap between fragments with the sentinel token 0, which never matches.
            gaps = np.flatnonzero(np.diff(pair["positions"]) > 1) + 1
            tiles = find_greedy_tiles(
                pair["tokens"],
                np.insert(pair["doc_tokens"], gaps, 0).tolist(),
                pair["seed_length"],
            )
            if (n_covered := sum(tile.length for tile in tiles)) >= pair["needed"]:
                positions = np.insert(pair["positions"], gaps, -1).tolist()
                leak_indices.append(row_index)
                coverages.append(n_covered / len(pair["tokens"]))
                tilings.append(
                    [
                        (item_start, positions[token_index], length)
                        for item_start, token_index, length in sorted(tiles)
                    ]
                )
        if leak_indices:
            leaks = batch.select(["doc_id", "item", "item_id", "n_items"]).take(
                leak_indices
            )
            yield leaks.append_column("coverage", coverages).append_column(
                "tiles", pa.array(tilings, pa.list_(_TILE_TYPE))
            )

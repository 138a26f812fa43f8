"""Exact self-join of documents on the Jaccard similarity of their word shingle sets.

1. Documents with identical sets form an equivalence class, represented by the smallest `doc_id`.
2. PartEnum signatures assign each set to buckets, so that any two similar sets share at least one.
3. Each set is indexed in one *block* (the `home` column), keyed by the smallest `doc_id` in any of its buckets. It
   *probes* its own block and the lower blocks of the sets it shares a bucket with, so it is shuffled once per block
   and the pairs within a bucket are never enumerated.
4. A block's indexed and probe sets are split into tiles of bounded size, in which intersections are counted exactly.
   In a large block, sets with too many unique shingles to match each other are separated first, so pages that only
   share a template are not compared.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size has a single
shingle of all its words; a null text or one without words has an empty set and matches nothing. Only `doc_id` and
`text` are read. Duplicate rows get the same result, rows with a null `doc_id` are dropped, and empty input yields
empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickmend.llm.batches import sizes_to_offsets, split_batches_by_bytes
from tickmend.llm.components import connected_components
from tickmend.llm.frames import broadcast_join_if_small, select_doc_texts, staged_result
from tickmend.llm.hashing import ngram_hashes, word_hashes
from tickmend.llm.partenum import PartEnum
from tickmend.operators.frames import select_matching_columns, look_up
from tickmend.session import stage

_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
_HASH_LIST_TYPE = pa.list_(pa.int64())
# Fixed overhead of each set in a tile, measured in shingles.
_SET_OVERHEAD = 256
# Above this many tiles in both dimensions, counting a block's shingles is cheaper than comparing all its sets.
_SMALL_GRID = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `shingle_words`-word shingles have a similarity of at least `threshold`.

    The other fields affect only performance. More `parts` (see `PartEnum`) produce more signatures and fewer
    false positives, which pays off on larger corpora. Each side of a tile holds about `tile_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    parts: int = 3
    omitted: int = 1
    tile_shingles: int = 2**17

    @property
    def ratio(self) -> Fraction:
        return Fraction(str(self.threshold))


@staged_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `class_id` and `component_id`.

    `class_id` is the smallest `doc_id` with an identical set, and `component_id` the smallest in the connected
    component. Oversized blocks are first compared with only their smallest document. The sets connected this way
    need not be compared with each other, which keeps the cost linear for a large group of near duplicates.
    """
    classes, members, texts = _find_candidates(docs, similarity)
    blocks = stage(_assign_blocks(members))
    block_sizes = blocks.groupBy("home").agg(F.sum("load").alias("load"))
    oversized_blocks = block_sizes.filter(
        col("load") > similarity.tile_shingles
    ).selectExpr("home", "home.id AS doc_id")
    known = blocks.selectExpr("doc_id", "doc_id AS component_id").limit(0)
    if oversized_blocks.count():
        indexed_docs = look_up(
            blocks, oversized_blocks.select("home"), "home", "left_semi"
        )
        pivot_docs = oversized_blocks.join(blocks.drop("home"), "doc_id").withColumn(
            "at_home", lit(False)
        )
        known = connected_components(
            _verify_candidates(
                indexed_docs, pivot_docs, texts, similarity, spanning=True
            )
        )
        blocks = stage(_reassign_known_components(blocks, known))
    edges = _verify_candidates(
        blocks, _find_probe_blocks(members, blocks), texts, similarity, spanning=True
    )
    components = connected_components(edges.select("doc_id", "other_id").union(known))
    groups = broadcast_join_if_small(
        classes, components.withColumnRenamed("doc_id", "class_id"), "class_id", "left"
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "class_id",
        "coalesce(component_id, class_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the smallest `doc_id` from each near-duplicate group."""
    groups = (
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = groups.filter("doc_id != component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id AS stays"
    )
    duplicates = stage(duplicates)
    deduplicated = broadcast_join_if_small(
        docs.filter("doc_id IS NOT NULL"), duplicates, "doc_id", "left_anti"
    )
    if (repeated_ids := duplicates.filter("stays")).count():
        deduplicated = deduplicated.unionByName(
            broadcast_join_if_small(
                docs, repeated_ids, "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return select_matching_columns(deduplicated, docs)


@staged_result
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of classes, identified by their smallest ids: `doc_id` > `other_id`, and `jaccard`."""
    _, members, texts = _find_candidates(docs, similarity)
    blocks = stage(_assign_blocks(members))
    edges = _verify_candidates(
        blocks, _find_probe_blocks(members, blocks), texts, similarity, spanning=False
    )
    ordered_id_exprs = (
        "greatest(doc_id, other_id) AS doc_id",
        "least(doc_id, other_id) AS other_id",
    )
    return edges.selectExpr(*ordered_id_exprs, "jaccard").distinct()


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted unsigned 64-bit hashes."""
    words, offsets = word_hashes(pc.ascii_lower(texts), _IS_WORD_BYTE)
    shingles = ngram_hashes(words, shingle_words)
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < shingle_words:
            yield ngram_hashes(words[start:stop], max(stop - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield sorted_shingles[
                np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
            ]


def _find_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's class, the members of buckets with multiple classes, and those members' texts."""
    scheme = PartEnum(similarity.ratio, similarity.parts, similarity.omitted)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = list(shingle_sets(batch["text"], similarity.shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        blake2b(shingles, digest_size=16).digest() for shingles in sets
                    ],
                    "buckets": pa.array(
                        [
                            scheme.signatures(shingles).view(np.int64)
                            for shingles in sets
                        ],
                        _HASH_LIST_TYPE,
                    ),
                }
            )

    texts = select_doc_texts(docs)
    sketches = texts.mapInArrow(
        compute_sketches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )
    sketches = stage(sketches.withColumn("row_no", monotonically_increasing_id()))
    duplicates = stage(_find_exact_duplicates(sketches))
    classified = broadcast_join_if_small(sketches, duplicates, "row_no", "left")
    signatures = classified.filter("class_id IS NULL").select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = stage(
        broadcast_join_if_small(
            signatures, stage(_find_shared_buckets(signatures)), "bucket"
        )
    )
    candidates = broadcast_join_if_small(
        texts, stage(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    classes = classified.selectExpr(
        "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
    )
    return classes, members, stage(candidates)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return the rows whose set duplicates an earlier row's, with the earliest row's `doc_id` as `class_id`."""
    rows = sketches.filter("n_shingles > 0").select("digest", "doc_id", "row_no")
    first_rows = rows.groupBy("digest").agg(
        F.min(struct("doc_id", "row_no")).alias("first"), count("*").alias("n")
    )
    duplicates = look_up(rows, first_rows.filter("n > 1"), "digest").filter(
        "row_no != first.row_no"
    )
    return duplicates.selectExpr("row_no", "first.doc_id AS class_id")


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the buckets with multiple documents and the smallest id in each, deduplicated by membership."""
    buckets = signatures.groupBy("bucket").agg(
        F.min("doc_id").alias("smallest"),
        bit_xor(xxhash64("doc_id")).alias("members_hash"),
    )
    shared_buckets = buckets.filter("members_hash != xxhash64(smallest)")
    return (
        shared_buckets.groupBy("smallest", "members_hash")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members_hash")
    )


def _block_key(doc_id: Column, is_open: Column) -> Column:
    """Build a block key. An open block's documents must still be compared with each other; closed blocks sort lower."""
    return struct(is_open.alias("is_open"), doc_id.alias("id")).alias("home")


def _assign_blocks(members: DataFrame) -> DataFrame:
    load = (F.min("n_shingles") + _SET_OVERHEAD).alias("load")
    return members.groupBy("doc_id").agg(load, _block_key(F.min("smallest"), lit(True)))


def _reassign_known_components(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """Reassign the documents of each `known` component to a dedicated closed block."""
    block_key = _block_key(
        coalesce("component_id", "home.id"), col("component_id").isNull()
    )
    return blocks.join(known, "doc_id", "left").select("doc_id", "load", block_key)


def _find_probe_blocks(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the blocks that each document must probe."""
    member_blocks = stage(
        broadcast_join_if_small(members.select("bucket", "doc_id"), blocks, "doc_id")
    )
    bucket_blocks = member_blocks.select("bucket", "home").distinct()
    lower_blocks = look_up(
        member_blocks.withColumnRenamed("home", "own"), bucket_blocks, "bucket"
    ).filter("home < own")
    cross_block_probes = lower_blocks.selectExpr(
        "doc_id", "load", "home", "false AS at_home"
    ).distinct()
    return stage(
        cross_block_probes.unionByName(
            blocks.filter("home.is_open").withColumn("at_home", lit(True))
        )
    )


def _verify_candidates(
    blocks: DataFrame,
    probes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Match each block's probes against its indexed documents. Texts are shuffled, as they are smaller than sets."""
    entries = probes.withColumn("visiting", lit(True))
    entries = entries.unionByName(
        blocks.selectExpr("*", "true AS at_home", "false AS visiting")
    )
    large_blocks = stage(
        _compute_tile_grids(entries, similarity)
        .filter(f"least(height, width) > {_SMALL_GRID}")
        .select("home")
    )
    if not large_blocks.isEmpty():
        entries = _split_dissimilar_blocks(
            entries,
            _find_dissimilar_members(
                look_up(entries, large_blocks, "home", "left_semi"), texts, similarity
            ),
        )
    entry_texts = broadcast_join_if_small(
        texts,
        stage(
            look_up(entries, _compute_tile_grids(entries, similarity), "home").drop(
                "load"
            )
        ),
        "doc_id",
    )
    # Replicate each indexed document across one row of its block's tile grid, and each probe across one column.
    row = "pmod(xxhash64(doc_id), height)"
    column = "pmod(xxhash64(doc_id), width)"
    row_tiles = f"sequence({row} * width, {row} * width + width - 1)"
    column_tiles = f"sequence({column}, height * width - 1, width)"
    tiles = entry_texts.selectExpr(
        "home",
        "doc_id",
        "visiting",
        "at_home",
        "text",
        f"explode(IF(visiting, {column_tiles}, {row_tiles})) AS tile",
    )
    return tiles.groupBy("home", "tile").applyInArrow(
        lambda tile: _links_in_tile(tile, similarity, spanning),
        "doc_id long, other_id long, jaccard double",
    )


def _compute_tile_grids(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `height` and `width`, in tiles, of each block that has both indexed documents and probes."""
    grids = entries.groupBy("home").agg(
        expr(
            f"ceil(sum(load) FILTER (WHERE NOT visiting) / {similarity.tile_shingles}) AS height"
        ),
        expr(
            f"ceil(sum(load) FILTER (WHERE visiting) / {similarity.tile_shingles}) AS width"
        ),
    )
    return grids.filter("height > 0 AND width > 0")


def _find_dissimilar_members(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `home` and `doc_id` of the entries in each block that cannot match one another.

    Shingles unique to one document in the block add to the union but never to the intersection. For two sets with
    `own` unique shingles and `rest` others, a match requires `own1 + own2 <= (1 / threshold - 1) * min(rest1, rest2)`,
    so at least one of them must be within half of that bound.
    """

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, similarity.shingle_words)
            ],
            _HASH_LIST_TYPE,
        )

    block_docs = stage(entries.select("home", "doc_id", "load").distinct())
    shingle_id_ranges = (
        broadcast_join_if_small(texts, block_docs, "doc_id")
        .select("home", "doc_id", explode(hash_shingles("text")).alias("shingle"))
        .groupBy("home", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
    )
    unique_counts = (
        shingle_id_ranges.filter("doc_id = last_id")
        .groupBy("home", "doc_id")
        .agg(count("*").alias("own"))
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    exceeds_half_bound = f"2 * own * {numerator} > {denominator - numerator} * (load - {_SET_OVERHEAD} - own)"
    return stage(
        unique_counts.join(block_docs, ["home", "doc_id"])
        .filter(exceeds_half_bound)
        .select("home", "doc_id")
    )


def _split_dissimilar_blocks(entries: DataFrame, dissimilar: DataFrame) -> DataFrame:
    """Move each block's `dissimilar` indexed documents to a sub-block (`room`) that `dissimilar` probes skip."""
    flagged = entries.join(
        dissimilar.withColumn("apart", lit(True)), ["home", "doc_id"], "left"
    )
    sub_blocks = (
        "IF(visiting, IF(apart, array(0), array(0, 1)), array(IF(apart, 1, 0)))"
    )
    exploded = flagged.selectExpr("* EXCEPT (apart)", f"explode({sub_blocks}) AS room")
    return exploded.withColumn("home", col("home").withField("room", col("room"))).drop(
        "room"
    )


def _links_in_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Match a tile's probes against its indexed documents; if `spanning`, omit edges not needed for connectivity."""
    tile = tile.sort_by([("visiting", "ascending"), ("doc_id", "ascending")])
    ids = tile["doc_id"].to_numpy()
    in_own_block = tile["at_home"].to_numpy()
    sets = list(shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words))
    codes = (
        pa.array(np.concatenate(sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )
    sizes = np.array([len(shingles) for shingles in sets])
    threshold = similarity.ratio
    offsets = sizes_to_offsets(sizes)
    n_indexed = len(ids) - np.count_nonzero(tile["visiting"].to_numpy())
    component_labels = np.arange(n_indexed)
    probe_mask = np.zeros(len(codes), np.int32)
    probe_indices, match_indices, scores = [], [], []
    for probe in range(n_indexed, len(ids)):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        n_candidates = (
            np.searchsorted(ids[:n_indexed], ids[probe])
            if in_own_block[probe]
            else n_indexed
        )
        probe_mask[probe_codes] = 1
        intersection = np.add.reduceat(
            probe_mask.take(codes[: offsets[n_candidates]]),
            offsets[:n_candidates],
            dtype=np.int32,
        ).astype(np.int64)
        probe_mask[probe_codes] = 0
        union = sizes[:n_candidates] + len(probe_codes) - intersection
        matches = np.flatnonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        if spanning and len(matches) > 1:
            matched_labels, first_indices = np.unique(
                component_labels[matches], return_index=True
            )
            component_labels[np.isin(component_labels, matched_labels)] = (
                matched_labels[0]
            )
            matches = matches[first_indices]
        probe_indices += [probe] * len(matches)
        match_indices += matches.tolist()
        scores += (intersection[matches] / union[matches]).tolist()
    return pa.table(
        {
            "doc_id": ids[probe_indices],
            "other_id": ids[match_indices],
            "jaccard": np.array(scores),
        }
    )

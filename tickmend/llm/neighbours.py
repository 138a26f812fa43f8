"""Approximate nearest neighbours by cosine similarity: multi-index hashing of binary codes, then exact reranking.

Each substring table is partitioned by key prefix into *cells* of bounded size. Cells hold only ids and codes, and a
query is routed only to the cells that its probes can reach. A search has two passes:

1. Each query retrieves a few close codes from its own cell in every table. After reranking, the top `k` give an upper
   bound on the distance to its true neighbours, which determines its Hamming radius.
2. Pigeonhole probing retrieves every code within that radius, and those candidates are reranked.

When neighbours are close, a query probes only a few cells regardless of table size. When the data has no structure,
the radius exceeds a quarter of the bits. Such a *wide* query would probe most cells and return a fraction of all ids,
so it is replicated to every vector shard instead, where local substring tables are probed and the candidates are
reranked in place. Both strategies retrieve the same codes.

Input tables need `vec_id` and `embedding`; other columns are ignored. Rows with a null id, and vectors that are null,
zero, or contain a null or non-finite component, are dropped. Short vectors are zero-padded, duplicate rows count
once, and empty input produces empty output.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    expr,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from tickmend.llm.batches import (
    unflatten_lists,
    sizes_to_offsets,
    expand_group_indices,
    flatten_bytes,
    flatten_lists,
)
from tickmend.llm.frames import staged_result
from tickmend.llm.multi_index import (
    BinaryCoder,
    FlipMasks,
    SubstringTable,
    max_bit_flips,
)
from tickmend.operators.frames import look_up
from tickmend.session import stage

_QUERIES_PER_BLOCK = 16384
_VALUES_PER_SHARD = 2**22
# Minimum number of codes that the first pass compares with a query, per table and per requested neighbour.
_INITIAL_CODE_COUNT = 16
_SCORED_SCHEMA = "query_id long, vec_id long, score double"


def fit_coder(
    vectors: DataFrame, bits: int = 256, sample_rows: int = 4096
) -> BinaryCoder:
    """Fit a `BinaryCoder` on the `sample_rows` vectors with the lowest id hashes."""
    vectors = _filter_valid_vectors(vectors)
    dimension = vectors.select(F.max(size("embedding"))).first()[0] or 1
    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    return BinaryCoder.fit(
        _normalise_embeddings(sample["embedding"].combine_chunks(), dimension), bits
    )


def encode(vectors: DataFrame, coder: BinaryCoder) -> DataFrame:
    """Return the valid vectors with a binary `code` column, ready to store and pass to `nearest_neighbours`."""

    @arrow_udf("binary")
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        codes = coder.encode(_normalise_embeddings(embeddings, len(coder.projection)))
        return pa.array([code.tobytes() for code in codes], pa.binary())

    return _filter_valid_vectors(vectors).withColumn(
        "code", encode_embeddings("embedding")
    )


@staged_result
def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    coder: BinaryCoder,
    k: int = 5,
    confidence: float = 0.95,
    shard_values: int = _VALUES_PER_SHARD,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours in `index`, excluding the query itself.

    Returns `query_id`, `rank`, `vec_id` and `score`. Both inputs must come from `encode` with the same `coder`.
    `score` is the exact cosine similarity in double precision, and ties are broken by the smaller id. The search
    radius targets a recall of about `confidence` for neighbours at the boundary of a query's top `k`. Each task holds
    the codes or embeddings of about `shard_values / dimension` vectors.
    """
    index = stage(index)
    queries = stage(
        queries.dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    )
    n_vectors, dimension = _sizes(index, queries)
    dimension = max(dimension, len(coder.centre))
    cells = _IndexCells(
        _limit_duplicate_vectors(index, k + 1),
        n_vectors,
        coder.bits,
        max(shard_values // dimension, 1),
    )
    rerank = partial(
        _rerank,
        index,
        queries,
        coder,
        k,
        dimension,
        n_vectors * dimension // shard_values + 1,
    )

    initial_pairs = cells.search(
        queries,
        lambda table, code, _: table.closest(code, 2 * k + 1, _INITIAL_CODE_COUNT * k),
    )
    initial_top_k = stage(rerank(initial_pairs))
    stddev_sql = f"sqrt({coder.bits} * max(turn) * (1 - max(turn)) + 1)"
    radius_sql = (
        f"ceil({coder.bits} * max(turn) + {coder.margin(confidence)}D * {stddev_sql})"
    )
    radii = initial_top_k.groupBy("query_id").agg(
        expr(f"IF(count(*) = {k}, {radius_sql}, NULL) AS radius")
    )
    with_radius = queries.join(radii, "query_id", "left").withColumn(
        "radius", least("radius", lit(coder.bits))
    )
    is_wide = col("radius") > coder.bits // 4
    pairs = cells.search(with_radius.filter(~is_wide), SubstringTable.within).union(
        initial_top_k.select(*initial_pairs.columns)
    )
    return rerank(pairs, with_radius.filter(is_wide)).drop("turn")


def compute_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return the fraction of the true `k` nearest neighbours present in `results`, or 1 if there are none.

    The ground truth is computed by brute force, comparing every query block with every vector shard.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_vectors, dimension = _sizes(vectors, queries)
    shards = math.ceil((n_vectors + 1) * dimension / _VALUES_PER_SHARD)
    blocks = queries.count() // _QUERIES_PER_BLOCK + 1

    def scan_shard(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        shard = _VectorShard(shard_rows, dimension)
        block = _VectorShard(query_rows, dimension)
        return shard.best(
            block.ids, block.units, [np.arange(len(shard.ids))] * len(block.ids), k
        )[0]

    def partition_and_replicate(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        key_exprs = (
            f"pmod(xxhash64(vec_id), {n_buckets}) AS {hash_col}",
            f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
        )
        return (
            df.toDF(*df.columns).selectExpr("*", *key_exprs).groupBy("shard", "block")
        )

    cogrouped = partition_and_replicate(
        vectors, "shard", shards, "block", blocks
    ).cogroup(partition_and_replicate(queries, "block", blocks, "shard", shards))
    ground_truth = _rank_top_k(cogrouped.applyInArrow(scan_shard, _SCORED_SCHEMA), k)
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


class _IndexCells:
    """Substring tables partitioned into cells by key prefix. Skewed cells are salted by id hash."""

    def __init__(self, codes: DataFrame, n_codes: int, bits: int, codes_per_cell: int):
        # Pruning works best when a substring has about as many possible values as there are codes.
        key_bits = 16 if n_codes < 2**24 else 32
        self._n_tables = bits // key_bits
        self._layout = np.dtype(f">u{key_bits // 8}")
        self._prefix_bits = min((n_codes // codes_per_cell).bit_length(), key_bits)
        key_sql = f"bigint(conv(hex(substring(code, table_no * {key_bits // 8} + 1, {key_bits // 8})), 16, 10))"
        self._prefix = (
            f"shiftright({key_sql}, {key_bits - self._prefix_bits}) AS prefix"
        )
        keyed_codes = self._in_own_cells(stage(codes))
        n_parts = expr(f"ceil(count(*) / {2 * codes_per_cell}) AS n_parts")
        self._parts = stage(keyed_codes.groupBy("table_no", "prefix").agg(n_parts))
        self._codes = look_up(
            keyed_codes, self._parts, ["table_no", "prefix"]
        ).selectExpr(
            "vec_id",
            "code",
            "struct(table_no, prefix, pmod(xxhash64(vec_id), n_parts) AS part) AS cell",
        )

    def search(
        self,
        queries: DataFrame,
        search_fn: Callable[[SubstringTable, np.ndarray, int], np.ndarray],
    ) -> DataFrame:
        """Return the (`query_id`, `vec_id`) pairs `search_fn` finds in a query's own cells, or within its `radius`."""
        layout = self._layout

        def search_cell(cell_rows: pa.Table, probes: pa.Table) -> pa.Table:
            ids, matches = cell_rows["vec_id"].to_numpy(), []
            if cell_rows.num_rows and probes.num_rows:
                table = SubstringTable(
                    _decode_substrings(cell_rows, layout),
                    cell_rows["cell"][0]["table_no"].as_py(),
                )
                codes_and_radii = zip(
                    _decode_substrings(probes, layout), probes["radius"].to_pylist()
                )
                matches = [
                    search_fn(table, code, radius) for code, radius in codes_and_radii
                ]
            rows = np.concatenate([np.empty(0, np.intp), *matches])
            offsets = sizes_to_offsets([len(hits) for hits in matches])
            return pa.table(
                {
                    "query_id": probes["query_id"][: len(matches)],
                    "found": unflatten_lists(ids[rows], offsets),
                }
            )

        radius_sql = (
            "radius" if "radius" in queries.columns else f"{self._n_tables - 1}L"
        )
        keyed = self._in_own_cells(
            queries.selectExpr("query_id", "code", f"{radius_sql} AS radius")
        )
        expanded = keyed.mapInArrow(
            partial(
                _expand_probe_cells, n_tables=self._n_tables, bits=self._prefix_bits
            ),
            keyed.schema,
        )
        probes = (
            look_up(expanded, self._parts, ["table_no", "prefix"])
            .selectExpr("*", "explode(sequence(0L, n_parts - 1)) AS part")
            .selectExpr(
                "query_id", "code", "radius", "struct(table_no, prefix, part) AS cell"
            )
        )
        cogrouped = self._codes.groupBy("cell").cogroup(probes.groupBy("cell"))
        results = cogrouped.applyInArrow(
            search_cell, "query_id long, found array<long>"
        )
        return results.selectExpr("query_id", "explode(found) AS vec_id")

    def _in_own_cells(self, codes: DataFrame) -> DataFrame:
        per_table = codes.selectExpr(
            "*", f"explode(sequence(0, {self._n_tables - 1})) AS table_no"
        )
        return per_table.selectExpr("*", self._prefix)


def _decode_substrings(
    rows: pa.Table, layout: np.dtype = np.dtype(">u2")
) -> np.ndarray:
    data, _ = flatten_bytes(rows["code"].combine_chunks())
    return data.view(layout).astype(layout.newbyteorder("=")).reshape(rows.num_rows, -1)


def _expand_probe_cells(
    batches: Iterator[pa.RecordBatch], n_tables: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each (query, table) row for every prefix reachable with the bit flips allowed in that table."""
    flip_masks = FlipMasks(bits)
    for batch in batches:
        max_flips = np.minimum(
            max_bit_flips(
                batch["radius"].to_numpy(), batch["table_no"].to_numpy(), n_tables
            ),
            bits,
        )
        for flip_limit in np.unique(max_flips[max_flips >= 0]).tolist():
            rows = np.flatnonzero(max_flips == flip_limit)
            masks = flip_masks[flip_limit]
            for chunk in np.array_split(
                rows, min(len(rows), len(rows) * len(masks) // _QUERIES_PER_BLOCK + 1)
            ):
                prefixes = (batch["prefix"].to_numpy()[chunk, None] ^ masks).ravel()
                yield batch.take(chunk.repeat(len(masks))).set_column(
                    batch.num_columns - 1, "prefix", prefixes
                )


class _VectorShard:
    """In-memory vectors, deduplicated and sorted by id, and normalised to unit length."""

    def __init__(self, table: pa.Table, dimension: int):
        self.ids, first_rows = np.unique(table["vec_id"].to_numpy(), return_index=True)
        self._rows = table.take(first_rows)
        self.units = _normalise_embeddings(
            self._rows["embedding"].combine_chunks(), dimension
        )

    @cached_property
    def _tables(self) -> list[SubstringTable]:
        codes = _decode_substrings(self._rows)
        return [SubstringTable(codes, table_no) for table_no in range(codes.shape[1])]

    def candidates(self, query_rows: pa.Table) -> Iterator[np.ndarray]:
        """Yield each query's candidate row indices: those of its `found` ids, plus any within its `radius` if set."""
        for query_idx, (found_ids, radius) in enumerate(
            zip(query_rows["found"], query_rows["radius"].to_pylist())
        ):
            rows = self.ids.searchsorted(found_ids.values.to_numpy())
            if radius is not None and len(self.ids):
                (code,) = _decode_substrings(query_rows.slice(query_idx, 1))
                rows = np.union1d(
                    rows,
                    np.concatenate(
                        [table.within(code, radius) for table in self._tables]
                    ),
                )
            yield rows

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: Iterable[np.ndarray],
        k: int,
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return each query's top `k` scored candidates and both vectors of each pair. Identical vectors tie."""
        top_rows = [np.empty(0, np.intp)]
        for query_id, query, rows in zip(query_ids, queries, candidates):
            rows = rows[self.ids[rows] != query_id]
            top_rows.append(
                rows[np.lexsort((rows, -(self.units[rows] * query).sum(axis=1)))[:k]]
            )
        query_idx = (
            expand_group_indices(np.array([len(hits) for hits in top_rows]))[0] - 1
        )
        rows = np.concatenate(top_rows)
        query_vecs = queries[query_idx]
        match_vecs = self.units[rows]
        scored = {
            "query_id": query_ids[query_idx],
            "vec_id": self.ids[rows],
            "score": (match_vecs * query_vecs).sum(axis=1),
        }
        return pa.table(scored), query_vecs, match_vecs


def _rerank(
    index: DataFrame,
    queries: DataFrame,
    coder: BinaryCoder,
    k: int,
    dimension: int,
    shards: int,
    pairs: DataFrame,
    wide: DataFrame | None = None,
) -> DataFrame:
    """Rerank candidates by exact cosine and return each query's top `k`, with the normalised angle as `turn`.

    Candidates come from `pairs` and, for `wide` queries, from all codes within their `radius`. Wide queries are
    replicated to every shard; the others are routed only to the shards that hold their candidates.
    """

    def score_shard(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        shard = _VectorShard(shard_rows, dimension)
        unit_queries = _normalise_embeddings(
            query_rows["embedding"].combine_chunks(), dimension
        )
        scored, query_vecs, match_vecs = shard.best(
            query_rows["query_id"].to_numpy(),
            unit_queries,
            shard.candidates(query_rows),
            k,
        )
        return scored.append_column("turn", [coder.turns(query_vecs, match_vecs)])

    shards = max(shards, index.sparkSession.sparkContext.defaultParallelism)
    shard_col = pmod(xxhash64("vec_id"), shards).alias("shard")
    routed = pairs.select("*", shard_col, lit(None).cast("long").alias("radius"))
    if wide is not None:
        replicated = wide.selectExpr(
            "query_id", "radius", f"explode(sequence(0L, {shards - 1}L)) AS shard"
        )
        routed = routed.unionByName(replicated, allowMissingColumns=True)
    candidate_lists = routed.groupBy("query_id", "shard").agg(
        collect_set("vec_id").alias("found"), F.max("radius").alias("radius")
    )
    queries_by_shard = candidate_lists.join(
        queries.select("query_id", "embedding", "code"), "query_id"
    ).groupBy("shard")
    cogrouped = (
        index.select("vec_id", "embedding", "code", shard_col)
        .groupBy("shard")
        .cogroup(queries_by_shard)
    )
    return _rank_top_k(
        cogrouped.applyInArrow(score_shard, f"{_SCORED_SCHEMA}, turn double"), k
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), *scored.columns[1:]).filter(
        col("rank") <= k
    )


def _limit_duplicate_vectors(index: DataFrame, max_copies: int) -> DataFrame:
    """Return `vec_id` and `code` for each vector's `max_copies` smallest ids. Larger ids always lose the tie-break."""
    digests = index.selectExpr(
        "vec_id", "code", "xxhash64(embedding) AS digest"
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("digest", "code").orderBy("vec_id")
    )
    return (
        digests.withColumn("place", row_number)
        .filter(col("place") <= max_copies)
        .select("vec_id", "code")
    )


def _sizes(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the row count of `vectors` and the maximum embedding dimension across both inputs."""
    size_dfs = (
        df.selectExpr(f"{n} AS n", "size(embedding) AS width")
        for n, df in enumerate((queries, vectors))
    )
    return (
        next(size_dfs)
        .union(next(size_dfs))
        .selectExpr("coalesce(sum(n), 0)", "coalesce(max(width), 1)")
        .first()
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _normalise_embeddings(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """L2-normalise the embeddings and return them zero-padded or truncated to `dimension` columns."""
    values, offsets = flatten_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(embeddings), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :dimension]

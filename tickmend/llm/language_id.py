"""Identify languages using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was seen, after an
escape from each longer one (escape method C, with exclusions). The statistics are frozen after training, so a
text's code length under each tree is exact and independent of other texts. The language with the shortest code
length is predicted.

The trees grow with the corpus and are never pruned. Their most frequent contexts are broadcast, so most bytes are
scored without a shuffle. Bytes in any other context are scored by the shard of the trees that contains that context.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
)

from tickmend.llm.batches import unflatten_lists, flatten_bytes, split_batches_by_bytes
from tickmend.llm.frames import staged_result, text_or_empty
from tickmend.llm.hashing import sliding_uint64
from tickmend.operators.frames import compute_once, look_up
from tickmend.session import stage

UNDETERMINED = "und"
_ROOT_NODE = 1
_STRIP_BYTES = 2**22
_SHARD_NODES = 500_000


class ContextTree:
    """PPM context tree holding one language's code lengths in bits.

    A node is a byte with its preceding context, packed as a big-endian integer with a leading 1 bit. Every
    node's suffix (the node without its oldest byte) must also be a node.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        order = np.argsort(nodes)
        self.nodes = nodes[order]
        counts = counts[order].astype(float)
        self.contexts, context_idx, n_symbols = np.unique(
            self.nodes >> 8, return_inverse=True, return_counts=True
        )
        escape_counts = np.where(n_symbols < 256, n_symbols, 0)
        totals = np.bincount(context_idx, counts) + escape_counts
        self.symbol_bits = np.log2(totals[context_idx] / counts)
        # After an escape, the bytes seen in this context are excluded from the next shorter one. The remaining
        # probabilities are renormalized by one factor, which is folded into the escape cost. Below the root, all
        # bytes are equally likely.
        suffix_idx = np.searchsorted(
            self.nodes, _truncate_nodes(self.nodes, _node_byte_length(self.nodes) - 1)
        )
        suffix_probs = np.where(
            self.nodes >> 8 == _ROOT_NODE,
            1 / 256,
            (counts / totals[context_idx])[suffix_idx],
        )
        remaining_mass = 1 - np.bincount(context_idx, suffix_probs)
        self.escape_bits = np.log2(
            np.divide(
                totals * remaining_mass,
                escape_counts,
                np.ones(len(totals)),
                where=escape_counts > 0,
            )
        )

    def code_lengths(self, nodes: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte of each node, given `order` bytes of context."""
        bits = np.zeros(len(nodes))
        pending = np.arange(len(nodes))
        for length in range(order + 1, 0, -1):
            suffixes = _truncate_nodes(nodes[pending], length)
            found, positions = _search_sorted(self.nodes, suffixes)
            bits[pending[found]] += self.symbol_bits[positions]
            pending = pending[~found]
            has_context, positions = _search_sorted(
                self.contexts, suffixes[~found] >> 8
            )
            bits[pending[has_context]] += self.escape_bits[positions]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class CommonContexts:
    """The broadcast subset of the `trees`. It fully covers `contexts`, or all contexts if that is None."""

    trees: Sequence[ContextTree]
    contexts: np.ndarray | None
    order: int

    def code(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each non-null text's per-language code lengths in these contexts, and its remaining unscored nodes."""
        bits = np.zeros((len(texts), len(self.trees)))
        remaining_nodes = [np.empty(0, np.int64)]
        remaining_offsets = np.zeros(len(texts) + 1, np.int64)
        for nodes, offsets in _iter_node_chunks(texts, self.order):
            encoded = pa.array(nodes).dictionary_encode()
            unique_nodes = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            is_common = self._holds(unique_nodes >> 8)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees):
                node_bits = np.zeros(len(unique_nodes))
                node_bits[is_common] = tree.code_lengths(
                    unique_nodes[is_common], self.order
                )
                bits[nonempty_rows, lang_idx] += np.add.reduceat(
                    node_bits.take(codes), offsets[nonempty_rows]
                )
            unscored = np.flatnonzero(~is_common.take(codes))
            remaining_nodes.append(nodes[unscored])
            remaining_offsets += np.searchsorted(unscored, offsets)
        return _matrix_to_list_array(bits), unflatten_lists(
            np.concatenate(remaining_nodes), remaining_offsets
        )

    def _holds(self, contexts: np.ndarray) -> np.ndarray:
        return (
            np.full(len(contexts), True)
            if self.contexts is None
            else _search_sorted(self.contexts, contexts)[0]
        )


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models: the sorted `languages`, all their `nodes` (`lang`, `node`, count `n`) and the broadcast subset."""

    languages: Sequence[str]
    nodes: DataFrame
    common: CommonContexts


def fit_language_models(
    docs: DataFrame, order: int = 4, broadcast_nodes: int = 2_000_000
) -> LanguageModels:
    """Fit one model per `lang` by counting every byte of `text` in its contexts of up to `order` bytes.

    Rows with a null language or a null or empty text are ignored; duplicate rows are counted each time. At most
    `broadcast_nodes` nodes are broadcast, which affects performance but never the code lengths.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6.")
    nodes = _aggregate_node_counts(docs, order)
    nodes_per_lang = dict(nodes.groupBy("lang").count().collect())
    languages = sorted(nodes_per_lang)
    can_broadcast_all = sum(nodes_per_lang.values()) <= broadcast_nodes
    common_nodes = (
        nodes
        if can_broadcast_all
        else _filter_frequent_contexts(nodes, broadcast_nodes)
    ).toArrow()
    contexts = (
        None if can_broadcast_all else np.unique(common_nodes["node"].to_numpy() >> 8)
    )
    return LanguageModels(
        languages,
        nodes,
        CommonContexts(_build_context_trees(common_nodes, languages), contexts, order),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and `bits` (the text's code length in it).

    `score` is the posterior probability under a uniform prior; ties are broken alphabetically. Null texts, texts
    without letters, and all texts if no language was trained yield `und`, a score of 0 and null `bits`. Only
    `doc_id`, which may be null or duplicated, and `text` are read.
    """
    with_letters = docs.select(
        "doc_id", when(col("text").rlike(r"\p{L}"), col("text")).alias("text")
    )
    coded = compute_once(
        code_lengths(with_letters, models), bits=expr("nullif(array_min(lengths), 0)")
    )
    languages = lit(list(models.languages)).cast("array<string>")
    best_lang = get(languages, expr("int(array_position(lengths, bits)) - 1"))
    normalizer = "aggregate(lengths, 0D, (total, own) -> total + pow(2, bits - own))"
    return coded.select(
        "doc_id",
        coalesce(best_lang, lit(UNDETERMINED)).alias("lang_pred"),
        expr(f"IF(bits IS NULL, 0D, 1 / {normalizer}) AS score"),
        "bits",
    )


def code_lengths(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id` and its per-language code `lengths` in bits. Null text is treated as empty."""
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(models.common)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = cloudpickle.loads(common_broadcast.value)
        for batch in split_batches_by_bytes(batches, "text", _STRIP_BYTES):
            yield pa.record_batch(
                [batch["doc_id"], *common.code(batch["text"])],
                ["doc_id", "lengths", "rest"],
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    coded = texts.mapInArrow(
        score_batches, "doc_id long, lengths array<double>, rest array<long>"
    )
    return (
        coded.drop("rest")
        if models.common.contexts is None
        else _add_remaining_code_lengths(coded, models)
    )


@staged_result
def _add_remaining_code_lengths(coded: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the code lengths of the unscored nodes in each row's `rest` to its `lengths`."""
    rows = stage(coded.withColumn("row_no", monotonically_increasing_id()))
    unscored_nodes = rows.select("row_no", explode("rest").alias("node"))
    scored_nodes = look_up(
        unscored_nodes,
        _compute_node_code_lengths(
            stage(unscored_nodes.select("node").distinct()), models
        ),
        "node",
    )
    partial_lengths = rows.drop("rest").unionByName(
        scored_nodes.drop("node"), allowMissingColumns=True
    )
    sums = (
        F.sum(col("lengths")[lang_idx]) for lang_idx in range(len(models.languages))
    )
    return (
        partial_lengths.groupBy("row_no")
        .agg(F.max("doc_id").alias("doc_id"), array(*sums).alias("lengths"))
        .drop("row_no")
    )


def _compute_node_code_lengths(
    query_nodes: DataFrame, models: LanguageModels
) -> DataFrame:
    """Compute the per-language code `lengths` of each distinct `node`.

    Nodes are sharded by the last two bytes of their context, so every context that a byte can escape to is in the
    same shard. The few contexts shorter than two bytes are replicated to all shards.
    """
    languages = models.languages
    order = models.common.order
    parallelism = query_nodes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil((models.nodes.count() + query_nodes.count()) / _SHARD_NODES),
        parallelism,
    )

    def score_shard(queries: pa.Table, shard_nodes: pa.Table) -> pa.Table:
        bits = [
            tree.code_lengths(queries["wanted"].to_numpy(), order)
            for tree in _build_context_trees(shard_nodes, languages)
        ]
        return pa.table(
            {
                "node": queries["wanted"],
                "lengths": _matrix_to_list_array(np.column_stack(bits)),
            }
        )

    shard_expr = f"pmod(hash(shiftright(node, 8) & {256**2 - 1}), {n_shards})"
    target_shards = expr(
        f"explode(IF(node < {256**3}, sequence(0, {n_shards - 1}), array({shard_expr})))"
    )
    sharded_queries = query_nodes.selectExpr(
        "node AS wanted", f"{shard_expr} AS shard"
    ).repartition(n_shards, "shard")
    sharded_nodes = models.nodes.withColumn("shard", target_shards).repartition(
        n_shards, "shard"
    )
    by_shard = sharded_queries.groupBy("shard").cogroup(sharded_nodes.groupBy("shard"))
    return stage(by_shard.applyInArrow(score_shard, "node long, lengths array<double>"))


@staged_result
def _aggregate_node_counts(docs: DataFrame, order: int) -> DataFrame:
    texts = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    max_order_counts = texts.mapInArrow(
        partial(_count_nodes, order=order), "lang string, node long, n long"
    )
    max_order_counts = max_order_counts.groupBy("lang", "node").agg(
        F.sum("n").alias("n")
    )
    suffixes = array(
        *(col("node") % 256**length + 256**length for length in range(1, order + 2))
    )
    nodes = max_order_counts.select("lang", explode(suffixes).alias("node"), "n")
    return nodes.groupBy("lang", "node").agg(F.sum("n").alias("n"))


@staged_result
def _filter_frequent_contexts(nodes: DataFrame, most: int) -> DataFrame:
    """Keep all nodes, across languages, whose context frequency exceeds a cutoff that leaves at most `most` nodes.

    A shorter context is never less frequent, so the result includes every context that these can escape to.
    """
    with_context = nodes.withColumn("context", shiftright("node", 8))
    contexts = stage(
        with_context.groupBy("context").agg(
            F.count("*").alias("size"), _log_scale_bucket(F.sum("n"))
        )
    )
    bucket_sizes = dict(contexts.groupBy("magnitude").sum("size").collect())
    selected_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
        <= most
    ]
    return look_up(
        with_context,
        contexts.filter(col("magnitude").isin(selected_buckets)),
        "context",
        "left_semi",
    ).drop("context")


def _log_scale_bucket(count: Column) -> Column:
    """Bucket a count on a log scale, with four buckets per power of two and at most 252 in total."""
    return floor(4 * log2(count)).alias("magnitude")


def _build_context_trees(
    nodes: pa.Table, languages: Sequence[str]
) -> list[ContextTree]:
    by_language = (nodes.filter(pc.equal(nodes["lang"], lang)) for lang in languages)
    return [
        ContextTree(lang_nodes["node"].to_numpy(), lang_nodes["n"].to_numpy())
        for lang_nodes in by_language
    ]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return unflatten_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _count_nodes(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for nodes, _ in _iter_node_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                unique_nodes, counts = pa.array(nodes).value_counts().flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "node": unique_nodes,
                        "n": counts,
                    }
                )


def _iter_node_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the node of every byte in chunks of a few million, with each text's offsets into the chunk.

    Each text is left-padded with newlines to provide its initial context.
    """
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, np.repeat(offsets[:-1], order), ord("\n"))
    offsets = offsets + order * np.arange(len(offsets))
    boundary_positions = (offsets[1:, None] + np.arange(-order, 0)).ravel()
    for start in range(0, len(data), _STRIP_BYTES):
        ngrams = sliding_uint64(data[start : start + _STRIP_BYTES + order])[
            :_STRIP_BYTES
        ] >> (56 - 8 * order)
        skipped = (
            boundary_positions[
                slice(
                    *np.searchsorted(boundary_positions, [start, start + len(ngrams)])
                )
            ]
            - start
        )
        chunk_offsets = np.clip(offsets - start, 0, len(ngrams))
        yield np.delete(ngrams, skipped).view(np.int64) + 256 ** (
            order + 1
        ), chunk_offsets - np.searchsorted(skipped, chunk_offsets)


def _truncate_nodes(nodes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    leading_bit = 1 << 8 * length
    return nodes & (leading_bit - 1) | leading_bit


def _node_byte_length(nodes: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(8), nodes, "right") - 1


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in `sorted_values`, and the positions of those matches."""
    positions = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(positions, mode="clip") == queries
        if len(sorted_values)
        else np.full(len(queries), False)
    )
    return found, positions[found]

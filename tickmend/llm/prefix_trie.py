"""Build a prefix trie over conversation turns and measure the storage saved by prefix sharing.

Texts are hashed to digests at read time and are never shuffled. A running XOR of the digests gives each prefix a
128-bit key. Conversations are split into chunks ("stretches") with a bounded number of turns, so no row holds an
entire long conversation, and the chunks are deduplicated before insertion into a z-fast trie. Subtree aggregates are
computed over its compacted nodes, whose edges are then expanded to one node per turn.

Only `conv_id`, `turn`, `role` and `text` are read. Turns are ordered by `turn`, nulls first, with ties broken by
digest. A duplicate row counts as an additional turn. A null role or text is treated as an empty string, rows with a
null `conv_id` are dropped, and an empty table produces no nodes, not even the root.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    lit,
    max_by,
    octet_length,
    sha2,
    substring,
    unhex,
)

from tickmend.llm.frames import staged_result, text_or_empty
from tickmend.llm.zfast import build_trie
from tickmend.operators.frames import look_up, union_all
from tickmend.operators.series import (
    SkewSplit,
    RunningAggregate,
    run_with_skew_handling,
    sum_before,
)
from tickmend.session import stage

_ROOT_KEY = f"X'{'00' * 16}'"
# Maps each column of a compacted node to the function that aggregates it over a subtree.
_SUBTREE_AGGREGATES = {
    "conv_id": "min",
    "n_convs": "sum",
    "member_bytes": "sum",
    "stored_bytes": "sum",
    "n_leaves": "sum",
}


class PrefixTrie(NamedTuple):
    """`nodes` has one row per distinct prefix, including the empty one. `ends` maps each `conv_id` to its last `node`.

    In addition to its key `node`, its `parent` and its `depth`, each node has:

    - `n_convs`, the number of conversations with this prefix, and `conv_id`, their minimum id; `parent_conv_id` is
      the parent's `conv_id`.
    - `n_children`, and `n_leaves`, the number of leaves in its subtree, which includes the node itself.
    - `saved_bytes`, the UTF-8 bytes of text saved in its subtree by storing each node's turn only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    stretch_turns: int = 32,
    growth: int = 256,
) -> PrefixTrie:
    """Build the prefix trie of `turns`. A `conv_id` in `conversations` that has no turns belongs only to the root.

    `stretch_turns`, a power of two, and `growth` (see `zfast`) affect performance but not the result.
    """
    if stretch_turns.bit_count() != 1:
        raise ValueError("stretch_turns must be a power of two.")
    stretches = _chunk_conversations(turns, stretch_turns)
    last_turns = stretches.selectExpr("conv_id", "inline(slice(path, -1, 1))")
    if conversations is not None:
        conv_ids = (
            conversations.filter("conv_id IS NOT NULL")
            .selectExpr("bigint(conv_id)")
            .distinct()
        )
        last_turns = last_turns.union(
            conv_ids.selectExpr("conv_id", "0L", _ROOT_KEY, "0L")
        )
    ends = stage(
        last_turns.groupBy("conv_id").agg(max_by("key", "depth").alias("node"))
    )
    return PrefixTrie(
        _expand_edges(_build_nodes_with_totals(stretches, ends, growth)), ends
    )


def deduplicate_turns(turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate shared prefixes, returning `node`, `parent`, `depth`, `role` and `text` for all non-root `nodes`."""
    first_occurrences = nodes.select("node", "parent", "depth", "conv_id").join(
        _prefixes(turns), ["conv_id", "depth"]
    )
    contents = (
        _select_turn_contents(turns)
        .select("conv_id", "digest", "role", "text")
        .distinct()
    )
    return look_up(first_occurrences, contents, ["conv_id", "digest"]).select(
        "node", "parent", "depth", "role", "text"
    )


def match_known_prefixes(turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find each conversation's longest prefix match among the `nodes` of an existing trie, like a prefix cache lookup.

    Returns one row per `conv_id` with its `n_turns` and `n_bytes` of text, the deepest matching `node` (the root if
    nothing else matches), and that prefix's `known_turns` and `known_bytes`. A node's key depends only on its prefix,
    so the texts of the stored nodes are not needed.
    """
    prefixes = _prefixes(turns).selectExpr(
        "conv_id", "depth", "after.key AS node", "after.n_bytes"
    )
    flagged = look_up(
        prefixes, nodes.selectExpr("node", "true AS is_known"), "node", "left"
    )
    return flagged.groupBy("conv_id").agg(
        expr("max(depth) AS n_turns"),
        expr("max(n_bytes) AS n_bytes"),
        expr(
            f"coalesce(max_by(node, depth) FILTER (WHERE is_known), {_ROOT_KEY}) AS node"
        ),
        expr("max(IF(is_known, depth, 0)) AS known_turns"),
        expr("max(IF(is_known, n_bytes, 0)) AS known_bytes"),
    )


def _select_turn_contents(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty()
    digest = unhex(
        substring(sha2(concat_ws(":", octet_length(role), role, text), 256), 1, 32)
    )
    columns = (
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )
    return turns.filter("conv_id IS NOT NULL").select(*columns)


def _xor_before(value: str) -> RunningAggregate:
    over_clause = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return RunningAggregate(
        value,
        f"coalesce(bit_xor({{value}}) {over_clause}, 0)",
        "bit_xor({value})",
        "{outside} ^ {inside}",
    )


def _prefix(depth: str, high: str, low: str, n_bytes: str) -> Column:
    key = f"unhex(lpad(hex({high}), 16, '0') || lpad(hex({low}), 16, '0'))"
    return expr(f"struct({depth} AS depth, {key} AS key, {n_bytes} AS n_bytes)")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Return each turn's `depth` and `digest`, and the prefixes `before` and `after` it with their text byte counts."""
    high = "xxhash64(1, n_before, place.digest)"
    low = "xxhash64(2, n_before, place.digest)"
    aggregates = {
        "high": _xor_before(high),
        "low": _xor_before(low),
        "bytes_before": sum_before("n_bytes"),
    }

    def add_running_aggregates(df: DataFrame, split: SkewSplit) -> DataFrame:
        numbered = split.series(["conv_id"], "place").scan(
            df, {"n_before": sum_before("1")}
        )
        return split.series(["conv_id"], "n_before").scan(numbered, aggregates)

    # The row number only breaks ties between duplicate turns, so that they can fall into different slices.
    sort_key = "struct(turn, digest, monotonically_increasing_id() AS row_no) AS place"
    digests = stage(
        _select_turn_contents(turns).selectExpr(
            "conv_id", sort_key, "bigint(octet_length(text)) AS n_bytes"
        )
    )
    return run_with_skew_handling(digests, ["conv_id"], add_running_aggregates).select(
        "conv_id",
        expr("n_before + 1 AS depth"),
        "place.digest",
        _prefix("n_before", "high", "low", "bytes_before").alias("before"),
        _prefix(
            "n_before + 1", f"high ^ {high}", f"low ^ {low}", "bytes_before + n_bytes"
        ).alias("after"),
    )


@staged_result
def _chunk_conversations(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Split each conversation into chunks of up to `stretch_turns` turns, with one `path` per chunk."""
    grouped = _prefixes(turns).groupBy(
        "conv_id", expr(f"before.depth DIV {stretch_turns}")
    )
    chunks = grouped.agg(
        expr("sort_array(collect_list(struct(after, before))) AS turns")
    )
    return chunks.selectExpr(
        "conv_id", "array_prepend(turns.after, turns[0].before) AS path"
    )


@staged_result
def _build_nodes_with_totals(
    stretches: DataFrame, ends: DataFrame, growth: int
) -> DataFrame:
    """Build the compacted nodes and the root, each with `n_children` and its `_SUBTREE_AGGREGATES`."""
    empty_prefix = _prefix("0L", "0L", "0L", "0L")
    root = ends.limit(1).select(
        array(
            empty_prefix.withField("key", lit(None).cast("binary")), empty_prefix
        ).alias("path")
    )
    paths = build_trie(stage(stretches.select("path").distinct()), growth).union(root)
    nodes = paths.selectExpr(
        "path", "element_at(path, -1).key AS node", "path[0].key AS above"
    )
    size_exprs = (
        "element_at(path, -1).n_bytes AS n_bytes",
        "path[0].n_bytes AS bytes_above",
    )
    node_references = [
        nodes.selectExpr("node", "above", *size_exprs),
        nodes.filter("above IS NOT NULL").selectExpr(
            "above AS node", "true AS has_child"
        ),
        ends,
    ]
    node_stats = (
        union_all(node_references)
        .groupBy("node")
        .agg(
            expr("max(above) AS above"),
            expr("count(has_child) AS n_children"),
            expr("min(conv_id) AS conv_id"),
            expr("count(conv_id) AS n_convs"),
            expr("count(conv_id) * max(n_bytes) AS member_bytes"),
            expr("max(n_bytes - bytes_above) AS stored_bytes"),
            expr("bigint(count(has_child) = 0) AS n_leaves"),
        )
    )
    return nodes.join(_aggregate_subtrees(node_stats).drop("above"), "node")


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Aggregate by pointer doubling: each pass merges totals into the ancestor `above`, then doubles its distance."""
    total_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _SUBTREE_AGGREGATES.items()
    ]
    while not (
        active_nodes := (nodes := stage(nodes)).filter("above IS NOT NULL")
    ).isEmpty():
        next_ancestors = look_up(
            active_nodes, nodes.selectExpr("node AS above", "above AS further"), "above"
        )
        parts = [
            nodes.drop("above"),
            active_nodes.selectExpr("above AS node", *_SUBTREE_AGGREGATES),
            next_ancestors.selectExpr("node", "further AS above"),
        ]
        passthrough_exprs = (
            F.max(name).alias(name) for name in ("above", "n_children")
        )
        nodes = union_all(parts).groupBy("node").agg(*passthrough_exprs, *total_exprs)
    return nodes


def _expand_edges(nodes: DataFrame) -> DataFrame:
    """Expand each compacted edge to one node per turn. All inherit the conversations of the edge's last node."""
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS above", "conv_id AS parent_conv_id"
    )
    parent_bytes = "path[step - 1].n_bytes"
    return (
        look_up(nodes, parents, "above", "left")
        .selectExpr("*", "explode(sequence(1, size(path) - 1)) AS step")
        .selectExpr(
            "path[step].key AS node",
            "path[step - 1].key AS parent",
            "conv_id",
            "path[step].depth AS depth",
            "IF(step = 1, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "IF(step = size(path) - 1, n_children, 1) AS n_children",
            "n_leaves",
            f"(member_bytes - n_convs * {parent_bytes}) - (stored_bytes - ({parent_bytes} - path[0].n_bytes)) AS saved_bytes",
        )
    )

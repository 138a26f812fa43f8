"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) stored as a DataFrame, with batch insertion.

Every DataFrame here has a `path` column: an array of consecutive prefixes of one string, each with its `depth` and a
`key` that hashes the whole prefix. A compacted node is stored as the path of its edge, from its parent's prefix to its
own. It is looked up by its *handle*, the key at the 2-fattest depth of that edge, or by its *name*, the first key below
the parent.

A batch is inserted in three steps:

1. Find each string's exit node by fat binary search, which takes one join on the handles per bit of the string length.
2. Split each edge at the points where strings diverge from it.
3. Attach the unmatched suffixes. Suffixes that diverge at the same point with the same next symbol are first merged
   in a single task.

Batches are random samples, each at most `growth` times the size of all earlier batches combined. A branch shared by
many strings is therefore in the trie before most of them are inserted, which keeps the groups in step 3 at about
`growth` strings regardless of data skew.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickmend.operators.frames import compute_once, look_up
from tickmend.session import stage

_NODE_NAME_SQL = "path[1].key"


def build_trie(strings: DataFrame, growth: int = 256) -> DataFrame:
    """Build the compacted trie nodes for distinct, non-empty `strings`, which should be cheap to scan.

    Strings with different root keys form separate tries. Their starting depths must be multiples of a power of two
    that is at least their length.
    """
    count, max_length = strings.selectExpr(
        "count(*)", "coalesce(max(size(path)) - 1, 0)"
    ).first()
    n_batches = max(math.ceil(math.log(count + 1, growth)), 2)
    bounds = [
        math.ceil((count + 1) ** (batch / n_batches))
        for batch in range(1, n_batches + 1)
    ]
    hash_bucket = expr(f"pmod(xxhash64(element_at(path, -1).key), {count + 1})")
    nodes = stage(
        _split_edges(_merge_branches(strings.filter(hash_bucket < bounds[0])))
    )
    for start, stop in pairwise(bounds):
        nodes = insert(
            nodes, strings.filter(hash_bucket.between(start, stop - 1)), max_length
        )
    return nodes


def insert(nodes: DataFrame, strings: DataFrame, max_length: int) -> DataFrame:
    """Insert a batch of `strings` of at most `max_length` symbols and return the updated compacted nodes."""
    exits = stage(find_exits(nodes, strings, max_length))
    split_points = (
        exits.filter("exit_name IS NOT NULL")
        .groupBy("exit_name")
        .agg(expr("collect_set(path[known].key) AS cuts"))
    )
    existing_edges = (
        nodes.selectExpr("path", f"{_NODE_NAME_SQL} AS exit_name")
        .join(split_points, "exit_name", "left")
        .drop("exit_name")
    )
    return stage(
        _split_edges(
            existing_edges.unionByName(_merge_branches(_unmatched_suffixes(exits)))
        )
    )


def find_exits(nodes: DataFrame, strings: DataFrame, max_length: int) -> DataFrame:
    """Return each string with the length of its longest prefix match in the trie as `known`.

    `exit_name` is the name of the node on whose edge the string diverges or ends, or null if that happens exactly at a
    node. The search narrows the depth range (`low`, `high`]: a handle hit raises `low` to the depth of its node, and a
    miss lowers `high`. It terminates at the exit node or its parent; `reached` is the parent's depth.
    """

    def key_at(depth: str) -> str:
        return f"get(path, int({depth} - path[0].depth)).key"

    range_exprs = "path", "path[0].depth AS low", "element_at(path, -1).depth AS high"
    handles = nodes.selectExpr(*range_exprs).selectExpr(
        f"{key_at(two_fattest_sql('low', 'high'))} AS handle",
        "low AS top",
        "high AS bottom",
        f"{key_at('high')} AS extent",
    )
    search_state = strings.selectExpr(*range_exprs, "path[0].depth AS reached")
    for _ in range(max_length.bit_length()):
        # Finished searches join on their own last key and ignore the result, to avoid skew on a null join key.
        probes = search_state.selectExpr(
            "*", f"IF(low < high, {two_fattest_sql('low', 'high')}, NULL) AS probed"
        ).selectExpr(
            "*", f"coalesce({key_at('probed')}, element_at(path, -1).key) AS handle"
        )
        is_hit = "probed IS NOT NULL AND extent IS NOT NULL"
        search_state = look_up(probes, handles, "handle", "left").selectExpr(
            "path",
            f"IF({is_hit}, bottom, low) AS low",
            "IF(extent IS NULL, least(probed - 1, high), high) AS high",
            f"IF({is_hit}, IF({key_at('bottom')} = extent, bottom, top), reached) AS reached",
        )
    edges = nodes.selectExpr(f"{_NODE_NAME_SQL} AS name", "path.key AS edge")
    name_probes = search_state.selectExpr(
        "*", f"coalesce({key_at('reached + 1')}, element_at(path, -1).key) AS name"
    )
    match_length = f"IF(edge[0] = {key_at('reached')}, size(filter(edge, (key, i) -> key = {key_at('reached + i')})) - 1, 0)"
    return (
        look_up(name_probes, edges, "name", "left")
        .selectExpr("*", f"{match_length} AS along")
        .selectExpr(
            "path",
            "int(reached - path[0].depth) + along AS known",
            "IF(along > 0, name, NULL) AS exit_name",
        )
    )


def two_fattest_sql(low: str, high: str) -> str:
    """Return a SQL expression for the number in (`low`, `high`] with the most trailing zero bits."""
    return f"({high} & shiftleft(-1L, length(bin({low} ^ {high})) - 1))"


def _unmatched_suffixes(strings: DataFrame, *also: str) -> DataFrame:
    """Return the suffix after the first `known` symbols of each string, dropping fully matched strings."""
    return strings.filter("known + 1 < size(path)").selectExpr(
        "slice(path, known + 1, size(path)) AS path", *also
    )


def _merge_branches(branches: DataFrame) -> DataFrame:
    """Trim shared prefixes so that branches with the same name do not overlap. `cuts` holds their branching keys."""
    lcp_length = "greatest(size(filter(path, (prefix, i) -> prefix.key = get(previous, i))) - 1, 0)"
    return (
        branches.selectExpr("path", f"{_NODE_NAME_SQL} AS name")
        .selectExpr(
            "*", "lag(path.key) OVER (PARTITION BY name ORDER BY path) AS previous"
        )
        .selectExpr("path", "name", f"{lcp_length} AS known")
        .selectExpr(
            "*", "collect_set(path[known].key) OVER (PARTITION BY name) AS cuts"
        )
        .transform(_unmatched_suffixes, "cuts")
    )


def _split_edges(edges: DataFrame) -> DataFrame:
    """Split each edge at the keys in `cuts` and return one path per segment."""
    is_endpoint = "i IN (0, size(path) - 1) OR array_contains(cuts, path[i].key)"
    with_endpoints = compute_once(
        edges, ends=expr(f"filter(sequence(0, size(path) - 1), i -> {is_endpoint})")
    )
    segments = "transform(sequence(1, size(ends) - 1), i -> slice(path, ends[i - 1] + 1, ends[i] - ends[i - 1] + 1))"
    return with_endpoints.selectExpr(f"explode({segments}) AS path")

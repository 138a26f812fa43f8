"""All chat turns in these tests are synthetic."""

from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix
from random import Random

import pytest

from tests.compare import assert_rows_equal, assert_scalable_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tickmend.llm.digests import compute_id_digests
from tickmend.llm.prefix_trie import (
    match_known_prefixes,
    build_prefix_trie,
    deduplicate_turns,
)
from tickmend.llm.zfast import build_trie, find_exits, two_fattest_sql

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_nodes(conversations):
    """Yield the nodes of an uncompacted trie, given a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in ids_by_prefix if other)
        for node in ids_by_prefix
    }
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        yield ids[0], len(node), parent_id, len(ids), child_counts[node], sum(
            not child_counts[other] for other in subtree
        ), saved_bytes


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_documents_df(spark, Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def generate_branching_sequences(rng, count, symbols, max_length):
    """Generate random sequences that each extend a prefix of an earlier sequence."""
    sequences = [[]]
    for _ in range(count):
        prefix = rng.choice(sequences)
        prefix = prefix[: rng.choice([len(prefix), rng.randint(0, len(prefix))])]
        sequences.append(
            (prefix + rng.choices(symbols, k=rng.randrange(9)))[:max_length]
        )
    return sequences


def create_paths_df(spark, words):
    rows = [
        ([(depth, word[:depth]) for depth in range(len(word) + 1)],) for word in words
    ]
    return spark.createDataFrame(rows, "path array<struct<depth long, key string>>")


def test_two_fattest_number_matches_brute_force(spark):
    pairs = [(low, high) for high in range(40) for low in range(high)]
    actual_df = spark.createDataFrame(pairs, "low long, high long").selectExpr(
        "*", two_fattest_sql("low", "high")
    )
    assert_rows_equal(
        actual_df,
        [
            (low, high, max(range(low + 1, high + 1), key=lambda n: n & -n))
            for low, high in pairs
        ],
    )


def test_trie_is_compacted_and_search_finds_all_exits(spark):
    words = sorted(
        {
            "".join(word)
            for word in generate_branching_sequences(Random(1), 300, "ab", 31)
        }
        - {""}
    )
    stored_words = words[::2]
    nodes_df = build_trie(create_paths_df(spark, stored_words), growth=6)
    node_keys = {commonprefix(pair) for pair in zip(stored_words, stored_words[1:])} | {
        "",
        *stored_words,
    }
    edges = [
        (
            max(
                (prefix for prefix in node_keys if node[:-1].startswith(prefix)),
                key=len,
            ),
            node,
        )
        for node in node_keys - {""}
    ]
    assert_rows_equal(
        nodes_df.selectExpr("path[0].key", "element_at(path, -1).key"), edges
    )
    exits_df = find_exits(nodes_df, create_paths_df(spark, words), 31).selectExpr(
        "element_at(path, -1).key", "known"
    )
    assert_rows_equal(
        exits_df,
        [
            (word, max(len(commonprefix([word, other])) for other in stored_words))
            for word in words
        ],
    )


def test_nodes_match_reference_trie_and_conversations_round_trip(
    spark, no_broadcasts, max_key_rows
):
    symbols = [
        ("user", "hi"),
        ("user", "é😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    sequences = generate_branching_sequences(Random(2), 60, symbols, 40)
    long_conv = [symbols[0]] * 70
    conversations = dict(
        enumerate(
            [
                *sequences,
                *[sequences[9]] * 30,
                long_conv,
                long_conv[:64],
                long_conv[:67] + symbols,
            ],
            -5,
        )
    )
    turns_df = create_turns_df(spark, conversations)
    ids_df = spark.createDataFrame([(i,) for i in conversations], "conv_id int")
    max_key_rows(50)
    nodes_df, end_nodes_df = build_prefix_trie(
        turns_df, ids_df, stretch_turns=8, growth=6
    )
    assert_rows_equal(
        nodes_df.drop("node", "parent"), reference_trie_nodes(conversations)
    )
    assert_scalable_plan(nodes_df)

    turns_by_node = {
        bytes(row.node): row for row in deduplicate_turns(turns_df, nodes_df).collect()
    }

    def reconstruct_turns(node):
        row = turns_by_node.get(bytes(node))
        return [*reconstruct_turns(row.parent), (row.role, row.text)] if row else []

    assert {
        conv_id: reconstruct_turns(node) for conv_id, node in end_nodes_df.collect()
    } == conversations


def test_new_conversations_match_longest_stored_prefix(spark):
    def count_turns_and_bytes(turns):
        return len(turns), sum(len((text or "").encode()) for _, text in turns)

    sequences = generate_branching_sequences(
        Random(3), 60, [("user", "hi"), ("user", "é😀"), ("assistant", None)], 20
    )
    stored = dict(enumerate(sequences[:30]))
    new = dict(enumerate([*sequences[25:], [("stranger", "x" * 100_000)]]))
    nodes_df = build_prefix_trie(create_turns_df(spark, stored)).nodes
    prefixes = {
        tuple(turns[:depth]) for turns in stored.values() for depth in range(21)
    }
    matches = {
        i: max(prefixes & {tuple(turns[:depth]) for depth in range(21)}, key=len)
        for i, turns in new.items()
    }
    actual_df = (
        match_known_prefixes(create_turns_df(spark, new), nodes_df)
        .join(nodes_df.select("node", "depth"), "node")
        .drop("node")
    )
    assert_rows_equal(
        actual_df,
        [
            (
                i,
                *count_turns_and_bytes(turns),
                *count_turns_and_bytes(matches[i]),
                len(matches[i]),
            )
            for i, turns in new.items()
            if turns
        ],
    )
    assert_rows_equal(
        match_known_prefixes(create_turns_df(spark, new), nodes_df.limit(0)).selectExpr(
            "max(known_turns)"
        ),
        [(0,)],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, 5, None, long_text),
        (1, None, "a", None),
        (2, -1, "a", ""),
        (2, 0, "", long_text),
        (2, 0, "", long_text),
    ]
    rows += [
        (None, 0, "a", "lost"),
        *((3, n, "b", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    expected = {
        1: [("a", ""), ("", long_text)],
        2: [("a", ""), ("", long_text), ("", long_text)],
    }
    expected[3] = [("b", text or "") for text in EDGE_CASE_TEXTS]
    # The tie-break order for equal turn numbers is arbitrary, but must be the same in both conversations.
    rows += [(4, 0, "c", "p"), (4, 0, "c", "q"), (5, 0, "c", "q"), (5, 0, "c", "p")]
    expected |= dict.fromkeys((4, 5), [("c", "p"), ("c", "q")])
    assert_rows_equal(
        build_prefix_trie(create_documents_df(spark, rows, TURNS_SCHEMA)).nodes.drop(
            "node", "parent"
        ),
        reference_trie_nodes(expected),
    )


def test_empty_input_returns_no_nodes_or_only_root(spark):
    empty_df = create_documents_df(spark, [], TURNS_SCHEMA)
    assert build_prefix_trie(empty_df).nodes.collect() == []
    root_only_trie = build_prefix_trie(
        empty_df, spark.createDataFrame([(7,), (8,), (8,), (None,)], "conv_id long")
    )
    assert_rows_equal(
        root_only_trie.nodes.drop("node", "parent"),
        reference_trie_nodes({7: [], 8: []}),
    )
    with pytest.raises(ValueError):
        build_prefix_trie(empty_df, stretch_turns=12)


def test_id_digests_are_correct_across_runs_and_batches(spark, no_broadcasts):
    groups = {
        "many": range(-50_000, 50_000, 7),
        "sparse": [-(2**63), 9, 10, 2**63 - 1],
        None: [3],
    }
    df = spark.createDataFrame(
        [(name, i) for name, ids in groups.items() for i in ids], "name string, id long"
    )
    expected = [
        (name, sha256(",".join(map(str, ids)).encode()).hexdigest())
        for name, ids in groups.items()
    ]
    assert_rows_equal(compute_id_digests(df, "name", "id"), expected)

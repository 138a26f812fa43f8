import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_texts,
    random_words,
)
from tickmend.llm import jaccard_join, queries
from tickmend.llm.components import connected_components
from tickmend.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_groups,
    similar_pairs,
)
from tickmend.llm.partenum import PartEnum


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force(texts, n, percent):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if x and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
        if 100 * (overlap := len(x & y)) >= percent * (len(x) + len(y) - overlap)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return (
        shingle_sets,
        edges,
        {
            (doc_id, len(shingle_sets[doc_id]), components[doc_id])
            for doc_id in shingle_sets
        },
    )


def generate_near_duplicates():
    """Generate clusters of texts through small successive edits, so that many pairs fall near any threshold."""
    rng, texts = Random(3), list(EDGE_CASE_TEXTS * 2)
    for n_words, n_variants in [
        (2, 6),
        (6, 12),
        (12, 20),
        (30, 30),
        (70, 90),
        (150, 40),
        (9000, 3),
    ]:
        variants = [random_words(rng, n_words)]
        for _ in range(n_variants):
            edited = list(rng.choice(variants))
            position = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[position : position + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 2)
            )
            variants.append(edited)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    passage = prose(rng, 80)
    texts += [f"{passage} {prose(rng, rng.randint(3, 30))}" for _ in range(40)] + [
        passage.upper(),
        "a " * 500,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize("n, percent, tile_shingles", [(3, 90, 2**17), (5, 80, 3000)])
def test_groups_match_brute_force(spark, no_broadcasts, n, percent, tile_shingles):
    texts = generate_near_duplicates()
    rows = [*texts.items(), *list(texts.items())[:40], (None, texts[0])]
    actual = near_duplicate_groups(
        create_documents_df(spark, rows),
        SimilarityConfig(n, percent / 100, tile_shingles=tile_shingles),
    )
    actual = [
        (row.doc_id, row.n_shingles, row.component_id) for row in actual.collect()
    ]
    assert len(actual) == len(rows) - 1
    assert set(actual) == brute_force(texts, n, percent)[2]


def test_prunes_comparisons_of_templated_pages_without_missing_pairs(
    spark, monkeypatch
):
    rng = Random(5)
    template = prose(rng, 100)
    texts = [f"{template} {prose(rng, rng.randint(12, 14), 10**6)}" for _ in range(600)]
    texts += [f"{template} {prose(rng, n_words, 10**6)}" for n_words in range(12)] + [
        texts[7] + " x",
        texts[8] + " x y",
    ]
    texts = dict(enumerate(texts))
    comparison_count = spark.sparkContext.accumulator(0)
    original_links_in_tile = jaccard_join._links_in_tile

    def count_comparisons(tile, *args):
        n_probe_rows = sum(tile["visiting"].to_pylist())
        comparison_count.add(n_probe_rows * (tile.num_rows - n_probe_rows))
        return original_links_in_tile(tile, *args)

    monkeypatch.setattr(jaccard_join, "_links_in_tile", count_comparisons)
    actual = similar_pairs(
        create_documents_df(spark, texts.items()),
        SimilarityConfig(3, 0.9, tile_shingles=8000),
    ).collect()
    assert (
        sorted((row.other_id, row.doc_id) for row in actual)
        == brute_force(texts, 3, 90)[1]
    )
    assert 0 < comparison_count.value < len(texts) ** 2 / 8


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates()
    shingle_sets, edges, _ = brute_force(texts, 3, 80)
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
    }
    expected = {
        (b, a)
        for a, b in edges
        if min_id_by_set[shingle_sets[a]] == a and min_id_by_set[shingle_sets[b]] == b
    }
    actual = similar_pairs(
        create_documents_df(spark, texts.items()),
        SimilarityConfig(3, 0.8, tile_shingles=5000),
    ).collect()
    assert sorted((row.doc_id, row.other_id) for row in actual) == sorted(expected)
    assert all(
        jaccard
        == len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b, jaccard in actual
    )


@pytest.mark.parametrize(
    "percent, parts, omitted", [(90, 3, 1), (80, 3, 1), (70, 4, 2), (80, 1, 0)]
)
def test_sets_exactly_at_the_threshold_share_a_signature(percent, parts, omitted):
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(percent, 100), parts, omitted)
    for union_size in [*range(10, 200), *range(10, 60), 1000, 5000]:
        features = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        # Worst case: differences spread evenly over the domain change the most signatures.
        diff_indices = np.linspace(
            0, union_size - 1, union_size * (100 - percent) // 100
        ).astype(int)
        for left_fraction in (0, 0.5):
            left_mask = rng.random(len(diff_indices)) < left_fraction
            x = np.delete(features, diff_indices[left_mask])
            y = np.delete(features, diff_indices[~left_mask])
            assert set(scheme.signatures(x)) & set(scheme.signatures(y))


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(4, 5))
    feature_sets = [
        np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
        for size in range(100, 600)
    ]
    signatures = np.concatenate(
        [scheme.signatures(features) for features in feature_sets]
    )
    assert len(set(signatures)) == len(signatures)


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "doc_id long, other_id long")
    ).collect()
    assert dict(actual) == {
        node: root for node, root in expected.items() if node != root
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    actual = {
        tuple(row[:3]) for row in queries.jaccard_join(spark, sample_dir).collect()
    }
    assert actual == brute_force(read_texts(sample_dir), 3, 90)[2]

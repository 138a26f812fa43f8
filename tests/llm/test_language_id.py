import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_rows,
)
from tickmend.llm import queries
from tickmend.llm.language_id import (
    code_lengths,
    fit_language_models,
    identify_languages,
)

SCHEMA = "doc_id long, text string, lang string"


def reference_code_length(training_texts, text, order):
    """Compute the code length of `text` in bits, using byte-level PPM with escape method C and exclusions."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\n" * order + training_text.encode() for training_text in training_texts
    ):
        for i in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[i - depth : i]][data[i]] += 1
    bits, data = 0, b"\n" * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts.get(data[i - depth : i]) for depth in range(order, -1, -1)),
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits += math.log2(total / (counts[data[i]] or len(counts)))
            if counts[data[i]]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training_rows():
    rng = Random(0)
    alphabets = {"aa": "aaabbcé ", "bb": "abbbbcd "}
    rows = [
        (i, "".join(rng.choices(alphabets[lang], k=200)), lang)
        for i, lang in enumerate(["aa", "bb"] * 8)
    ]
    return rows + [
        rows[0],
        (None, "abc", "aa"),
        (20, None, "cc"),
        (21, "", "cc"),
        (22, "zzz", None),
    ]


@pytest.mark.parametrize(
    "order, broadcast_nodes", [(0, 10**6), (3, 10**6), (4, 200), (1, 0)]
)
def test_code_lengths_match_reference_for_any_broadcast_limit(
    spark, training_rows, order, broadcast_nodes
):
    models = fit_language_models(
        create_documents_df(spark, training_rows, SCHEMA), order, broadcast_nodes
    )
    texts = dict(enumerate(["a", "", None, "zz😀\x00abab", training_rows[1][1]])) | {
        None: "abcé dd cab"
    }
    actual = code_lengths(
        create_documents_df(spark, [*texts.items()] * 2), models
    ).collect()
    assert models.languages == ["aa", "bb"]
    assert Counter(row.doc_id for row in actual) == dict.fromkeys(texts, 2)
    corpora = [
        [text for _, text, label in training_rows if label == lang]
        for lang in models.languages
    ]
    for doc_id, lengths in actual:
        assert lengths == pytest.approx(
            [
                reference_code_length(corpus, texts[doc_id] or "", order)
                for corpus in corpora
            ]
        )


def test_broadcast_trees_respect_node_limit_and_stay_normalized(spark, training_rows):
    trees = fit_language_models(
        create_documents_df(spark, training_rows, SCHEMA), order=3, broadcast_nodes=200
    ).common.trees
    assert 20 < sum(len(tree.nodes) for tree in trees) <= 200
    for context in (b"bbb", b"cab", b"xyz"):
        nodes = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
        assert np.exp2(-trees[1].code_lengths(nodes, 3)).sum() == pytest.approx(1)


def test_handles_edge_case_and_very_long_texts(spark, training_rows):
    models = fit_language_models(create_documents_df(spark, training_rows, SCHEMA))
    texts = ["aaéa" * 1000 + "bbdb" * 1_100_000, "aé aa", "12 ?!", *EDGE_CASE_TEXTS]
    actual = collect_by_id(
        identify_languages(create_documents_df(spark, enumerate(texts)), models)
    )
    assert [actual[i].lang_pred for i in range(6)] == [
        "bb",
        "aa",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in actual.values()
    )


def test_ties_resolve_to_first_language_and_empty_models_return_undetermined(spark):
    tied_df = create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert {
        row[1:3]
        for row in identify_languages(tied_df, fit_language_models(tied_df)).collect()
    } == {("a", 0.5)}
    empty_models = fit_language_models(create_documents_df(spark, [], SCHEMA))
    assert {row[1:] for row in identify_languages(tied_df, empty_models).collect()} == {
        ("und", 0, None)
    }
    assert (
        identify_languages(create_documents_df(spark, []), empty_models).collect() == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = collect_by_id(queries.language_id(spark, sample_dir))
    held_out = [
        row
        for row in read_rows(sample_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.97
    )

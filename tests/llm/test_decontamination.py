import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_rows,
    read_texts,
    random_words,
)
from tickmend.llm import queries
from tickmend.llm.decontamination import OverlapConfig, find_leaks, flag_contaminated
from tickmend.llm.tiling import find_greedy_tiles

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(pattern, text, min_match):
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                longest_match = (
                    (p, t, length) if length > longest_match[2] else longest_match
                )
        p, t, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[p : p + length], text[t : t + length] = [pattern[-1]] * length, [
            text[-1]
        ] * length


@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == reference_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_words", [1, 2**12])
def test_candidate_filtering_has_no_false_negatives(spark, no_broadcasts, filter_words):
    rng = Random(0)
    shared_prefix = random_words(rng, 7, 9)
    items = [
        shared_prefix * (i % 2) + random_words(rng, rng.randint(3, 14), 9)
        for i in range(24)
    ]
    items += [random_words(rng, 2, 9), items[3]]
    texts = []
    for _ in range(70):
        excerpts = [
            item[rng.randrange(4) :][: rng.randint(3, 20)]
            for item in rng.sample(items, 2)
        ]
        texts.append(excerpts[0] + random_words(rng, rng.randrange(9), 9) + excerpts[1])
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_tiles(item, text, min(3, len(item)))
            if sum(tile[2] for tile in tiles) >= max(len(item) / 2, min(8, len(item))):
                expected[doc_id, item_id] = sorted(tiles)
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_rows = enumerate(map(" ".join, items))
    leaks_df = find_leaks(
        docs_df,
        create_documents_df(spark, benchmark_rows, BENCHMARK_SCHEMA),
        OverlapConfig(min_match=3, filter_words=filter_words),
    )
    assert {
        (row.doc_id, row.item_id): row.tiles for row in leaks_df.collect()
    } == expected


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    rng = Random(1)
    item = [f"é{word}" for word in random_words(rng, 30)]
    texts = [
        f"{prose(rng, 200_000)} {' '.join(item[20:])}. So “{', '.join(item[10:20]).upper()}”—{' '.join(item[:10])}",
        " ".join(item[:15]),
        " ".join(item[:14]) + " " + " ".join(item[:14]),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[1])]
    benchmark_rows = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (None, prose(rng, 9)),
        *((1, text) for text in EDGE_CASE_TEXTS),
    ]
    actual = flag_contaminated(
        create_documents_df(spark, rows),
        create_documents_df(spark, benchmark_rows, BENCHMARK_SCHEMA),
    ).collect()
    assert len(actual) == len(texts) + 1
    passage_matches = {(0, 2, 7, 1.0, 3), (1, 2, 7, 0.5, 1)}
    short_item_matches = {(doc_id, 1, 1, 1.0, 1) for doc_id in (6, 7, 8)}
    assert {
        (row.doc_id, *row[2:6]) for row in actual if row.contaminated
    } == passage_matches | short_item_matches


def test_detects_short_items_and_items_without_word_spacing(spark):
    items = [
        "Quantum entanglement?",
        "中国的首都是哪座城市？",
        "เมืองหลวงของไทยคืออะไร",
        "yes",
        "中国的首都是哪座城市",
    ]
    expected_ids_by_text = {
        "on QUANTUM, entanglement and more": [0],
        "entanglement of quantum states, yes": None,
        "请回答：中国的首都是哪座城市呢。Quantum entanglement": [0, 1],
        "中国有很多城市": None,
        "คำถามเมืองหลวงของไทยคืออะไรครับ": [2],
        "Yes!": [3],
    }
    docs_df = create_documents_df(spark, enumerate(expected_ids_by_text))
    benchmark_df = create_documents_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    actual = sorted(flag_contaminated(docs_df, benchmark_df).collect())
    assert [row.item_ids for row in actual] == list(expected_ids_by_text.values())
    assert [row.n_items for row in actual] == [1, 0, 3, 0, 1, 1]


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_documents_df(spark, rows, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            create_documents_df(spark, rows),
            create_documents_df(spark, [], BENCHMARK_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    texts = {doc_id: normalize(text) for doc_id, text in read_texts(sample_dir).items()}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert {
        row.doc_id
        for row in queries.decontamination(spark, sample_dir).collect()
        if row.contaminated
    } == expected_ids
    assert expected_ids

from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_rows,
)
from tickmend.llm import queries
from tickmend.llm.line_dedup import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)

SCHEMA = "doc_id long, text string, source string"


def brute_force(rows, min_sites, keep_first=False):
    def normalize(line):
        return line.strip(" \t\v\f\r")

    sites_by_line = defaultdict(set)
    first_doc_by_line = {}
    for doc_id, text, source in sorted(rows, key=lambda row: row[0]):
        for line in filter(None, map(normalize, (text or "").split("\n"))):
            sites_by_line[line] |= {source} - {None}
            first_doc_by_line.setdefault(line, doc_id)

    def should_keep(doc_id, line):
        return (
            len(sites_by_line[line]) < min_sites
            or keep_first
            and first_doc_by_line[line] == doc_id
        )

    return {
        i: text
        and "\n".join(
            line for line in text.split("\n") if should_keep(i, normalize(line))
        )
        for i, text, _ in rows
    }


@pytest.mark.parametrize("keep_first", [False, True])
def test_boilerplate_removal_matches_brute_force(spark, no_broadcasts, keep_first):
    rng = Random(1)
    lines = [f"line {number}" for number in range(60)] + [
        "",
        "  ",
        " line 1\r",
        "x" * 100_000,
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(90)
    ] + EDGE_CASE_TEXTS
    rows = [
        (i, text, rng.choice([None, "", *"abcdef"])) for i, text in enumerate(texts)
    ]
    docs_df = create_documents_df(
        spark, [*rows, rows[0], (None, "line 2", "z")], SCHEMA
    )
    cleaned = remove_boilerplate(docs_df, min_sites=4, keep_first=keep_first).collect()
    expected = brute_force(rows, 4, keep_first)
    assert sorted(row.doc_id for row in cleaned) == [0, *range(len(rows))]
    assert all(
        row.text == expected[row.doc_id] and row.site == "extra" for row in cleaned
    )
    assert (
        0 < sum(row.n_removed for row in cleaned) < sum(row.n_lines for row in cleaned)
    )


def test_keeps_lines_repeated_within_a_single_site(spark):
    rows = [(i, "refrain\nfooter", "hot" if i > 2 else f"site {i}") for i in range(50)]
    rows[:3] = [(i, "footer", source) for i, _, source in rows[:3]]
    cleaned = collect_by_id(
        remove_boilerplate(create_documents_df(spark, rows, SCHEMA), min_sites=4)
    )
    assert (cleaned[0].text, cleaned[10].text, cleaned[10].n_removed) == (
        "",
        "refrain",
        1,
    )


def test_only_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = [200, 999, 1000, 1001, 3000]
    rows = [
        (i, "\n".join(f"on {n}" for n in site_counts if i < n), f"site {i}")
        for i in range(3000)
    ]
    actual = find_boilerplate_lines(
        hash_lines(create_documents_df(spark, rows, SCHEMA)), 1000, precision=8
    ).collect()
    assert sorted(row.n_sites for row in actual if row.is_exact) == [1000, 1001]
    assert [row.n_sites for row in actual if not row.is_exact] == [
        pytest.approx(3000, rel=0.2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_documents_df(spark, [], SCHEMA)).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert {
        row.doc_id: row.text for row in queries.line_dedup(spark, sample_dir).collect()
    } == brute_force(rows, 8)

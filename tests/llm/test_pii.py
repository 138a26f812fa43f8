"""All addresses, card numbers, phone numbers and names in these tests are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from math import log2
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    read_texts,
)
from tickmend.llm import queries
from tickmend.llm.pii import sanitise


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark, no_broadcasts):
    rng = Random(0)
    parts = [
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "10.0.0.255",
        "1.2.3.256",
        "0007",
        *"😀é_@.-+( \n0189",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "+4111111111111111@x.y",
        "0001.02.3.4",
    ]
    rows = list(enumerate(texts))
    actual = sanitise(
        create_documents_df(spark, [*rows, *rows[:50], (None, "a@b.c")])
    ).collect()
    assert len(actual) == len(rows) + 50
    for row in actual:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.kind != "term"
        ] == reference_spans(texts[row.doc_id])
        assert row.spans or row.text == (texts[row.doc_id] or "")


def test_identifying_terms_are_generalised_or_removed(spark):
    rng = Random(0)
    texts = [f"ask the baker at {prose(rng, 20, 50)} marble" for _ in range(60)]
    texts += [f"😀 ask Marwick the Zyx baker at jo@example.org, w{i}" for i in range(3)]
    texts += [
        "ask Unique at once@example.org",
        f"jo@example.org {prose(rng, 30, 50)} the baker",
    ]
    rows = list(enumerate(texts))
    actual = collect_by_id(sanitise(create_documents_df(spark, [*rows, rows[63]])))
    assert actual[60].text == "😀 ask mar* the  baker at [EMAIL], w0"
    assert [(s.kind, texts[60][s.start : s.end]) for s in actual[60].spans[:2]] == [
        ("term", "Marwick"),
        ("term", "Zyx"),
    ]
    assert actual[63].text == "ask Unique at [EMAIL]"
    assert [span.kind for span in actual[64].spans] == ["email"]
    assert all(actual[i].text == texts[i] and not actual[i].spans for i in range(60))


def test_duplicate_rows_do_not_change_spans(spark):
    rows = list(enumerate(["Hi Marwick jo@example.org"] * 2 + ["hi marble"] * 30))
    baseline, with_duplicates = (
        collect_by_id(sanitise(create_documents_df(spark, data)))
        for data in (rows, rows + rows[1:3] * 9)
    )
    assert baseline == with_duplicates and baseline[0].text == "Hi mar* [EMAIL]"


def test_threshold_is_fraction_of_entity_information_content(spark):
    # The name is in 4 of 64 documents (4 bits). A term that co-occurs with it half of the time discloses 3 bits.
    texts = ["Jo Doe hint"] * 4 + ["hint"] * 4 + ["hinge"] * 56
    docs_df = create_documents_df(spark, enumerate(texts))
    strict, lenient = (
        collect_by_id(sanitise(docs_df, ["jo doe"], max_disclosure=threshold))
        for threshold in (0.74, 0.76)
    )
    assert (strict[0].text, strict[4].text, lenient[0].text) == (
        "[NAME] hin*",
        "hint",
        "[NAME] hint",
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"Dear Marwick, {'and so on ' * 50}jo@example.org",
            f"Dear mar*, {'and so on ' * 50}[EMAIL]",
        ),
        ("Marwick, flat 12, card 4111 1111 1111 1111", "mar*, flat 12, card [CARD]"),
        ("Dear Marwick, marwick@example.org", "Dear mar*, [EMAIL]"),
        ("Marwick, card x4111 1111 1111 1111x", "mar*, card [CARD]"),
    ],
    ids=[
        "far from the entity",
        "behind a failing match",
        "also within the entity",
        "overlapping the entity",
    ],
)
def test_identifying_term_is_masked_at_any_position(spark, text, expected):
    texts = [text] * 2 + ["dear marble and so on, flat 12, card x41, 111"] * 30
    actual = collect_by_id(sanitise(create_documents_df(spark, enumerate(texts))))
    assert [actual[i].text for i in range(3)] == [expected, expected, texts[2]]


@pytest.mark.parametrize(
    ("max_disclosure", "min_documents"), [(0.9, 2), (0.55, 3), (0.8, 1)]
)
def test_term_spans_match_brute_force_cooccurrence_counts(
    spark, no_broadcasts, max_disclosure, min_documents
):
    rng = Random(0)
    texts = []
    inverted_index = defaultdict(set)
    for doc_id in range(150):
        person_ids = rng.choices(
            range(40), [1 / (1 + i) for i in range(40)], k=rng.randint(0, 2)
        )
        words = [f"w{rng.randrange(rng.choice([20, 900]))}" for _ in range(60)]
        words += [f"p{i}@example.org" for i in person_ids] + [
            f"name{i}" for i in person_ids if rng.random() < 0.8
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
        for word in words:
            inverted_index[word].add(doc_id)

    def is_identifying(term, entity):
        cooccurrences = len(inverted_index[term] & inverted_index[entity])
        entity_bits = log2(len(texts) / len(inverted_index[entity]))
        return (
            cooccurrences >= min_documents
            and 1 - log2(len(inverted_index[term]) / cooccurrences) / entity_bits
            >= max_disclosure
        )

    def find_identifying_spans(text):
        entities = [word for word in text.split() if "@" in word]
        matches = (
            match for match in re.finditer(r"\S+", text) if match[0] not in entities
        )
        return [
            match.span()
            for match in matches
            if any(is_identifying(match[0], entity) for entity in entities)
        ]

    actual = collect_by_id(
        sanitise(
            create_documents_df(spark, enumerate(texts)),
            (),
            max_disclosure,
            min_documents,
        )
    )
    spans = [
        [(s.start, s.end) for s in actual[i].spans if s.kind == "term"]
        for i in range(len(texts))
    ]
    assert any(spans) and spans == [find_identifying_spans(text) for text in texts]


def test_scales_to_duplicated_contact_list(spark):
    contact_list = "".join(f"name{i} p{i}@example.org;" for i in range(10_000))
    actual = collect_by_id(
        sanitise(
            create_documents_df(spark, enumerate([contact_list] * 2 + ["other"] * 30))
        )
    )
    assert actual[0].text == actual[1].text == " [EMAIL];" * 10_000


def test_scales_to_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " x@y.z",
        "1" * 500_000,
        "1 " * 200_000,
        "é 1.2.3.4;" * 20_000,
    ]
    actual = collect_by_id(sanitise(create_documents_df(spark, enumerate(texts))))
    assert [len(actual[i].spans) for i in range(4)] == [1, 0, 0, 20_000]
    assert actual[3].text == "é [IP];" * 20_000


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    actual = collect_by_id(queries.pii_sanitisation(spark, sample_dir))
    for doc_id, text in read_texts(sample_dir).items():
        row, base_spans = actual[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span.startswith(kind) for span in base_spans) for kind in RULES
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == base_spans
        assert base_spans or not row.spans
        assert (row.text == text) == (not base_spans)

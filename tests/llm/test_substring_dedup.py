import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    read_texts,
)
from tickmend.llm import queries
from tickmend.llm.substring_dedup import remove_repeats
from tickmend.llm.suffix_array import longest_previous_factors


def brute_force(texts, length):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return results


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4),
        min_size=1,
        max_size=70,
    )
)
def test_longest_previous_factors(rows):
    expected = [
        max((len(commonprefix([row, other])) for other in rows[:i]), default=0)
        for i, row in enumerate(rows)
    ]
    assert longest_previous_factors(np.array(rows, np.uint8)).tolist() == expected


@pytest.mark.parametrize("length, bucket_segments", [(100, 2048), (20, 12)])
def test_removal_matches_brute_force(spark, no_broadcasts, length, bucket_segments):
    rng = Random(5)
    passage = prose(rng, 60) + " é😀 "
    long_text = prose(rng, 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 700,
        "ab" * 300,
        "\x00" * 150,
        long_text,
        long_text[30_000:70_000],
        passage[:length],
    ]
    texts += [passage[: length - 1], passage[-length:]]
    for _ in range(80):
        offset = rng.choice([0, rng.randrange(150)])
        texts.append(
            prose(rng, rng.randrange(20))
            + passage[offset:]
            + prose(rng, rng.randrange(20))
        )
    rng.shuffle(texts)
    texts = dict(enumerate(texts + texts[:5], -3))
    rows = [*texts.items(), *list(texts.items())[:10], (None, passage)]
    actual = remove_repeats(
        create_documents_df(spark, rows[::-1]), length, bucket_segments
    ).collect()
    expected = brute_force(texts, length)
    assert len(actual) == len(rows) - 1
    for row in actual:
        assert (
            row.n_bytes,
            [tuple(span) for span in row.removed],
            row.kept,
        ) == expected[row.doc_id]


def test_keeps_first_occurrence_and_replaces_partial_utf8_character(spark):
    actual = collect_by_id(
        remove_repeats(
            create_documents_df(spark, [(1, "abcdé"), (2, "-abcdè")]), min_length=5
        )
    )
    assert (actual[1].text, actual[2].text, actual[2].kept) == ("abcdé", "-�", b"-\xa8")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(
            read_texts(sample_dir), 100
        ).items()
    }
    assert {
        tuple(row) for row in queries.suffix_array_dedup(spark, sample_dir).collect()
    } == expected

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    read_rows,
)
from tickmend.llm import queries
from tickmend.llm.quality import (
    CHUNK_BYTES,
    ByteConvNet,
    chunk_starts,
    sample_chunks,
    fit_quality,
    quality_score,
    init_network,
)

LABELS_SCHEMA = "doc_id long, label int"


def score_texts(spark, network, texts):
    scored = collect_by_id(
        create_documents_df(spark, enumerate(texts)).select(
            "doc_id", quality_score(network).alias("score")
        )
    )
    return [scored[i].score for i in range(len(texts))]


def test_chunks_overlap_and_cover_every_text():
    offsets = np.cumsum([0, 0, 1, 127, 128, 129, 240, 241, 5000])
    text_indices, starts = chunk_starts(offsets)
    for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        text_starts = starts[text_indices == i]
        assert (
            text_starts[0] == start
            and text_starts[-1] + CHUNK_BYTES >= stop
            and all(np.diff(text_starts) < CHUNK_BYTES)
        )


def test_training_chunks_are_sampled_from_every_offset():
    text = Random(0).randbytes(5000)
    starts = {
        text.index(chunk.tobytes())
        for chunk in np.unique(sample_chunks(text, 64_000, -1), axis=0)
    }
    assert starts == set(range(len(text) - CHUNK_BYTES + 1))


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *(layer + rng.normal(0, 0.3, layer.shape) for layer in init_network(rng))
    )

    def reference_score(text):
        data, logits = (text or "").encode(), []
        for start in chunk_starts(np.array([0, len(data)]))[1]:
            chunk = data[start : start + CHUNK_BYTES].ljust(CHUNK_BYTES, b"\xff")
            patches = [
                network.embeddings[list(chunk[offset : offset + 6])].ravel()
                for offset in range(0, CHUNK_BYTES - 5, 2)
            ]
            pooled = [
                max(patch @ weights for patch in patches)
                for weights in network.filters.T
            ]
            hidden = np.tanh(pooled @ network.hidden_weights + network.hidden_bias)
            logits.append(hidden @ network.output_weights + network.output_bias[0])
        return 1 / (1 + np.exp(-np.mean(logits)))

    texts = [*EDGE_CASE_TEXTS, *(prose(Random(size), size) for size in (20, 23, 1500))]
    assert score_texts(spark, network, texts) == pytest.approx(
        [reference_score(text) for text in texts]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *(layer + rng.normal(0, 0.1, layer.shape) for layer in init_network(rng))
    )
    chunks = rng.integers(32, 127, (6, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0, 1, 0])

    def compute_loss(model):
        probabilities = model.probabilities(
            pa.array([chunk.tobytes() for chunk in chunks])
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradient(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(
            network._replace(**{name: getattr(network, name) + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_training_tolerates_invalid_labels_and_scoring_uses_full_text(spark):
    rng = Random(0)

    def generate_corrupted_text(word_count):
        """Generate synthetic, deliberately corrupted text."""
        return prose(rng, word_count).replace(" ", "$$ ")

    rows = [
        (i, prose(rng, 60) if i % 3 else generate_corrupted_text(60)) for i in range(60)
    ] + [(None, "x"), (60, None)]
    labels = [(i, int(i % 3 > 0)) for i in range(61)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
        (4, 1),
    ]
    network = fit_quality(
        create_documents_df(spark, rows + rows[:3]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        steps=150,
    )
    retrained = fit_quality(
        create_documents_df(spark, rows[::-1]),
        spark.createDataFrame(labels[::-1], LABELS_SCHEMA),
        steps=150,
    )
    assert all(np.array_equal(a, b) for a, b in zip(network, retrained))
    texts = [
        prose(rng, 300_000),
        generate_corrupted_text(40),
        prose(rng, 2000) + generate_corrupted_text(20_000),
        *EDGE_CASE_TEXTS,
    ]
    clean_score, corrupted_score, corrupted_tail_score, *edge_case_scores = score_texts(
        spark, network, texts
    )
    assert clean_score > 0.9 and corrupted_score < 0.1 and corrupted_tail_score < 0.1
    assert all(0 <= score <= 1 for score in edge_case_scores) and edge_case_scores[
        0
    ] == pytest.approx(edge_case_scores[1])


def test_scores_default_to_one_half_without_labels(spark):
    network = fit_quality(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_texts(spark, network, ["text", None]) == [0.5, 0.5]
    assert score_texts(spark, network, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = collect_by_id(queries.quality_classifier(spark, sample_dir))
    held_out = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            scored[row["doc_id"]].predicted == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9

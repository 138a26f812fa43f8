"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. Within a chunk, learned filters are convolved over byte embeddings and
max-pooled; a hidden layer maps the pooled features to the chunk's logit. The mean logit over all chunks gives the
document's probability, so every byte contributes and length itself does not affect the score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from tickmend.llm.batches import (
    expand_group_indices,
    flatten_bytes,
    split_batches_by_bytes,
)
from tickmend.llm.frames import select_doc_texts, text_or_empty
from tickmend.session import stage

CHUNK_BYTES, CHUNK_STEP = 128, 112
_PADDING_BYTE = 0xFF  # This byte never occurs in valid UTF-8.
_EMBEDDING = 8
_FILTER_BYTES = 6
_FILTER_STEP = 2
_FILTERS = 48
_HIDDEN = 16
_CHUNKS_PER_BATCH = 64


class ByteConvNet(NamedTuple):
    """The network's weights (about 5,000 parameters)."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each non-null text."""
        data, bounds = flatten_bytes(texts)
        text_idx, starts = chunk_starts(bounds)
        logits = np.empty(len(starts))
        data = _pad_bytes(data)
        for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
            batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            _, activations = self._convolve(
                _extract_chunks(data, starts[batch], bounds[text_idx[batch] + 1])
            )
            _, logits[batch] = self._judge(activations.max(axis=0))
        return _sigmoid(np.bincount(text_idx, logits) / np.bincount(text_idx))

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteConvNet":
        """Compute the gradient of the mean cross-entropy loss over labelled chunks."""
        patches, activations = self._convolve(chunks)
        max_positions = activations.argmax(axis=0)[None]
        pooled = np.take_along_axis(activations, max_positions, axis=0)[0]
        hidden, logits = self._judge(pooled)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output_weights) * (1 - hidden**2)
        d_pooled = d_hidden @ self.hidden_weights.T
        # Max pooling backpropagates only through the patch that produced each filter's maximum.
        max_patch_idx = max_positions[0], np.arange(len(chunks))[:, None]
        d_filters = np.einsum("cfp,cf->pf", patches[max_patch_idx], d_pooled)
        d_bytes = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        patch_bytes = _extract_patches(chunks)[max_patch_idx].ravel()
        d_embeddings = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in d_bytes.T], axis=1
        )
        return ByteConvNet(
            d_embeddings,
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the filter activations, both indexed by position and then chunk."""
        embedded = self.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)
        patches = np.ascontiguousarray(
            windows[:, :: _FILTER_STEP * _EMBEDDING].swapaxes(0, 1)
        )
        activations = patches.reshape(-1, patches.shape[2]) @ self.filters
        return patches, activations.reshape(len(patches), len(chunks), _FILTERS)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.hidden_weights + self.hidden_bias)
        return hidden, hidden @ self.output_weights + self.output_bias


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 4096, steps: int = 1000
) -> ByteConvNet:
    """Fit the network to `labels` (`doc_id`, `label` 0 or 1) of `docs` (`doc_id`, `text`).

    Training uses the full texts of the `sample_docs` labelled documents with the lowest id hashes. Each of the `steps`
    trains on 64 new chunks, which may start at any byte. Chunks are sampled on the executors, so full texts are not
    collected to the driver. Null ids, other label values and labels of unknown documents are ignored, and duplicate
    labels for a document resolve to the minimum. With no labels, every text scores 0.5. The result is deterministic
    and independent of row order.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = stage(doc_labels.orderBy(xxhash64("doc_id")).limit(sample_docs))
    chunks_per_doc = -(-steps * _CHUNKS_PER_BATCH // max(sampled_labels.count(), 1))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            texts = zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["doc_id"].to_pylist()
            )
            chunks = pa.array(
                sample_chunks(text, chunks_per_doc, doc_id).tobytes()
                for text, doc_id in texts
            )
            yield batch.drop_columns("text").append_column("chunks", chunks)

    labelled = select_doc_texts(docs).join(broadcast(sampled_labels), "doc_id")
    texts = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = sorted(
        texts.mapInArrow(
            sample_partition, "doc_id long, label int, chunks binary"
        ).collect()
    )
    chunks = np.frombuffer(b"".join(row.chunks for row in sample), np.uint8).reshape(
        -1, CHUNK_BYTES
    )
    return train(
        chunks,
        np.repeat([row.label for row in sample], chunks_per_doc).astype(np.float32),
        steps,
    )


def sample_chunks(text: bytes, count: int, seed: int) -> np.ndarray:
    """Sample `count` chunks at random offsets across the whole text."""
    starts = np.random.default_rng(seed % 2**64).integers(
        max(len(text) - CHUNK_BYTES, 0) + 1, size=count
    )
    return _extract_chunks(
        _pad_bytes(np.frombuffer(text, np.uint8)), starts, np.full(count, len(text))
    )


def quality_score(network: ByteConvNet, column: str = "text") -> Column:
    """Return the probability of label 1 for the full text in `column`. Null or empty text is one chunk of padding."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    return score(text_or_empty(column))


def train(
    chunks: np.ndarray, labels: np.ndarray, steps: int, learning_rate: float = 0.003
) -> ByteConvNet:
    """Train a network with Adam for one epoch over the shuffled labelled chunks."""
    rng = np.random.default_rng(0)
    network = init_network(rng)
    if not len(chunks):
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch_idx in enumerate(
        np.array_split(rng.permutation(len(chunks)), steps), 1
    ):
        gradients = network.gradient(chunks[batch_idx], labels[batch_idx])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def init_network(rng: np.random.Generator) -> ByteConvNet:
    """Initialise a network with random feature weights and a zero output layer."""
    weights = (
        rng.normal(0, 0.3, (256, _EMBEDDING)),
        rng.normal(
            0,
            (_FILTER_BYTES * _EMBEDDING) ** -0.5,
            (_FILTER_BYTES * _EMBEDDING, _FILTERS),
        ),
        rng.normal(0, 0.5 * _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
        np.zeros(_HIDDEN),
        np.zeros(_HIDDEN),
        np.zeros(1),
    )
    return ByteConvNet(*(layer.astype(np.float32) for layer in weights))


def chunk_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of evenly spaced, overlapping chunks that cover each text."""
    last_starts = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STEP) + 1
    text_idx, chunk_idx = expand_group_indices(counts)
    return (
        text_idx,
        bounds[text_idx]
        + chunk_idx * last_starts[text_idx] // np.maximum(counts - 1, 1)[text_idx],
    )


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])


def _extract_chunks(
    padded_data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    chunks = sliding_window_view(padded_data, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= (text_ends - starts)[:, None]] = _PADDING_BYTE
    return chunks


def _extract_patches(chunks: np.ndarray) -> np.ndarray:
    return sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
        :, ::_FILTER_STEP
    ].swapaxes(0, 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

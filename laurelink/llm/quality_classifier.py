"""A byte-level quality classifier that is language-agnostic and needs no tokenizer.

Each text is split into overlapping chunks of UTF-8 bytes. Convolutional filters are applied to a chunk
and max-pooled over each half. A hidden layer scores the chunk from the maximum of the two halves
and their absolute difference, which reveals repetition. Averaging the logits of all chunks gives
one probability, so a long text is scored in full with bounded memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelink.llm.selection import sample_labelled_documents
from laurelink.llm.tasks import (
    ColumnBatch,
    map_text_slices,
    enumerate_runs,
    prepare_workers,
)
from laurelink.llm.texts import get_utf8_buffer, text_or_empty
from laurelink.sources.scratch import stage

FILTER_BYTES = 4
CHUNK_BYTES = 63
# Chunks overlap by more than the filter width, so every filter window is fully contained in some chunk.
CHUNK_STRIDE = 56
# Pads texts that are shorter than a chunk; this byte never occurs in UTF-8.
PADDING = 0xFF
DEFAULT_SCORE_THRESHOLD = 0.5

_FILTER_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_HALF_POSITIONS = _FILTER_POSITIONS // 2
_CHUNK_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_documents`` labelled documents of any length.

    Each step samples ``batch_documents`` documents and ``batch_chunks`` chunks from each (15 MB over all steps by default).
    """

    max_documents: int = 16_384
    filters: int = 32
    hidden_units: int = 32
    steps: int = 600
    batch_documents: int = 96
    batch_chunks: int = 4
    learning_rate: float = 0.02
    seed: int = 0


def _count_chunks(sizes: np.ndarray) -> np.ndarray:
    return -(-np.maximum(sizes - CHUNK_BYTES, 0) // CHUNK_STRIDE) + 1


class _TextChunks:
    """Overlapping byte chunks for a batch of texts. The last chunk of each text is aligned with its end."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = get_utf8_buffer(texts)
        self._last_starts = np.maximum(np.diff(self._bounds) - CHUNK_BYTES, 0)
        self.counts = _count_chunks(np.diff(self._bounds))

    def take(self, text_indices: np.ndarray, chunk_indices: np.ndarray) -> np.ndarray:
        """Return one row of bytes for each (text index, chunk index) pair."""
        starts = self._bounds[text_indices] + np.minimum(
            chunk_indices * CHUNK_STRIDE, self._last_starts[text_indices]
        )
        offsets = starts[:, None] + np.arange(CHUNK_BYTES)
        in_bounds = offsets < self._bounds[text_indices + 1, None]
        chunks = np.full(offsets.shape, PADDING, np.uint8)
        chunks[in_bounds] = self._data[offsets[in_bounds]]
        return chunks


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, b, f]`` is the weight of byte value b at window offset i in filter f."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        # One lookup table per pair of window offsets halves the lookups in the convolution.
        tables = [
            (first[:, None] + second).reshape(256 * 256, -1)
            for first, second in self._filter_pairs()
        ]
        chunks = _TextChunks(texts)
        text_indices, chunk_indices = enumerate_runs(chunks.counts)
        chunk_logits = np.empty(len(text_indices))
        for start in range(0, len(text_indices), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            features = _build_features(
                *_max_pool_halves(
                    tables, chunks.take(text_indices[batch], chunk_indices[batch])
                )
            )
            chunk_logits[batch] = np.einsum(
                "ch,h->c", self._activations(features), self.output
            )
        return _sigmoid(
            np.bincount(text_indices, chunk_logits, len(texts)) / chunks.counts
            + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss over a batch with the same number of chunks per document."""
        num_docs, chunks_per_doc, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        responses = sum(
            weights[chunks[:, offset : offset + _FILTER_POSITIONS]]
            for offset, weights in enumerate(self.filters)
        )
        max_indices = [
            start + responses[:, start : start + _HALF_POSITIONS].argmax(axis=1)
            for start in (0, _HALF_POSITIONS)
        ]
        left, right = (
            np.take_along_axis(responses, indices[:, None], axis=1)[:, 0]
            for indices in max_indices
        )
        features = _build_features(left, right)
        activations = self._activations(features)
        logits = (activations * self.output).sum(axis=1).reshape(
            num_docs, chunks_per_doc
        ).mean(axis=1) + self.output_bias

        grad_logits = np.repeat(
            (_sigmoid(logits) - labels) / len(chunks), chunks_per_doc
        ).astype(np.float32)[:, None]
        grad_hidden = grad_logits * self.output * (activations > 0)
        grad_max, grad_abs_diff = np.hsplit(
            np.einsum("ch,fh->cf", grad_hidden, self.hidden), 2
        )
        grad_filters = np.zeros_like(self.filters)
        for indices, sign in zip(
            max_indices, (np.sign(left - right), np.sign(right - left)), strict=True
        ):
            grad_pooled = grad_max * (1 + sign) / 2 + grad_abs_diff * sign
            for offset, grad_weights in enumerate(grad_filters):
                input_bytes = np.take_along_axis(chunks, indices + offset, axis=1)
                np.add.at(
                    grad_weights,
                    (input_bytes, np.arange(input_bytes.shape[1])),
                    grad_pooled,
                )
        return ByteNetwork(
            grad_filters,
            np.einsum("cf,ch->fh", features, grad_hidden),
            grad_hidden.sum(axis=0),
            (grad_logits * activations).sum(axis=0),
            grad_logits.sum(axis=0),
        )

    def _filter_pairs(self) -> np.ndarray:
        return self.filters.reshape(FILTER_BYTES // 2, 2, 256, -1)

    def _activations(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS matmul, einsum is single-threaded and rounds a row identically regardless of its batch.
        return np.maximum(
            np.einsum("cf,fh->ch", features, self.hidden) + self.hidden_bias, 0
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_features(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.hstack([np.maximum(left, right), np.abs(left - right)])


def _max_pool_halves(tables: list[np.ndarray], chunks: np.ndarray) -> np.ndarray:
    """Return the maximum filter response in each half of each chunk, indexed by ``[half, chunk, filter]``."""
    bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
    byte_pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
    pooled = np.full((2, len(chunks), tables[0].shape[1]), -np.inf, np.float32)
    for position in range(_FILTER_POSITIONS):
        response = tables[0].take(byte_pairs[position], axis=0)
        for table_index, table in enumerate(tables[1:], 1):
            response += table.take(byte_pairs[position + 2 * table_index], axis=0)
        np.maximum(
            pooled[position // _HALF_POSITIONS],
            response,
            out=pooled[position // _HALF_POSITIONS],
        )
    return pooled


def fit_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Fit a network to a bounded sample of the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``quality``).

    The result does not depend on row order or partitioning. With no labelled documents, every text
    scores 0.5; with only one class, every text is assigned to that class.
    """
    rng = np.random.default_rng(config.seed)
    network = _init_network(config, rng)
    sample_df = stage(
        sample_labelled_documents(documents, labels, config.max_documents)
    )
    _train_with_adam(network, generate_training_batches(sample_df, config, rng), config)
    return network


def _init_network(config: TrainingConfig, rng: np.random.Generator) -> ByteNetwork:
    weights = (
        rng.normal(-0.1, 0.1, (FILTER_BYTES, 256, config.filters)),
        rng.normal(0, config.filters**-0.5, (2 * config.filters, config.hidden_units)),
        np.zeros(config.hidden_units),
        np.zeros(config.hidden_units),
        np.zeros(1),
    )
    return ByteNetwork(*[values.astype(np.float32) for values in weights])


def generate_training_batches(
    sample_df: DataFrame, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a random batch of chunks and document labels per step from the output of ``sample_labelled_documents``.

    All chunk indices are sampled up front across the full length of each text, so executors return only those chunks.
    """
    examples = sorted(
        sample_df.select("doc_id", "good", F.octet_length("text")).collect()
    )
    if not examples:
        return
    doc_ids, labels, sizes = np.array(examples, np.int64).T
    sampled_docs = rng.integers(
        len(doc_ids), size=(config.steps, config.batch_documents)
    )
    doc_indices = np.repeat(sampled_docs, config.batch_chunks).astype(np.int32)
    chunk_indices = rng.integers(_count_chunks(sizes)[doc_indices]).astype(np.int32)

    def extract_chunks(batch: pa.RecordBatch) -> ColumnBatch:
        doc_to_row = np.full(len(doc_ids), -1)
        doc_to_row[np.searchsorted(doc_ids, batch["doc_id"].to_numpy())] = np.arange(
            len(batch)
        )
        sample_indices = np.flatnonzero(doc_to_row[doc_indices] >= 0).astype(np.int32)
        content = _TextChunks(batch["text"]).take(
            doc_to_row[doc_indices[sample_indices]], chunk_indices[sample_indices]
        )
        return {"draws": [sample_indices.tobytes()], "content": [content.tobytes()]}

    chunks = np.empty((len(doc_indices), CHUNK_BYTES), np.uint8)
    for sample_indices, content in map_text_slices(
        sample_df, extract_chunks, "draws binary, content binary"
    ).collect():
        chunks[np.frombuffer(sample_indices, np.int32)] = np.frombuffer(
            content, np.uint8
        ).reshape(-1, CHUNK_BYTES)
    yield from zip(
        chunks.reshape(*sampled_docs.shape, -1, CHUNK_BYTES),
        labels[sampled_docs].astype(np.float32),
        strict=True,
    )


def _train_with_adam(
    network: ByteNetwork,
    batches: Iterator[tuple[np.ndarray, ...]],
    config: TrainingConfig,
) -> None:
    """Update the weights in place using Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, batch in enumerate(batches, 1):
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, network.gradients(*batch), moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def quality_score(spark: SparkSession, network: ByteNetwork) -> Column:
    """Return the probability that a row's ``text`` is high quality. Null or empty text is scored as one chunk of padding."""
    prepare_workers(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    return score(text_or_empty())


def filter_by_quality_score(
    documents: DataFrame,
    network: ByteNetwork,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns. Empty input yields no rows.

    Each row, including duplicates, is scored independently on its full text.
    """
    return documents.where(quality_score(documents.sparkSession, network) >= threshold)

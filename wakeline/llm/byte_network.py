"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. A convolution, max pooling and a hidden layer produce the features of each
chunk, which are averaged over all chunks to predict one probability per text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import flatten_bytes
from wakeline.plans.batches import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 4
FILTERS = 48
HIDDEN_UNITS = 24

_PADDING = 256
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 12, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02


@dataclass(frozen=True)
class Chunks:
    """Overlapping byte chunks of a batch of texts.

    The last chunk of a text is aligned to its end. A short text produces a single padded chunk.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        data, offsets = flatten_bytes(texts)
        max_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = -(-max_start // CHUNK_STRIDE) + 1
        text_ids = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = offsets[text_ids] + np.minimum(
            concat_ranges(0, chunk_counts) * CHUNK_STRIDE, max_start[text_ids]
        )
        return cls(
            np.append(data, np.uint8(0)), starts, offsets[text_ids + 1], chunk_counts
        )

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one padded row of byte values per selected chunk."""
        offsets = self.starts[indices, None] + np.arange(CHUNK_BYTES)
        return np.where(
            offsets < self.ends[indices, None],
            self.data.take(offsets, mode="clip"),
            np.int16(_PADDING),
        )


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights. `filters` is indexed by (kernel position, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        return cls(
            rng.normal(0, 0.2, (FILTER_WIDTH, _PADDING + 1, FILTERS)).astype(
                np.float32
            ),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks = Chunks.of(texts)
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            logits[batch] = (
                self._features(self._responses(chunks.symbols(batch)).max(axis=0))
                @ self.output
            )
        mean_logits = (
            np.add.reduceat(logits, lengths_to_offsets(chunks.per_text)[:-1])
            / chunks.per_text
        )
        return _sigmoid(mean_logits + self.output_bias)

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each array in `weights`.

        `byte_ids` must contain the same number of chunks for each labelled text.
        """
        conv_output = self._responses(byte_ids)
        pooled = conv_output.max(axis=0)
        pool_indices = conv_output.argmax(axis=0)
        features = self._features(pooled)
        mean_features = features.reshape(len(labels), -1, HIDDEN_UNITS).mean(axis=1)
        grad_logits = (
            _sigmoid(mean_features @ self.output + self.output_bias) - labels
        ) / len(labels)

        chunks_per_text = len(byte_ids) // len(labels)
        grad_hidden = np.outer(
            np.repeat(grad_logits / chunks_per_text, chunks_per_text), self.output
        ) * (1 - features**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for position, grad_slice in enumerate(grad_filters):
            input_bytes = np.take_along_axis(
                byte_ids, pool_indices + position, axis=1
            ).astype(np.int64)
            flat_indices = (input_bytes * FILTERS + np.arange(FILTERS)).ravel()
            grad_slice[:] = np.bincount(
                flat_indices, grad_pooled, grad_slice.size
            ).reshape(grad_slice.shape)
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            mean_features.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by (position in chunk, chunk, filter)."""
        bytes_by_position = byte_ids.T
        output_length = CHUNK_BYTES - FILTER_WIDTH + 1
        conv_output = self.filters[0].take(bytes_by_position[:output_length], axis=0)
        for position in range(1, FILTER_WIDTH):
            conv_output += self.filters[position].take(
                bytes_by_position[position : position + output_length], axis=0
            )
        return conv_output

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def train(
    byte_ids: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on class-balanced mini-batches of text chunks.

    If either class has no examples, returns the untrained network, which predicts 0.5 for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network
    chunk_offsets = lengths_to_offsets(chunk_counts)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network.weights
    ]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        relative_positions = (
            np.arange(_CHUNKS_PER_TEXT) + rng.random((len(batch), 1))
        ) / _CHUNKS_PER_TEXT
        chunk_indices = chunk_offsets[batch, None] + (
            relative_positions * chunk_counts[batch, None]
        ).astype(np.int64)
        gradients = network.gradients(byte_ids[chunk_indices.ravel()], labels[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for weights, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""A small convolutional network over UTF-8 bytes, implemented in NumPy.

Each text is split into overlapping chunks. A convolution over the one-hot bytes, followed by max
pooling and a hidden layer, produces an embedding for each chunk. The output layer maps the mean
chunk embedding to a probability for the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatbook.llm.arrays import fixed_size_slices, lengths_to_offsets, concat_ranges
from beatbook.llm.batches import flatten_text_bytes

CHUNK_BYTES = 96
FILTER_BYTES = 4

# Chunks overlap enough for every filter window of the text to fall within one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_NUM_FILTERS = 32
_HIDDEN_SIZE = 16
_CHUNK_BATCH_SIZE = 1024

_TEXTS_PER_STEP = 32
_CHUNKS_PER_STEP = 4
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


class ByteNetwork(NamedTuple):
    """Weights of the three layers. ``filters`` is indexed by kernel offset, byte and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise random weights with a zero output layer, so every prediction is 0.5."""
        return cls(
            rng.normal(0, 0.1, (FILTER_BYTES, 256, _NUM_FILTERS)).astype(np.float32),
            rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_SIZE)),
            np.zeros(_HIDDEN_SIZE),
            np.zeros(_HIDDEN_SIZE),
            np.zeros(1),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all its chunks."""
        chunks, counts = split_into_chunks(texts)
        batches = (
            chunks[rows] for rows in fixed_size_slices(len(chunks), _CHUNK_BATCH_SIZE)
        )
        embeddings = np.concatenate(
            [self._describe(self._pool(batch)) for batch in batches]
        )
        return self._decide(
            np.add.reduceat(embeddings, lengths_to_offsets(counts)[:-1])
            / counts[:, None]
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean log loss. ``chunks`` is indexed by text, chunk and byte."""
        chunks_per_text = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        argmax = np.zeros((len(chunks), _NUM_FILTERS), np.uint8)
        pooled = self._pool(chunks, argmax)
        embeddings = self._describe(pooled)
        mean_embeddings = embeddings.reshape(len(labels), chunks_per_text, -1).mean(
            axis=1
        )

        grad_logit = (self._decide(mean_embeddings) - labels) / len(labels)
        grad_hidden = np.outer(
            grad_logit.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (1 - embeddings**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for offset, grad in enumerate(grad_filters):
            input_bytes = np.take_along_axis(chunks, argmax + offset, axis=1).astype(
                np.int64
            )
            flat_idx = (input_bytes * _NUM_FILTERS + np.arange(_NUM_FILTERS)).ravel()
            grad[:] = np.bincount(flat_idx, grad_pooled, grad.size).reshape(grad.shape)
        return self._make(
            [
                grad_filters,
                pooled.T @ grad_hidden,
                grad_hidden.sum(axis=0),
                mean_embeddings.T @ grad_logit,
                grad_logit.sum(keepdims=True),
            ]
        )

    def _pool(self, chunks: np.ndarray, argmax: np.ndarray | None = None) -> np.ndarray:
        """Convolve and max-pool each chunk. On one-hot input, convolution reduces to lookups."""
        columns = np.ascontiguousarray(chunks.T, np.int64)
        pooled = np.full((len(chunks), _NUM_FILTERS), -np.inf, self.filters.dtype)
        for start in range(_STRIDE):
            activation = self.filters[0].take(columns[start], axis=0)
            for offset in range(1, FILTER_BYTES):
                activation += self.filters[offset].take(columns[start + offset], axis=0)
            if argmax is not None:
                np.maximum(argmax, (activation > pooled) * np.uint8(start), out=argmax)
            np.maximum(pooled, activation, out=pooled)
        return pooled

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def _decide(self, mean_embeddings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(mean_embeddings @ self.output + self.output_bias)))


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-size byte chunks, returning the chunks and the count per text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are padded.
    """
    data, offsets = flatten_text_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // _STRIDE) + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, counts) * _STRIDE, last_start[text_idx]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING_BYTE
    return chunks, counts


def sample_training_batches(
    num_texts: int, num_steps: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample text indices for each step, and chunk positions as fractions of text length."""
    [rng] = np.random.default_rng(seed).spawn(1)
    text_idx = rng.integers(num_texts, size=(num_steps, _TEXTS_PER_STEP))
    return text_idx, rng.random((*text_idx.shape, _CHUNKS_PER_STEP))


def train(chunks: np.ndarray, labels: np.ndarray, seed: int) -> ByteNetwork:
    """Train all layers with AdamW. ``chunks`` and ``labels`` are indexed by step, then by text."""
    network = ByteNetwork.untrained(np.random.default_rng(seed))
    num_steps = len(labels)
    network.output_bias[:] = np.log(
        (labels.sum() + 1) / (labels.size - labels.sum() + 1)
    )
    moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in network]
    for step in range(1, num_steps + 1):
        gradients = network.gradients(chunks[step - 1], labels[step - 1])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
        for weights, grad, (exp_avg, exp_avg_sq) in zip(network, gradients, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network

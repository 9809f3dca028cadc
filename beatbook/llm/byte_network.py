"""A small byte-level convolutional network for scoring whole documents, with backpropagation.

Each document is split into chunks that overlap by the kernel width, so every byte window falls
within a chunk. Filter activations are max-pooled per chunk and passed through a hidden layer. The
hidden activations are then mean- and max-pooled across chunks and combined into one probability.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from beatbook.llm.training import sigmoid
from beatbook.llm.words import counts_to_bounds, bounds_to_run_indices

KERNEL_WIDTH = 6
STRIDE = 32 * KERNEL_WIDTH
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 32

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# The activations for this many chunks fit in the CPU cache.
_SLAB_CHUNKS = 32

Weights = dict[str, np.ndarray]


def init_weights(seed: int) -> Weights:
    """Initialise random weights with a zero output layer, so every text initially scores 0.5."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 1, (256, EMBEDDING_DIM)),
        "filters": rng.normal(
            0,
            (KERNEL_WIDTH * EMBEDDING_DIM) ** -0.5,
            (KERNEL_WIDTH, EMBEDDING_DIM, NUM_FILTERS),
        ),
        "filter_bias": np.full(NUM_FILTERS, -2.0),
        "hidden": rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_DIM)),
        "hidden_bias": np.zeros(HIDDEN_DIM),
        "output": np.zeros(2 * HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Compute the network's `scores` for UTF-8 texts. Set `learning` to enable `gradient`."""

    def __init__(
        self, weights: Weights, texts: Sequence[bytes], learning: bool = False
    ) -> None:
        self._weights = weights
        # Pad to whole chunks so that a text's last windows do not overlap the next text.
        sizes = np.array([len(text) + 2 * KERNEL_WIDTH for text in texts])
        chunk_counts = -(-sizes // STRIDE)
        padded = [
            (_PADDING * KERNEL_WIDTH + text).ljust(count * STRIDE, _PADDING)
            for text, count in zip(texts, chunk_counts)
        ]
        self._bytes = np.frombuffer(
            b"".join([*padded, _PADDING * KERNEL_WIDTH]), np.uint8
        )
        bounds = counts_to_bounds(chunk_counts)
        self._owners = doc_indices = bounds_to_run_indices(bounds)
        chunk_offsets = (np.arange(len(doc_indices)) - bounds[doc_indices]) * STRIDE
        self._shares = (
            np.minimum(STRIDE, sizes[doc_indices] - chunk_offsets) / sizes[doc_indices]
        )[:, None]

        pooled_batches = [
            self._pool(first_chunk, learning)
            for first_chunk in range(0, len(doc_indices), _SLAB_CHUNKS)
        ]
        max_activations, self._places = map(np.concatenate, zip(*pooled_batches))
        self._pooled = max_activations + weights["filter_bias"]
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self._firsts = bounds[:-1]
        self._highest = np.maximum.reduceat(self._hidden, self._firsts)
        means = np.add.reduceat(self._hidden * self._shares, self._firsts)
        self._summary = np.hstack([means, self._highest])
        self.scores = sigmoid(
            self._summary @ weights["output"] + weights["output_bias"]
        )

    def _pool(
        self, first_chunk: int, return_indices: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool a batch of chunks, optionally returning argmax window offsets."""
        num_chunks = min(_SLAB_CHUNKS, len(self._owners) - first_chunk)
        size = num_chunks * STRIDE
        start = first_chunk * STRIDE
        input_bytes = self._bytes[start : start + size + KERNEL_WIDTH]
        embedded = self._weights["embedding"].take(input_bytes, axis=0)
        filters = self._weights["filters"].reshape(-1, NUM_FILTERS)
        # Windows one kernel width apart are contiguous, so each phase is a single matrix product.
        phases = [
            (embedded[phase : phase + size].reshape(-1, len(filters)) @ filters)
            for phase in range(KERNEL_WIDTH)
        ]
        if not return_indices:
            for activations in phases[1:]:
                np.maximum(phases[0], activations, out=phases[0])
            return phases[0].reshape(num_chunks, -1, NUM_FILTERS).max(axis=1), np.empty(
                0
            )
        activations = np.stack(phases, axis=1).reshape(num_chunks, STRIDE, NUM_FILTERS)
        max_indices = activations.argmax(axis=1)
        max_activations = np.take_along_axis(activations, max_indices[:, None], axis=1)[
            :, 0
        ]
        return (
            max_activations,
            max_indices + start + STRIDE * np.arange(num_chunks)[:, None],
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy between the scores and `labels`."""
        weights, doc_indices = self._weights, self._owners
        grad_logits = (self.scores - labels) / len(labels)
        grad_mean, grad_max = np.hsplit(np.outer(grad_logits, weights["output"]), 2)
        is_max = self._hidden == self._highest[doc_indices]
        tie_counts = np.add.reduceat(is_max.astype(int), self._firsts)
        grad_hidden = (
            grad_mean[doc_indices] * self._shares
            + (grad_max / tie_counts)[doc_indices] * is_max
        )
        grad_hidden *= self._hidden > 0
        grad_pooled = grad_hidden @ weights["hidden"].T

        # Gradients flow only through the argmax windows. Sum them by offset, byte and filter.
        grad_by_byte = np.empty((KERNEL_WIDTH, 256, NUM_FILTERS))
        for offset, sums in enumerate(grad_by_byte):
            flat_indices = self._bytes[self._places + offset].astype(
                int
            ) * NUM_FILTERS + np.arange(NUM_FILTERS)
            sums.flat = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), sums.size
            )
        return {
            "embedding": (grad_by_byte @ weights["filters"].transpose(0, 2, 1)).sum(
                axis=0
            ),
            "filters": weights["embedding"].T @ grad_by_byte,
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": self._pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ self._summary,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def train_with_adam(
    weights: Weights,
    texts: np.ndarray,
    labels: np.ndarray,
    batches: np.ndarray,
    learning_rate: float,
) -> Weights:
    """Run one Adam step per batch of indices into `texts` and return the updated weights."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(batches, start=1):
        grads = ForwardPass(weights, texts[batch], learning=True).gradient(
            labels[batch]
        )
        step_size = learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, grad in grads.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights

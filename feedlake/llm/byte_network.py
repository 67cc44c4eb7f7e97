"""A byte-level convolutional text classifier in NumPy, based on Kim (2014).

Each window of bytes passes through an embedding layer, convolution filters of several widths,
global max pooling, and a softmax layer that outputs class probabilities.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads windows past the end of the text. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

_EMBEDDING_SIZE = 8
_LEARNING_RATE = 0.02

# Windows per batch for training and inference, small enough to keep activations in the CPU cache.
_BATCH_SIZE = 64


class ByteNetwork(NamedTuple):
    """Model weights. Each filter is a column of `filters`, zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        widths: Sequence[int],
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train with Adam, using one filter per entry in `widths`. `labels` are 0-based indices.

        Sampling is class-balanced, and about half of the windows are randomly truncated so that
        the model also learns to classify short texts.
        """
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        filter_mask = np.arange(max(widths)).repeat(_EMBEDDING_SIZE)[
            :, None
        ] < np.array(widths)
        initial_weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), len(class_counts))),
            np.zeros(len(class_counts)),
        )
        network = cls(*(weights.astype(np.float32) for weights in initial_weights))
        moments = [np.zeros((2, *weights.shape), np.float32) for weights in network]
        batches = rng.choice(
            len(labels),
            (steps, _BATCH_SIZE),
            p=1 / class_counts[labels] / len(class_counts),
        )
        positions = np.arange(windows.shape[1])
        for step, batch in enumerate(batches, 1):
            cutoffs = rng.integers(max(widths), 2 * len(positions), (_BATCH_SIZE, 1))
            grads = network.gradients(
                np.where(positions < cutoffs, windows[batch], PAD_BYTE), labels[batch]
            )
            grads.filters[~filter_mask] = 0
            learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
            for weights, grad, (first_moment, second_moment) in zip(
                network, grads, moments, strict=True
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
                weights -= learning_rate * first_moment / (1 - 0.9**step) / denominator
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        row_indices = np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        activations = self._responses(patches)
        max_positions = activations.argmax(axis=0)
        hidden, logit_grads = self._classify(activations.max(axis=0))
        logit_grads[row_indices[:, 0], labels] -= 1
        logit_grads /= len(windows)
        # Max pooling propagates the gradient only to each filter's argmax patch.
        pooled_grads = logit_grads @ self.output.T * (hidden > 0)
        patch_bytes = sliding_window_view(windows, self.span, axis=1)[
            row_indices, max_positions
        ].ravel()
        patch_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.stack(
                [np.bincount(patch_bytes, grad, 256) for grad in patch_grads.T], axis=1
            ),
            np.einsum("wfp,wf->pf", patches[max_positions, row_indices], pooled_grads),
            pooled_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    @property
    def span(self) -> int:
        """The maximum filter width in bytes."""
        return len(self.filters) // _EMBEDDING_SIZE

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract sliding patches of `span` embedded bytes, indexed by position, then window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.swapaxes(0, 1))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

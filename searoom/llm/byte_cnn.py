"""NumPy training and inference for a small byte-level convolutional network."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from searoom.llm.arrays import (
    SPACE,
    as_bytes,
    get_text_buffers,
    parent_indices,
    concat_ranges,
)

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WINDOWS_PER_BATCH = 48


def byte_windows(
    texts: pa.Array, size: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into windows of ``size`` bytes, returning the windows and their text indices.

    A-Z are lowercased, and the last window of each text is padded with spaces.
    """
    data, offsets = get_text_buffers(as_bytes(texts))
    stride = size - overlap
    n_windows = -(-np.diff(offsets) // stride)
    text_indices = parent_indices(n_windows)
    starts = offsets[text_indices] + stride * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    windows = sliding_window_view(np.pad(_LOWERCASE_TABLE[data], (0, size)), size)[
        starts
    ]
    windows[np.arange(size) >= (offsets[text_indices + 1] - starts)[:, None]] = SPACE
    return windows, text_indices


@dataclass
class ByteCnn:
    """Classifier with byte embeddings, multi-width convolutions, max pooling, ReLU and softmax.

    The filters share one matrix; ``reach`` masks the weights beyond each filter's width.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_classes: int,
        widths: Sequence[int],
        per_width: int,
        depth: int,
        seed: int,
    ) -> "ByteCnn":
        rng = np.random.default_rng(seed)
        fan_in = depth * np.repeat(widths, per_width)
        filter_mask = np.arange(depth * max(widths))[:, None] < fan_in
        params = (
            rng.normal(size=(256, depth)),
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), n_classes)) / len(fan_in),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params), filter_mask)

    @property
    def max_width(self) -> int:
        return len(self.filters) // self.embeddings.shape[1]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.weights,
            self.biases,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window, using small batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_biases)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            _, _, feature_maps = self._convolve(
                windows[start : start + _WINDOWS_PER_BATCH]
            )
            feature_maps.max(axis=0, out=pooled[start : start + _WINDOWS_PER_BATCH])
        return self._classify(pooled)[1]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        batch_size: int,
        seed: int,
    ) -> None:
        """Minimise cross-entropy loss with Adam, using class-balanced mini-batch sampling."""
        rng = np.random.default_rng(seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(windows), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.parameters] for _ in range(2)
        )
        for step, batch_indices in enumerate(batches, start=1):
            learning_rate = (
                0.02
                * (1 - step / (n_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(windows[batch_indices], labels[batch_indices])
            for param, grad, m, v in zip(
                self.parameters, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= learning_rate * m / (np.sqrt(v) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to ``parameters``."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights.T * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_pooled[None], 0)
        grad_feature_maps = grad_feature_maps.reshape(len(inputs), -1)
        grad_inputs = (grad_feature_maps @ self.filters.T).reshape(ngrams.size, -1)
        grad_embeddings = np.column_stack(
            [np.bincount(ngrams.ravel(), grad, 256) for grad in grad_inputs.T]
        )
        grad_filters = inputs.T @ grad_feature_maps * self.reach
        return [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings, and feature maps indexed by position and window."""
        ngrams = sliding_window_view(windows.T, self.max_width, axis=0).astype(
            np.intp, order="C"
        )
        inputs = self.embeddings.take(ngrams, axis=0, mode="clip").reshape(
            -1, len(self.filters)
        )
        return ngrams, inputs, (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = hidden @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

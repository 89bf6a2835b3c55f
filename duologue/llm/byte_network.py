"""A small byte-level convolutional network in NumPy, based on Kim (EMNLP 2014)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PAD_ID = 256

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class ByteNetwork:
    """A CNN classifier with multiple kernel widths, global max pooling and a softmax layer.

    Windows are rows of byte values, padded with ``PAD_ID``. The input is one-hot, so each kernel
    is stored as one lookup table per offset and convolution reduces to summing table rows.
    """

    def __init__(
        self, classes: int, widths: Sequence[int], filters: int, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        self.kernels = [self._noise(width, PAD_ID + 1, filters) for width in widths]
        self.dense = self._noise(len(widths) * filters, classes)
        self.bias = np.zeros(classes, np.float32)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        features = np.empty((len(windows), len(self.dense)), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            byte_ids = _to_position_major(windows[start : start + _BATCH_SIZE])
            pooled = [
                _convolve(kernel, byte_ids).max(axis=0) for kernel in self.kernels
            ]
            features[start : start + _BATCH_SIZE] = np.hstack(pooled)
        return self._classify(np.maximum(features, 0))

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy with Adam, randomly truncating windows to simulate short texts."""
        parameters = [*self.kernels, self.dense, self.bias]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        window_size = windows.shape[1]
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(windows), size=_BATCH_SIZE)
            max_lengths = self._random.integers(
                window_size // 8, 4 * window_size, size=(_BATCH_SIZE, 1)
            )
            batch = np.where(
                np.arange(window_size) < max_lengths, windows[batch_indices], PAD_ID
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            learning_rate *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            gradients = self.gradients(batch, labels[batch_indices])
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients for each kernel, the dense layer and its bias."""
        byte_ids = _to_position_major(windows)
        feature_maps = [_convolve(kernel, byte_ids) for kernel in self.kernels]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._classify(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (features > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            # Max pooling propagates the gradient only to each filter's argmax position.
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(pooled_grad.shape[1])),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _classify(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS matmul, einsum rounds the same way regardless of batch composition.
        logits = np.einsum("wf,fc->wc", features, self.dense) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)


def _to_position_major(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T, np.intp)


def _convolve(kernel: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
    """Compute the feature map, with shape (positions, windows, filters)."""
    n_positions = len(byte_ids) - len(kernel) + 1
    feature_map = kernel[0].take(byte_ids[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            byte_ids[offset : offset + n_positions], axis=0
        )
    return feature_map

"""A convolutional classifier for fixed-length byte windows (based on Kim, 2014), implemented in NumPy.

Filters of several widths are convolved over the one-hot encoded bytes, followed by global max pooling and a softmax
layer. On one-hot input, convolution reduces to a sum of table lookups, with one table per kernel position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Pads a window past the end of its text. UTF-8 never uses this byte.
PADDING = 0xFF
# Number of windows convolved at once, chosen so their activations fit in the CPU cache.
_BLOCK = 32


@dataclass(frozen=True)
class CnnConfig:
    """Architecture and training hyperparameters. More classes need more filters and steps."""

    window: int = 128
    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 800
    batch_size: int = 64
    learning_rate: float = 0.02


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN and its weights. Input is a byte matrix with one row per window."""

    filters: Sequence[np.ndarray]
    """One filter bank per kernel width, with shape (width, 256, n_filters)."""
    dense: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.dense)), self.dense.dtype)
        for start in range(0, len(windows), _BLOCK):
            block = _to_position_major(windows[start : start + _BLOCK])
            pooled[start : start + _BLOCK] = np.hstack(
                [_convolve(bank, block).max(axis=0) for bank in self.filters]
            )
        return softmax(
            np.maximum(pooled, 0).astype(np.float64) @ self.dense + self.bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss for each filter bank, the dense layer and the bias."""
        block = _to_position_major(windows)
        row_indices = np.arange(len(windows))
        feature_maps = [_convolve(bank, block) for bank in self.filters]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = softmax(features @ self.dense + self.bias)
        logit_grads[row_indices, labels] -= 1
        logit_grads /= len(windows)

        filter_grads = [np.zeros_like(bank) for bank in self.filters]
        pooled_grads = np.split(
            (logit_grads @ self.dense.T) * (features > 0), len(self.filters), axis=1
        )
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, table_grad in enumerate(filter_grad):
                np.add.at(
                    table_grad,
                    (
                        block[max_positions + offset, row_indices[:, None]],
                        np.arange(pooled_grad.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    config: CnnConfig,
    seed: int,
) -> ByteCnn:
    """Train a model with Adam. About half of the windows are randomly truncated so it generalizes to short texts."""
    rng = np.random.default_rng(seed)
    n_features = len(config.widths) * config.filters_per_width
    shapes = [
        *((width, 256, config.filters_per_width) for width in config.widths),
        (n_features, n_classes),
        n_classes,
    ]
    weights = [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
    model = ByteCnn(weights[:-2], *weights[-2:])

    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(windows), size=config.batch_size)
        lengths = rng.integers(
            config.window // 8, 2 * config.window, size=(config.batch_size, 1)
        )
        truncated = np.where(
            np.arange(config.window) < lengths, windows[batch_indices], PADDING
        )
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, m, v, grad in zip(
            weights,
            first_moments,
            second_moments,
            model.gradients(truncated, labels[batch_indices]),
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_position_major(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T, dtype=np.intp)


def _convolve(bank: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Apply one filter bank and return a feature map of shape (n_positions, n_windows, n_filters)."""
    n_positions = len(block) - len(bank) + 1
    feature_map = bank[0].take(block[:n_positions], axis=0)
    for offset in range(1, len(bank)):
        feature_map += bank[offset].take(block[offset : offset + n_positions], axis=0)
    return feature_map

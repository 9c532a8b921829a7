"""Single-machine reference implementations used to verify the library's results."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq

from glyphtide.schemas import PIXEL_COLUMNS
from tests.made_up import Rows


def table(data_dir: str, name: str) -> Rows:
    """Read all rows of an exported Parquet table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def image(row: dict) -> tuple:
    return tuple(row[name] for name in PIXEL_COLUMNS)


def filter_valid_images(rows: Rows) -> Rows:
    return [row for row in rows if all(map(is_finite, image(row)))]


def filter_valid_samples(rows: Rows) -> Rows:
    return [
        row
        for row in filter_valid_images(rows)
        if row["label"] in range(10)
        and is_finite(row["produce_timestamp"])
        and is_finite(row["latency_ms"])
    ]


def trains(sample_id: int) -> bool:
    return int(hashlib.md5(str(sample_id).encode()).hexdigest()[:8], 16) % 100 < 80


def to_features_and_labels(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    return np.array([image(row) for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def _unpack_weights(weights) -> tuple[np.ndarray, ...]:
    w1, b1, w2, b2, w3, b3 = np.split(
        np.array(weights), np.cumsum([2048, 32, 512, 16, 160])
    )
    return w1.reshape(32, 64), b1, w2.reshape(16, 32), b2, w3.reshape(10, 16), b3


def _forward(weights, pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the activations of both hidden layers and the output log-probabilities."""
    w1, b1, w2, b2, w3, b3 = _unpack_weights(weights)
    hidden1 = np.maximum(pixels @ w1.T + b1, 0)
    hidden2 = np.maximum(hidden1 @ w2.T + b2, 0)
    logits = hidden2 @ w3.T + b3
    return hidden1, hidden2, logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def accuracy(weights, rows: Rows) -> float:
    pixels, labels = to_features_and_labels(rows)
    return float(np.mean(_forward(weights, pixels)[-1].argmax(axis=1) == labels))


def mean_loss(weights, rows: Rows) -> float:
    pixels, labels = to_features_and_labels(rows)
    return float(-_forward(weights, pixels)[-1][np.arange(len(rows)), labels].mean())


def compute_mean_gradient(weights, rows: Rows) -> np.ndarray:
    pixels, labels = to_features_and_labels(rows)
    _, _, w2, _, w3, _ = _unpack_weights(weights)
    hidden1, hidden2, log_probabilities = _forward(weights, pixels)
    d3 = (np.exp(log_probabilities) - np.eye(10)[labels]) / len(rows)
    d2 = d3 @ w3 * (hidden2 > 0)
    d1 = d2 @ w2 * (hidden1 > 0)
    gradients = [
        d1.T @ pixels,
        d1.sum(0),
        d2.T @ hidden1,
        d2.sum(0),
        d3.T @ hidden2,
        d3.sum(0),
    ]
    return np.concatenate([gradient.ravel() for gradient in gradients])


def compute_adam_trajectory(weights, batches: list[Rows]) -> list[np.ndarray]:
    """Return the initial weights and the weights after each standard Adam step, one per batch."""
    trajectory = [np.array(weights)]
    moment1 = 0.0
    moment2 = 0.0
    for step, batch in enumerate(batches, start=1):
        gradient = compute_mean_gradient(trajectory[-1], batch)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        trajectory.append(trajectory[-1] - 0.005 * direction)
    return trajectory

"""NumPy implementation of the 64-32-16-10 ReLU network, applied to batches of rows within a task.

Weights are stored as one flat vector: each layer's matrix (one row per output unit), then its bias.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from glyphtide.schemas import NUM_CLASSES, PIXEL_COLUMNS

LAYER_SIZES = (len(PIXEL_COLUMNS), 32, 16, NUM_CLASSES)
WEIGHT_COUNT = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(LAYER_SIZES))

# Adam hyperparameters: step size, moment decay rates, and epsilon to avoid division by zero.
LEARNING_RATE = 0.005
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

_TILE_ROWS = 768
# Clip unnormalized probabilities to at least e^-40 in gradients. The effect is within rounding
# error, and it avoids subnormal floats, which CPUs process many times more slowly.
_MIN_LOG_ODDS = -40

_Layer = tuple[np.ndarray, np.ndarray]


def pixel_matrix(images: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column's non-null 64-pixel arrays to a matrix. Null pixels become NaN."""
    return (
        images.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(PIXEL_COLUMNS))
    )


def random_weights(seed: int) -> np.ndarray:
    """Initialize each layer's weights and biases uniformly within +/- 1 / sqrt(fan_in)."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(LAYER_SIZES)
        ]
    )


def _layers(weights: np.ndarray) -> Iterator[_Layer]:
    """Yield each layer's weight matrix and bias column as views of ``weights``."""
    offset = 0
    for fan_in, fan_out in pairwise(LAYER_SIZES):
        bias_offset = offset + fan_in * fan_out
        matrix = weights[offset:bias_offset].reshape(fan_out, fan_in)
        offset = bias_offset + fan_out
        yield matrix, weights[bias_offset:offset, None]


def _activations(layers: Sequence[_Layer], pixels: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, then the logits, one column per image."""
    activations = [pixels.T]
    for depth, (matrix, bias) in enumerate(layers, start=1):
        output = matrix @ activations[-1]
        output += bias
        activations.append(
            output if depth == len(layers) else np.maximum(output, 0, out=output)
        )
    return activations


def logits(weights: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Compute the ten class logits for each row.

    BLAS rounds differently for different matrix shapes. Rows are processed in fixed-size tiles
    so that identical images get identical logits regardless of batch size.
    """
    layers = list(_layers(weights))
    result = np.empty((NUM_CLASSES, len(pixels)))
    tile = np.zeros((_TILE_ROWS, len(PIXEL_COLUMNS)))
    for start in range(0, len(pixels), _TILE_ROWS):
        size = min(_TILE_ROWS, len(pixels) - start)
        tile[:size] = pixels[start : start + size]
        result[:, start : start + size] = _activations(layers, tile)[-1][:, :size]
    return result.T


def log_softmax(outputs: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-softmax. Numerically stable for very large logits."""
    shifted = outputs - outputs.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def confidences(outputs: np.ndarray) -> np.ndarray:
    """Return the softmax probability of each row's predicted digit."""
    return np.exp(log_softmax(outputs).max(axis=1))


def losses(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the cross-entropy loss for each row."""
    return -log_softmax(outputs)[np.arange(len(labels)), labels]


def compute_metrics(
    weights: np.ndarray, pixels: np.ndarray, labels: np.ndarray
) -> tuple[int, int, float]:
    """Return the row count, the number of correct predictions, and the total loss."""
    outputs = logits(weights, pixels)
    correct_count = np.count_nonzero(outputs.argmax(axis=1) == labels)
    return len(labels), int(correct_count), float(losses(outputs, labels).sum())


def one_hot(labels: np.ndarray) -> np.ndarray:
    """One-hot encode labels as ``targets`` for ``gradient``, with one row per class."""
    return labels == np.arange(NUM_CLASSES)[:, None]


def gradient(
    weights: np.ndarray,
    pixels: np.ndarray,
    targets: np.ndarray,
    loss_scale: float = 1.0,
) -> np.ndarray:
    """Backpropagate the summed cross-entropy times ``loss_scale``. ReLU's derivative at 0 is 0."""
    layers = list(_layers(weights))
    *inputs, delta = _activations(layers, pixels)
    delta -= delta.max(axis=0, keepdims=True)
    np.exp(np.maximum(delta, _MIN_LOG_ODDS, out=delta), out=delta)
    delta /= delta.sum(axis=0, keepdims=True)
    delta -= targets
    delta *= loss_scale

    grad = np.empty_like(weights)
    for depth, (matrix_grad, bias_grad) in reversed(list(enumerate(_layers(grad)))):
        np.matmul(delta, inputs[depth].T, out=matrix_grad)
        delta.sum(axis=1, keepdims=True, out=bias_grad)
        if depth > 0:
            delta = layers[depth][0].T @ delta
            delta *= inputs[depth] > 0
    return grad


class Adam(NamedTuple):
    """Network weights and their Adam optimizer state (Kingma and Ba, 2015).

    The second moment is stored as its square root, ``root``, to avoid overflow.
    """

    weights: np.ndarray
    mean: np.ndarray
    root: np.ndarray
    steps: float

    @classmethod
    def starting_at(cls, weights: np.ndarray) -> "Adam":
        """Create the initial optimizer state for ``weights``."""
        return cls(weights, np.zeros(WEIGHT_COUNT), np.zeros(WEIGHT_COUNT), 0)

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Adam":
        """Restore the state from the output of ``to_vector``."""
        return cls(*vector[:-1].reshape(3, WEIGHT_COUNT), float(vector[-1]))

    def to_vector(self) -> np.ndarray:
        """Flatten the state into one vector for averaging or storage."""
        return np.concatenate([self.weights, self.mean, self.root, [self.steps]])

    def step(self, grad: np.ndarray) -> "Adam":
        """Return the state after one Adam update with gradient ``grad``."""
        steps = self.steps + 1
        mean = ADAM_BETA1 * self.mean + (1 - ADAM_BETA1) * grad
        rms = _hypot(
            math.sqrt(ADAM_BETA2) * self.root, math.sqrt(1 - ADAM_BETA2) * grad
        )
        # Fold both bias corrections into scalars to avoid extra passes over the arrays.
        bias_correction = math.sqrt(1 - ADAM_BETA2**steps)
        step_size = LEARNING_RATE * bias_correction / (1 - ADAM_BETA1**steps)
        update = step_size * mean / (rms + ADAM_EPSILON * bias_correction)
        return Adam(self.weights - update, mean, rms, steps)


def _hypot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute sqrt(x^2 + y^2), falling back to the much slower ``np.hypot`` only on overflow."""
    try:
        with np.errstate(over="raise"):
            return np.sqrt(x * x + y * y)
    except FloatingPointError:
        return np.hypot(x, y)

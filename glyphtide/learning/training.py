"""Distributed training of the network on shards.

Mini-batch training uses local SGD (Stich, 2019): one worker per shard runs Adam steps from the
shared state, and after each wave of shards the states are averaged, weighted by row count.
Full-batch training sums exact gradients instead. Both modes use double precision throughout, and
each task returns only a few thousand values from the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from glyphtide.functions.draws import DEFAULT_SEED
from glyphtide.learning import network
from glyphtide.learning.network import Adam
from glyphtide.learning.shards import Shard, ShardFunction, Shards
from glyphtide.operators.splits import BATCH_SIZE

FINE_TUNING_EPOCHS = 5
FRESH_EPOCHS = 15

# Too small to affect the weights, but keeps the Adam moments of dead units from becoming subnormal.
_MIN_GRADIENT = 1e-15


class Score(NamedTuple):
    """Evaluation metrics for a network on a set of rows."""

    rows: int
    correct: int
    loss_sum: float

    @property
    def accuracy(self) -> float:
        """The fraction of rows predicted correctly."""
        return self.correct / self.rows

    @property
    def loss(self) -> float:
        """The mean cross-entropy loss."""
        return self.loss_sum / self.rows

    @classmethod
    def from_sum(cls, total: np.ndarray) -> list["Score"]:
        """Build one score per network from ``make_scoring_fn`` results summed over all shards."""
        metrics = total.reshape(-1, len(cls._fields))
        return [
            cls(int(rows), int(correct), float(loss)) for rows, correct, loss in metrics
        ]


def make_scoring_fn(networks: Sequence[np.ndarray], held_out: bool) -> ShardFunction:
    """Return a shard function that scores networks on either the held-out or the training rows."""

    def score_shard(shard: Shard) -> np.ndarray:
        return sum(
            np.ravel([network.compute_metrics(weights, *chunk) for weights in networks])
            for chunk in shard.pieces(held_out)
        )

    return score_shard


def make_local_epoch_fn(state: Adam, seed: int) -> ShardFunction:
    """Return a shard function that runs one epoch over the training rows in shuffled mini-batches.

    The function returns the row count, followed by the worker's final state weighted by that count.
    """

    def run_local_epoch(shard: Shard) -> np.ndarray:
        rng = np.random.default_rng([seed, int(state.steps), shard.number])
        pixels, labels = shard.take(rng.permutation(shard.side(held_out=False)))
        targets = network.one_hot(labels)
        local_state = state
        for start in range(0, len(labels), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            images = pixels[batch]
            grad = network.gradient(
                local_state.weights, images, targets[:, batch], 1 / len(images)
            )
            local_state = local_state.step(grad + _MIN_GRADIENT)
        return np.append(1.0, local_state.to_vector()) * len(labels)

    return run_local_epoch


def average_state(total: np.ndarray) -> Adam:
    """Compute the weighted average state from ``make_local_epoch_fn`` results summed over a wave."""
    return Adam.from_vector(total[1:] / total[0])


def train(
    shards: Shards,
    initial_weights: Sequence[np.ndarray],
    epochs: int,
    seed: int = DEFAULT_SEED,
) -> list[list[np.ndarray]]:
    """Train one network per entry in ``initial_weights``, sharing each pass over the shards.

    Returns each network's weights after 0, 1, ... ``epochs`` epochs.
    """
    states = [Adam.starting_at(weights) for weights in initial_weights]
    histories = [[weights] for weights in initial_weights]
    for _ in range(epochs):
        for wave in shards.waves():
            totals = wave.sum(*[make_local_epoch_fn(state, seed) for state in states])
            if totals and totals[0][0]:
                states = [average_state(total) for total in totals]
        for history, state in zip(histories, states):
            history.append(state.weights)
    return histories


def evaluate(shards: Shards, networks: Sequence[np.ndarray]) -> list[Score]:
    """Score several networks on the held-out rows in a single pass."""
    return Score.from_sum(*shards.sum(make_scoring_fn(networks, held_out=True)))


def evaluate_train_and_test(
    shards: Shards, networks: Sequence[np.ndarray]
) -> list[list[Score]]:
    """Return the networks' training scores and held-out scores, computed in a single pass."""
    totals = shards.sum(
        make_scoring_fn(networks, held_out=False),
        make_scoring_fn(networks, held_out=True),
    )
    return [Score.from_sum(total) for total in totals]


def descend_full_batch(
    shards: Shards, weights: np.ndarray, steps: int
) -> list[tuple[np.ndarray, Score]]:
    """Run full-batch Adam steps on the mean training loss.

    Returns the weights and training score after 0, 1, ... ``steps`` steps, or an empty list if there
    are no rows. Results are independent of row order and partitioning, up to rounding.
    """
    state = Adam.starting_at(weights)
    history = []
    for _ in range(steps + 1):
        totals = shards.sum(
            make_scoring_fn([state.weights], held_out=False),
            _make_gradient_fn(state.weights),
        )
        if not totals:
            break
        metrics, grad_sum = totals
        (score,) = Score.from_sum(metrics)
        history.append((state.weights, score))
        state = state.step(grad_sum / score.rows)
    return history


def _make_gradient_fn(weights: np.ndarray) -> ShardFunction:
    def compute_gradient(shard: Shard) -> np.ndarray:
        return sum(
            network.gradient(weights, pixels, network.one_hot(labels))
            for pixels, labels in shard.pieces(held_out=False)
        )

    return compute_gradient

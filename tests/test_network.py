"""Check the network's numerical results against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from glyphtide.learning import network, training
from glyphtide.learning.examples import IMAGE_SCHEMA, encode_images
from glyphtide.learning.network import Adam
from glyphtide.learning.shards import Shard
from tests import plain
from tests.made_up import make_learnable_samples

WEIGHTS = network.random_weights(7)
ROWS = make_learnable_samples(70)


def shard_of(pixels, labels, train_mask):
    images = encode_images(pa.record_batch({"pixels": pixels.tolist()}))
    return Shard(
        0,
        pa.record_batch(
            [*images, labels, train_mask], names=[*IMAGE_SCHEMA, "label", "trains"]
        ),
    )


def test_gradient_matches_finite_differences():
    pixels, labels = plain.to_features_and_labels(ROWS)
    gradient = network.gradient(WEIGHTS, pixels, network.one_hot(labels)) / len(ROWS)
    for index in [*range(0, network.WEIGHT_COUNT, 53), 2_050, 2_600, 2_777]:
        perturbation = 1e-6 * (np.arange(network.WEIGHT_COUNT) == index)
        loss_delta = plain.mean_loss(WEIGHTS + perturbation, ROWS) - plain.mean_loss(
            WEIGHTS - perturbation, ROWS
        )
        assert gradient[index] == pytest.approx(loss_delta / 2e-6, abs=1e-6)


def test_logits_are_independent_of_batch_size():
    pixels, _ = plain.to_features_and_labels(ROWS[:1])
    single_row_logits = network.logits(WEIGHTS, pixels)
    assert (
        network.logits(WEIGHTS, pixels.repeat(1_601, axis=0)) == single_row_logits
    ).all()


def test_loss_stays_finite_for_large_logits():
    logits = np.array([[1e9, -1e9, *[0.0] * 8]] * 2)
    assert network.losses(logits, np.array([0, 1])).tolist() == [0.0, 2e9]


@pytest.mark.parametrize("row_count", [1, 32, 33, 8_191, 8_192, 12_300])
def test_local_epoch_takes_one_step_per_32_rows(row_count):
    pixels, labels = plain.to_features_and_labels(ROWS)
    indices = np.arange(row_count) % len(ROWS)
    shard = shard_of(pixels[indices], labels[indices], np.ones(row_count, bool))
    state = training.average_state(
        training.make_local_epoch_fn(Adam.starting_at(WEIGHTS), seed=1)(shard)
    )
    assert state.steps == -(-row_count // 32)


def test_training_does_not_clip_large_pixel_values():
    rows = [ROWS[0] | {"pixel_9": 1e40}, ROWS[1] | {"pixel_9": 1e20}]
    shard = shard_of(*plain.to_features_and_labels(rows), np.ones(2, bool))
    state = training.average_state(
        training.make_local_epoch_fn(Adam.starting_at(WEIGHTS), seed=1)(shard)
    )
    np.testing.assert_allclose(
        10 * state.mean, plain.compute_mean_gradient(WEIGHTS, rows), atol=1e26
    )


def test_single_worker_epoch_matches_reference_adam_on_training_rows():
    train_mask = np.arange(len(ROWS)) >= 3
    shard = shard_of(*plain.to_features_and_labels(ROWS), train_mask)
    state = training.average_state(
        training.make_local_epoch_fn(Adam.starting_at(WEIGHTS), seed=1)(shard)
    )

    order = np.random.default_rng([1, 0, 0]).permutation(np.flatnonzero(train_mask))
    batches = [
        [ROWS[index] for index in order[start : start + 32]] for start in (0, 32, 64)
    ]
    assert state.steps == 3
    np.testing.assert_allclose(
        state.weights, plain.compute_adam_trajectory(WEIGHTS, batches)[-1], atol=1e-8
    )


def test_weights_stay_finite_for_extreme_pixel_values():
    pixels, labels = plain.to_features_and_labels(ROWS)
    pixels[5, 9] = 1e300
    shard = shard_of(pixels, labels, np.ones(len(ROWS), bool))
    assert np.isfinite(
        training.make_local_epoch_fn(Adam.starting_at(WEIGHTS), seed=1)(shard)
    ).all()

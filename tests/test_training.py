"""Test Spark training against a single-machine reference and held-out accuracy thresholds."""

import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from glyphtide.learning import baseline, experiments, network, shards
from glyphtide.learning.examples import to_examples
from glyphtide.learning.models import load_weights
from glyphtide.learning.training import make_local_epoch_fn, train
from glyphtide.plans import inputs, training
from glyphtide.schemas import SAMPLES_SCHEMA
from tests import plain
from tests.compare import to_dicts, to_tuples
from tests.made_up import make_learnable_samples, sample


@pytest.fixture(scope="module")
def usable(medium_tables):
    return plain.filter_valid_samples(plain.table(medium_tables, "digit_samples"))


def test_shards_store_each_row_once_without_precision_loss(stored, monkeypatch):
    rows = make_learnable_samples(400)
    for row, edge_case_pixel in zip(rows, [0.5, -1.0, 256.0, 4e4]):
        row["pixel_3"] = edge_case_pixel
    monkeypatch.setattr(shards, "FAN_IN", 2)

    def sum_label_weighted_pixels(shard):
        chunks = [*shard.pieces(held_out=False), *shard.pieces(held_out=True)]
        return sum((labels + 1) @ pixels for pixels, labels in chunks)

    def get_shard_counts(shard):
        return np.array([1, len(shard.rows), len(shard.side(held_out=False))])

    examples_df = to_examples(stored(SAMPLES_SCHEMA, rows))
    with shards.dealt(
        examples_df, len(rows), col("sample_id") < 150, 40, wave_shards=4
    ) as sharded:
        pixel_sums, counts = sharded.sum(sum_label_weighted_pixels, get_shard_counts)
        counts_by_wave = np.concatenate(
            [wave.sum(get_shard_counts) for wave in sharded.waves()]
        )
    pixels, labels = plain.to_features_and_labels(rows)
    assert pixel_sums.tolist() == ((labels + 1) @ pixels).tolist()
    assert counts.tolist() == counts_by_wave.sum(axis=0).tolist() == [10, 400, 150]
    assert counts_by_wave[:, 0].tolist() == [4, 3, 3]


def test_more_frequent_averaging_lowers_loss_after_one_epoch(stored):
    rows, losses = make_learnable_samples(900), []
    examples_df = to_examples(stored(SAMPLES_SCHEMA, rows))
    for wave_shards in (6, 2):
        with shards.dealt(
            examples_df, len(rows), lit(True), 150, wave_shards
        ) as sharded:
            ((_, weights),) = train(sharded, [network.random_weights(1)], epochs=1)
        losses.append(plain.mean_loss(weights, rows))
    assert losses[1] < 0.8 * losses[0]


def test_sharding_is_deterministic_and_cleans_up_files(stored):
    epoch_fn = make_local_epoch_fn(
        network.Adam.starting_at(network.random_weights(1)), seed=1
    )
    examples_df = to_examples(stored(SAMPLES_SCHEMA, make_learnable_samples(3_000)))
    with shards.dealt(examples_df, 3_000, lit(True)) as sharded:
        (before,) = sharded.sum(epoch_fn)
    with shards.dealt(examples_df.repartition(5), 3_000, lit(True)) as sharded:
        (after,) = sharded.sum(epoch_fn)
    assert before.tolist() == after.tolist()
    assert not any(
        Path(urlparse(file).path).exists() for file in sharded.blocks.inputFiles()
    )


@pytest.mark.parametrize("row_count", [0, 1, 10**4, 10**7, 10**12])
def test_shard_size_is_bounded_for_any_row_count(row_count):
    assert row_count / shards.shard_count(row_count) <= shards.SHARD_ROWS


def test_training_does_not_depend_on_the_file_layout(spark, stored, tmp_path):
    rows = make_learnable_samples(3_000)
    saved_weights = []
    layouts = {
        "one": stored(SAMPLES_SCHEMA, rows, files=1),
        "many": stored(SAMPLES_SCHEMA, rows[::-1]),
    }
    for name, samples_df in layouts.items():
        path = str(tmp_path / name)
        experiments.learning_curve(
            samples_df, col("sample_id") > 99, path, epochs=2, report_every=2
        )
        saved_weights.append(load_weights(spark, path).tolist())
    assert saved_weights[0] == saved_weights[1]


def test_full_batch_descent_matches_reference_adam(spark, awkward_tables, tmp_path):
    rows = plain.filter_valid_samples(plain.table(awkward_tables, "digit_samples"))
    initial_weights = network.random_weights(3)
    weights_path = str(tmp_path / "weights")
    trajectory = plain.compute_adam_trajectory(initial_weights, [rows] * 15)
    expected = [
        (
            step,
            plain.mean_loss(weights, rows),
            plain.accuracy(weights, rows),
            math.hypot(*weights),
        )
        for step, weights in enumerate(trajectory)
    ]
    repartitioned_df = inputs.usable_rows(spark, awkward_tables).repartition(
        3, "sample_id"
    )
    actual = to_tuples(
        experiments.full_batch_descent(repartitioned_df, initial_weights, weights_path)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)
    np.testing.assert_allclose(
        load_weights(spark, weights_path), trajectory[-1], atol=1e-8
    )


def test_full_batch_fine_tuning_starts_from_the_champion(spark, small_tables):
    rows = plain.filter_valid_samples(plain.table(small_tables, "digit_samples"))
    trajectory = plain.compute_adam_trajectory(
        inputs.main_model(spark, small_tables).serving().weights, [rows] * 15
    )
    steps = to_dicts(training.full_batch_fine_tune(spark, small_tables))
    expected_losses = [plain.mean_loss(weights, rows) for weights in trajectory]
    assert [step["loss"] for step in steps] == pytest.approx(expected_losses)


def test_new_network_learns_and_reports_correct_metrics(spark, medium_tables, usable):
    train_rows = [row for row in usable if plain.trains(row["sample_id"])]
    test_rows = [row for row in usable if not plain.trains(row["sample_id"])]
    curve = to_dicts(training.train_relu_network(spark, medium_tables))

    assert [point["epoch"] for point in curve] == [5, 10, 15]
    for point in curve:
        assert (point["train_rows"], point["test_rows"]) == (
            len(train_rows),
            len(test_rows),
        )
        assert point["train_loss"] == pytest.approx(
            plain.mean_loss(point["weights"], train_rows)
        )
        assert point["accuracy"] == plain.accuracy(point["weights"], test_rows)
    assert curve[-1]["accuracy"] >= 0.94


def test_leak_free_split_predicts_only_held_out_images(spark, medium_tables, usable):
    first_id_by_image = {}
    for row in sorted(usable, key=lambda row: row["sample_id"]):
        first_id_by_image.setdefault(plain.image(row), row["sample_id"])
    held_out = [
        row for row in usable if not plain.trains(first_id_by_image[plain.image(row)])
    ]
    predictions = to_tuples(training.train_on_leak_free_split(spark, medium_tables))

    expected = [(row["sample_id"], row["label"]) for row in held_out]
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert (
        np.mean([label == prediction for _, label, prediction in predictions]) >= 0.85
    )


def test_warm_start_uses_champion_weights_and_both_starts_reach_target_accuracy(
    spark, medium_tables, usable
):
    start = inputs.main_model(spark, medium_tables).starting_point()
    new_rows = [row for row in usable if row["ingest_timestamp"] > start.resume_from]
    test_rows = [row for row in new_rows if not plain.trains(row["sample_id"])]
    results = to_dicts(training.warm_versus_cold_start(spark, medium_tables))
    by_start_and_epoch = {(row["start_kind"], row["epoch"]): row for row in results}

    assert (
        len(by_start_and_epoch) == 12
        and by_start_and_epoch["warm", 0]["weights"] == start.weights.tolist()
    )
    assert all(
        row["accuracy"] == plain.accuracy(row["weights"], test_rows) for row in results
    )
    assert (
        min(
            by_start_and_epoch["warm", 5]["accuracy"],
            by_start_and_epoch["cold", 5]["accuracy"],
        )
        >= 0.9
    )


def test_mllib_baseline_mean_recall_exceeds_threshold(spark, small_tables):
    digits = to_dicts(training.perceptron_baseline_recall(spark, small_tables))
    assert len(digits) == 10 and np.mean([digit["recall"] for digit in digits]) > 0.7


def test_mllib_baseline_counts_duplicates_and_supports_warm_start(stored):
    # All rows share one image, labelled 3 in most rows and once with each other digit.
    samples_df = stored(
        SAMPLES_SCHEMA, [sample(n, label=n if n < 10 else 3) for n in range(100)]
    )
    initial_model = baseline.fit(samples_df, iterations=2)
    resumed_model = baseline.fit(samples_df, iterations=15, start=initial_model)
    initial_losses, resumed_losses = (
        model.summary().objectiveHistory for model in (initial_model, resumed_model)
    )
    assert resumed_losses[0] == pytest.approx(initial_losses[-1])
    assert resumed_model.summary().predictions.first().probability[3] == pytest.approx(
        0.91, abs=0.02
    )


def test_mllib_baseline_bounds_partition_size_for_large_inputs(spark, stored):
    image_df = stored(SAMPLES_SCHEMA, [sample(0, label=3)], files=1).drop("sample_id")
    ids_df = spark.range(600_000, numPartitions=2).withColumnRenamed("id", "sample_id")
    predictions_df = (
        baseline.fit(ids_df.crossJoin(image_df), iterations=1).summary().predictions
    )
    partition_sizes = [
        size
        for _, size in predictions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 110_000

"""Training experiments run outside the registry. Each takes valid rows and returns a DataFrame."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from glyphtide.functions.draws import DEFAULT_SEED
from glyphtide.functions.pixels import image_fingerprint
from glyphtide.learning import network, shards, training
from glyphtide.learning.examples import decode_pixels, to_examples
from glyphtide.learning.models import save_weights
from glyphtide.learning.training import FINE_TUNING_EPOCHS, FRESH_EPOCHS
from glyphtide.operators import splits
from glyphtide.schemas import to_ddl
from glyphtide.sources.parquet import from_tuples
from glyphtide.sources.scratch import cached, materialize

_SPLIT_SIZE_FIELDS = {"train_rows": "bigint", "test_rows": "bigint"}
_RESULT_FIELDS = {"accuracy": "double", "weights": "array<double>"}

LEARNING_CURVE_SCHEMA = (
    {"epoch": "int"} | _SPLIT_SIZE_FIELDS | {"train_loss": "double"} | _RESULT_FIELDS
)
WARM_COLD_START_SCHEMA = (
    {"start_kind": "string", "epoch": "int"} | _SPLIT_SIZE_FIELDS | _RESULT_FIELDS
)
DESCENT_SCHEMA = {
    "step_no": "int",
    "loss": "double",
    "accuracy": "double",
    "weight_norm": "double",
}
PREDICTIONS_SCHEMA = {"sample_id": "bigint", "label": "int", "prediction": "int"}


@contextmanager
def _train_test_shards(
    rows: DataFrame, trains: Column
) -> Iterator[tuple[shards.Shards, tuple[int, int]]]:
    """Yield the shards and the train/test row counts, scanning the input only once."""
    with cached(to_examples(rows, trains.alias("trains"))) as examples:
        split_sizes = splits.sizes(examples, col("trains"))
        with shards.dealt(examples, sum(split_sizes), col("trains")) as dataset:
            examples.unpersist()
            yield dataset, split_sizes


def learning_curve(
    rows: DataFrame,
    trains: Column,
    weights_path: str,
    epochs: int = FRESH_EPOCHS,
    report_every: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a network from scratch on rows matching ``trains`` and save it to ``weights_path``.

    Return the training loss and test accuracy every ``report_every`` epochs, or an empty
    DataFrame if either split is empty.
    """
    spark = rows.sparkSession
    with _train_test_shards(rows, trains) as (dataset, split_sizes):
        if not all(split_sizes):
            return from_tuples(spark, LEARNING_CURVE_SCHEMA, [])
        (history,) = training.train(
            dataset, [network.random_weights(seed)], epochs, seed
        )
        report_epochs = range(report_every, epochs + 1, report_every)
        snapshots = [history[epoch] for epoch in report_epochs]
        train_metrics, test_metrics = training.evaluate_train_and_test(
            dataset, snapshots
        )
    save_weights(spark, history[-1], weights_path)
    results = [
        (epoch, *split_sizes, train.loss, test.accuracy, weights)
        for epoch, train, test, weights in zip(
            report_epochs, train_metrics, test_metrics, snapshots
        )
    ]
    return from_tuples(spark, LEARNING_CURVE_SCHEMA, results)


def compare_warm_cold_start(
    rows: DataFrame,
    trains: Column,
    pretrained_weights: np.ndarray,
    epochs: int = FINE_TUNING_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return per-epoch test accuracy for a warm (pretrained) and a cold (random) start."""
    initial_weights = {"warm": pretrained_weights, "cold": network.random_weights(seed)}
    with _train_test_shards(rows, trains) as (dataset, split_sizes):
        if not all(split_sizes):
            return from_tuples(rows.sparkSession, WARM_COLD_START_SCHEMA, [])
        histories = training.train(
            dataset, list(initial_weights.values()), epochs, seed
        )
        snapshots = {
            (start_kind, epoch): weights
            for start_kind, history in zip(initial_weights, histories)
            for epoch, weights in enumerate(history)
        }
        test_metrics = training.evaluate(dataset, list(snapshots.values()))
    results = [
        (*key, *split_sizes, metrics.accuracy, weights)
        for (key, weights), metrics in zip(snapshots.items(), test_metrics)
    ]
    return from_tuples(rows.sparkSession, WARM_COLD_START_SCHEMA, results)


def full_batch_descent(
    rows: DataFrame, initial_weights: np.ndarray, weights_path: str, steps: int = 15
) -> DataFrame:
    """Run full-batch gradient descent, save the weights, and return per-step loss and accuracy."""
    with shards.in_place(rows) as dataset:
        history = training.descend_full_batch(dataset, initial_weights, steps)
    if history:
        save_weights(rows.sparkSession, history[-1][0], weights_path)
    results = [
        (step_no, metrics.loss, metrics.accuracy, np.linalg.norm(weights))
        for step_no, (weights, metrics) in enumerate(history)
    ]
    return from_tuples(rows.sparkSession, DESCENT_SCHEMA, results)


def predict_held_out_images(
    rows: DataFrame,
    weights_path: str,
    epochs: int = FRESH_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train from scratch on about 80% of the images, save the weights, and predict the test rows.

    Each image is assigned to a split by its lowest sample ID, so duplicates share the same split.
    """
    with cached(to_examples(rows, *image_fingerprint())) as examples:
        keyed_examples = splits.with_image_first_id(examples)
        is_train = splits.train_condition_by_id("image_first_id")
        train_count, _ = splits.sizes(keyed_examples, is_train)
        if not train_count:
            return from_tuples(rows.sparkSession, PREDICTIONS_SCHEMA, [])
        with shards.dealt(
            keyed_examples.filter(is_train), train_count, lit(True)
        ) as dataset:
            ((*_, weights),) = training.train(
                dataset, [network.random_weights(seed)], epochs, seed
            )
        save_weights(rows.sparkSession, weights, weights_path)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = network.logits(weights, decode_pixels(batch)).argmax(
                    axis=1
                )
                ids_and_labels = batch.select(["sample_id", "label"])
                yield ids_and_labels.append_column(
                    "prediction", pa.array(predictions, pa.int32())
                )

        return materialize(
            keyed_examples.filter(~is_train).mapInArrow(
                predict, to_ddl(PREDICTIONS_SCHEMA)
            )
        )

"""Model inference on the pixel columns of batch and streaming DataFrames.

Weights (22 KB per network) are serialized in task closures; rows reach NumPy as Arrow batches.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from glyphtide.functions.numeric import ColumnOrName
from glyphtide.functions.pixels import pack_pixels
from glyphtide.learning import network
from glyphtide.learning.models import ModelVersion
from glyphtide.schemas import NUM_CLASSES, Schema, to_ddl

_EVALUATION_FIELDS = {"correct": "boolean", "loss": "double", "confidence": "double"}
_OUTPUT_FIELDS = {
    "logits": "array<double>",
    "prediction": "int",
    "confidence": "double",
}
SCORES_SCHEMA = {"sample_id": "bigint", "version_no": "bigint"} | _OUTPUT_FIELDS


def map_images(
    df: DataFrame,
    keep_cols: Sequence[ColumnOrName],
    new_fields: Schema,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """Return ``keep_cols`` plus the ``new_fields`` that ``batch_fn`` derives from them and ``pixels``.

    A scalar UDF would be more expensive, because Spark buffers a copy of each wide row while it runs.
    """
    images = df.select(*keep_cols, pack_pixels().alias("pixels"))
    schema = {**dict(images.dtypes[:-1]), **new_fields}

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch)], names=list(schema)
            )

    return images.mapInArrow(transform_batches, to_ddl(schema))


def _mask_invalid_images(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Zero out images without 64 finite pixels, and return the pixels and the invalid-row mask."""
    pixels = network.pixel_matrix(batch["pixels"])
    is_invalid = ~np.isfinite(pixels).all(axis=1)
    if is_invalid.any():
        pixels = np.where(is_invalid[:, None], 0.0, pixels)
    return pixels, is_invalid


def predict(
    df: DataFrame, keep_cols: Sequence[ColumnOrName], **networks: np.ndarray
) -> DataFrame:
    """Return ``keep_cols`` plus one prediction column per network, named after its keyword.

    Predicts the digit with the largest logit (lowest digit on ties), or null without 64 finite pixels.
    """

    def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        pixels, is_invalid = _mask_invalid_images(batch)
        return [
            pa.array(
                network.logits(weights, pixels).argmax(axis=1),
                pa.int32(),
                mask=is_invalid,
            )
            for weights in networks.values()
        ]

    return map_images(df, keep_cols, dict.fromkeys(networks, "int"), predict_batch)


def evaluate_rows(
    df: DataFrame, keep_cols: Sequence[ColumnOrName], weights: np.ndarray
) -> DataFrame:
    """Return ``keep_cols``, the label, ``correct``, ``loss`` and ``confidence``. Expects valid rows."""

    def evaluate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        outputs = network.logits(weights, network.pixel_matrix(batch["pixels"]))
        labels = batch["label"].to_numpy()
        is_correct = outputs.argmax(axis=1) == labels
        return [
            is_correct,
            network.losses(outputs, labels),
            network.confidences(outputs),
        ]

    return map_images(df, [*keep_cols, "label"], _EVALUATION_FIELDS, evaluate_batch)


def score_rows(samples: DataFrame, version: ModelVersion) -> DataFrame:
    """Return each row's logits, prediction and softmax confidence, or nulls for invalid images."""
    weights = version.weights

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        pixels, is_invalid = _mask_invalid_images(batch)
        outputs = network.logits(weights, pixels)
        offsets = np.arange(0, outputs.size + 1, NUM_CLASSES, dtype=np.int32)
        return [
            pa.ListArray.from_arrays(
                offsets, outputs.ravel(), mask=pa.array(is_invalid)
            ),
            pa.array(outputs.argmax(axis=1), pa.int32(), mask=is_invalid),
            pa.array(network.confidences(outputs), mask=is_invalid),
        ]

    version_no = lit(version.version_no).cast("bigint").alias("version_no")
    return map_images(samples, ["sample_id", version_no], _OUTPUT_FIELDS, score_batch)

"""MLlib baseline with the same layer sizes as the trainer's network.

MLlib's perceptron uses sigmoid units and full-batch L-BFGS, so its weights can't be registered.
It shows the accuracy achievable on the data, independently of this package's training code.
"""

import math

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, transform

from glyphtide.functions.draws import DEFAULT_SEED
from glyphtide.functions.pixels import pack_pixels
from glyphtide.learning.network import LAYER_SIZES
from glyphtide.schemas import MAX_PIXEL_VALUE
from glyphtide.sources.parquet import from_rows

RECALL_SCHEMA = {"label": "int", "test_rows": "bigint", "recall": "double"}
# This many rows take about 60 MB as vectors, regardless of source file compression.
ROWS_PER_TASK = 100_000


def _with_features(images_df: DataFrame) -> DataFrame:
    # Scale and center to avoid saturating the sigmoids. About a quarter of pixels are foreground.
    scaled = transform("pixels", lambda pixel: (pixel / MAX_PIXEL_VALUE - 0.25) * 2)
    return images_df.select("label", array_to_vector(scaled).alias("features"))


def fit(
    df: DataFrame,
    iterations: int = 30,
    start: MultilayerPerceptronClassificationModel | None = None,
    seed: int = DEFAULT_SEED,
) -> MultilayerPerceptronClassificationModel:
    """Fit a multilayer perceptron on usable rows, warm-starting from ``start`` if given."""
    estimator = MultilayerPerceptronClassifier(
        layers=list(LAYER_SIZES), maxIter=iterations, seed=seed
    )
    if start is not None:
        estimator.setInitialWeights(start.weights)
    images_df = df.select("sample_id", "label", pack_pixels().alias("pixels"))
    # Training makes many passes, so first repartition the rows evenly across the cluster.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        images_df.rdd.getNumPartitions(),
        math.ceil(df.count() / ROWS_PER_TASK),
    )
    return estimator.fit(
        _with_features(images_df.repartition(num_partitions, "sample_id"))
    )


def recall_by_digit(
    model: MultilayerPerceptronClassificationModel, df: DataFrame
) -> DataFrame:
    """Compute the row count and recall per label for a DataFrame of usable rows."""
    is_correct = (col("prediction") == col("label")).cast("int")
    return (
        model.transform(_with_features(df.withColumn("pixels", pack_pixels())))
        .groupBy("label")
        .agg(count("*").alias("test_rows"), avg(is_correct).alias("recall"))
    )


def held_out_recall(df: DataFrame, is_train: Column) -> DataFrame:
    """Fit on the usable rows matching ``is_train`` and compute recall on the held-out rows."""
    if df.filter(is_train).isEmpty():
        return from_rows(df.sparkSession, RECALL_SCHEMA, [])
    return recall_by_digit(fit(df.filter(is_train)), df.filter(~is_train))

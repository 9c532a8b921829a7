"""Jobs that train the classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from glyphtide.functions.pixels import image_fingerprint
from glyphtide.functions.times import utc_date
from glyphtide.learning import baseline, experiments
from glyphtide.learning.registry import Registry
from glyphtide.learning.trainer import Trainer, build_round_report
from glyphtide.operators import incremental, splits
from glyphtide.pipeline import Pipeline
from glyphtide.plans import inputs
from glyphtide.session import tuned
from glyphtide.sources.parquet import from_rows
from glyphtide.sources.scratch import new_workspace

_OUTCOME = ["accuracy", "weights"]


@tuned
def continual_training_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the champion on rows after its watermark, register the result and promote it if better."""
    trainer = Trainer(inputs.copy_registry(spark, data_dir))
    report = build_round_report(
        spark, trainer.run_round(inputs.samples(spark, data_dir))
    )
    return report.drop("train_loss", "test_loss", "decision")


@tuned
def forced_rounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force daily training and promotion, reporting losses and whether each model qualified on merit."""
    registry = inputs.copy_registry(spark, data_dir)
    trainer = Trainer(
        registry, force_training=True, force_promotion=True, split_by_id=True
    )
    challengers = trainer.catch_up_daily(inputs.samples(spark, data_dir))
    return build_round_report(spark, *challengers).drop("train_rows", "promoted")


@tuned
def daily_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on each day's rows, starting from an empty registry, and return all versions."""
    registry = Registry(spark, new_workspace(spark, "registry"))
    Trainer(registry, force_promotion=True).catch_up_daily(
        inputs.samples(spark, data_dir)
    )
    model = registry.model()
    return (
        model.lineage()
        .join(model.weights, "run_id")
        .select(
            "version_no",
            utc_date("last_timestamp").alias("round_date"),
            "resume_from",
            "last_timestamp",
            "new_samples",
            "stage",
            *_OUTCOME,
        )
    )


@tuned
def training_round_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a trainer that fails before promotion and is retried, and return the final registry.

    Run metadata is populated only for the two new versions, which were trained on the same rows.
    """
    registry = inputs.copy_registry(spark, data_dir)
    samples = inputs.samples(spark, data_dir)
    existing = (
        registry.model().versions().select("version_no", lit(True).alias("existed"))
    )
    Trainer(registry, force_training=True, force_promotion=True).train_challenger(
        samples
    )
    Trainer(registry, force_training=True, force_promotion=True).run_round(samples)

    run_columns = [
        when(col("existed").isNull(), col(name)).alias(name)
        for name in ("resume_from", "last_timestamp", "new_samples")
    ]
    lineage = registry.model().lineage().join(existing, "version_no", "left")
    return lineage.select("version_no", "stage", *run_columns)


@tuned
def topic_to_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the pipeline: ingest the topic, train an initial model and promote it to champion."""
    pipeline = Pipeline(
        inputs.image_topic(spark, data_dir), new_workspace(spark, "pipeline")
    )
    report = build_round_report(spark, pipeline.bootstrap())
    persisted = pipeline.table.read().agg(count("*")).scalar()
    return report.join(pipeline.registry.versions.read(), "version_no").select(
        "version_no",
        "stage",
        persisted.alias("persisted"),
        "new_samples",
        "train_rows",
        *_OUTCOME,
    )


@tuned
def train_relu_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from scratch on the full table, reporting loss and held-out accuracy every fifth epoch."""
    df = inputs.usable_rows(spark, data_dir)
    return experiments.learning_curve(
        df, splits.train_condition_by_id(), new_workspace(spark, "weights")
    )


@tuned
def train_on_leak_free_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on about 80% of the images and return predictions for the rows of the held-out images."""
    df = inputs.usable_rows(spark, data_dir)
    return experiments.predict_held_out_images(df, new_workspace(spark, "weights"))


@tuned
def warm_versus_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a warm start from the champion with a cold start on new rows, per epoch."""
    start = inputs.main_model(spark, data_dir).starting_point()
    if start.weights is None:
        return from_rows(spark, experiments.WARM_COLD_START_SCHEMA, [])
    df = incremental.get_usable_rows_since(
        inputs.samples(spark, data_dir), start.resume_from
    )
    return experiments.compare_warm_cold_start(
        df, splits.train_condition_by_id(), start.weights
    )


@tuned
def full_batch_fine_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the champion with exact full-batch gradients, so results are reproducible on any cluster."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, experiments.DESCENT_SCHEMA, [])
    df = inputs.usable_rows(spark, data_dir)
    return experiments.full_batch_descent(
        df, champion.weights, new_workspace(spark, "weights")
    )


@tuned
def perceptron_baseline_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-digit recall of MLlib's perceptron on held-out images as a baseline for the trainer."""
    df = inputs.usable_rows(spark, data_dir).select("*", *image_fingerprint())
    return baseline.held_out_recall(df, splits.train_condition_by_image())

"""Jobs that select, split and export training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from glyphtide.functions.draws import percent_bucket
from glyphtide.operators import incremental, splits, versions
from glyphtide.plans import inputs
from glyphtide.session import tuned
from glyphtide.sources.parquet import read_table, write_table
from glyphtide.sources.scratch import new_workspace

PREVIEW_ROWS = 20
TRAINING_BATCH_ROWS = 3_000
EPOCHS = 5


@tuned
def seeded_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random preview of the sample table."""
    columns = ["sample_id", "label", "ingest_timestamp", "latency_ms"]
    return splits.random_sample(
        inputs.samples(spark, data_dir).select(*columns), PREVIEW_ROWS
    )


@tuned
def exact_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exactly 80% of the usable rows to a training table and the rest to a test table."""
    train, test = splits.write_exact_split(
        inputs.usable_rows(spark, data_dir), new_workspace(spark, "split")
    )
    columns = ["sample_id", "label"]
    return train.select(*columns, lit("train").alias("side")).union(
        test.select(*columns, lit("test"))
    )


@tuned
def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable rows roughly 80/20, keeping assignments stable as the table grows."""
    return inputs.usable_rows(spark, data_dir).select(
        "sample_id",
        "label",
        percent_bucket("sample_id").alias("bucket"),
        splits.side(splits.train_condition_by_id()),
    )


@tuned
def leak_free_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable rows roughly 80/20 so that no image appears in both train and test."""
    return splits.split_by_image(inputs.usable_rows(spark, data_dir))


@tuned
def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows in a row-level split that duplicate a training image, inflating accuracy."""
    return splits.measure_leakage(
        inputs.usable_rows(spark, data_dir), splits.train_condition_by_id()
    )


@tuned
def shuffled_mini_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all usable rows to mini-batches, reshuffling for each epoch."""
    return splits.assign_mini_batches(inputs.usable_rows(spark, data_dir), EPOCHS)


@tuned
def training_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all complete rows as feature vectors and targets."""
    matrix = splits.training_matrix(inputs.samples(spark, data_dir))
    return write_table(matrix, new_workspace(spark, "training-matrix"))


@tuned
def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable rows after each model's champion watermark and decide whether to train."""
    champions = versions.champions(
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "training_runs"),
    )
    return incremental.check_training_readiness(
        champions, inputs.samples(spark, data_dir)
    )


@tuned
def oldest_first_training_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the oldest 3,000 rows after the champion's watermark, so advancing it skips none."""
    watermark = inputs.main_model(spark, data_dir).starting_point().champion_watermark
    samples = inputs.samples(spark, data_dir)
    batch = incremental.get_oldest_usable_rows(samples, watermark, TRAINING_BATCH_ROWS)
    return batch.select("sample_id", "label", "ingest_timestamp", "new_watermark")


@tuned
def skipped_rows_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each past run's watermark range that the run did not train on."""
    runs = read_table(spark, data_dir, "training_runs")
    return incremental.count_skipped_rows_per_run(runs, inputs.samples(spark, data_dir))


@tuned
def reread_rows_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each model's runs reprocessed the same rows because none was promoted."""
    runs = read_table(spark, data_dir, "training_runs")
    return incremental.count_reread_rows_per_model(
        runs, inputs.samples(spark, data_dir)
    )

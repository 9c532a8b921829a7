"""Helpers that load the exported tables as job inputs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from glyphtide.functions.pixels import is_usable
from glyphtide.learning.models import Model
from glyphtide.learning.registry import Registry
from glyphtide.schemas import IMAGE_TOPIC, SAMPLES_SCHEMA
from glyphtide.sources.parquet import read_table, table_path
from glyphtide.sources.replay import DEFAULT_SLICES, Replay, compute_slice_boundaries
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import new_workspace
from glyphtide.sources.topics import FolderTopic

# Below these sizes, replay files cost more to open than to process.
_MIN_RECORDS_PER_FILE = 2_000
_MIN_SAMPLES_PER_FILE = 100_000


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the sample table."""
    return read_table(spark, data_dir, "digit_samples")


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that are usable for training."""
    return samples(spark, data_dir).filter(is_usable())


def sample_table(spark: SparkSession, data_dir: str) -> SampleTable:
    """Open the sample table for read-only use."""
    return SampleTable(spark, table_path(data_dir, "digit_samples"), SAMPLES_SCHEMA)


def image_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the image topic for read-only use."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def image_topic_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polled end offsets of the image topic."""
    return read_table(spark, data_dir, "offset_polls").filter(
        col("topic") == IMAGE_TOPIC
    )


def main_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the digit classifier from the exported registry."""
    table_names = ("model_versions", "training_runs", "model_weights")
    return Model(*[read_table(spark, data_dir, name) for name in table_names])


def copy_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Create a registry seeded with the exported runs, weights and versions."""
    registry = Registry(spark, new_workspace(spark, "registry"))
    registry.load(main_model(spark, data_dir))
    return registry


def replay_in_ingest_order(
    samples: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Replay:
    """Create a replay of ``transform(samples)`` ordered by ingest timestamp."""
    ingest_micros = unix_micros("ingest_timestamp")
    rows_per_file = max(
        _compute_rows_per_file(samples, DEFAULT_SLICES), _MIN_SAMPLES_PER_FILE
    )
    return Replay(
        transform(samples),
        ingest_micros,
        compute_slice_boundaries(samples, ingest_micros),
        rows_per_file,
    )


def replay_in_broker_order(
    records: DataFrame,
    boundaries: list[int] | None = None,
    record_count: int | None = None,
) -> tuple[Replay, FolderTopic]:
    """Return a replay of ``records`` ordered by broker timestamp, and the topic it writes to."""
    num_slices = DEFAULT_SLICES if boundaries is None else len(boundaries) + 1
    rows_per_file = max(
        _compute_rows_per_file(records, num_slices, record_count), _MIN_RECORDS_PER_FILE
    )
    replay = Replay(records, unix_micros("broker_timestamp"), boundaries, rows_per_file)
    return replay, FolderTopic(records.sparkSession, replay.inbox)


def _compute_rows_per_file(
    df: DataFrame, num_slices: int, row_count: int | None = None
) -> int:
    """Compute the rows per file so that each slice has one file per core."""
    row_count = df.count() if row_count is None else row_count
    return math.ceil(
        row_count / (num_slices * df.sparkSession.sparkContext.defaultParallelism)
    )

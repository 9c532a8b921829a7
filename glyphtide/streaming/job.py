"""Shared checkpointing and lifecycle management for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from glyphtide.session import FILE_IO_SETTINGS, WIDE_ROW_SETTINGS, default_settings
from glyphtide.sources import files
from glyphtide.sources.replay import Replay

# For state that grows with the data: store it on executor disks with changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted filesystem, Spark's default checkpoint file manager spawns several processes per
# file, and Hadoop already writes its own checksums.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# A streaming query copies the session config on startup, so only one may start at a time.
_START_LOCK = threading.Lock()


def stop_jobs_under(spark: SparkSession, folder: str) -> None:
    """Stop this session's streaming jobs whose directories are under ``folder``."""
    for query in spark.streams.active:
        if (query.name or "").startswith(f"{folder}/"):
            query.stop()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and any tables it owns under ``folder``."""

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the query from source to sink, without a trigger or checkpoint location."""

    def start(self, interval_seconds: float = 0) -> StreamingQuery:
        """Run in the background until stopped, with at most one micro-batch per interval."""
        interval = f"{round(interval_seconds * 1000)} milliseconds"
        return self._launch(self._writer().trigger(processingTime=interval))

    @contextmanager
    def running(self, interval_seconds: float = 0) -> Iterator[StreamingQuery]:
        """Run the query in the background and stop it when the context exits."""
        query = self.start(interval_seconds)
        try:
            yield query
        finally:
            query.stop()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._launch(self._writer().trigger(availableNow=True)).awaitTermination()

    def follow(self, *replays: Replay) -> None:
        """Advance the input replays in lockstep, restarting the job to process each slice."""
        for _ in zip(*[replay.arrivals() for replay in replays], strict=True):
            self.drain()

    def last_batch_id(self) -> int | None:
        """Return the last committed batch ID, if any. Spark prunes the log, so listing is cheap."""
        commit_files = files.child_names(self.spark, f"{self.checkpoint}/commits")
        return max((int(name) for name in commit_files if name.isdigit()), default=None)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = WIDE_ROW_SETTINGS | FILE_IO_SETTINGS | dict(self.settings)
        if files.is_mounted(self.spark, self.checkpoint):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        # AQE can't tune streaming shuffles, so default the partition count to cluster parallelism.
        settings["spark.sql.shuffle.partitions"] = str(
            self.spark.sparkContext.defaultParallelism
        )
        with _START_LOCK, default_settings(self.spark, settings):
            return writer.start(
                checkpointLocation=self.checkpoint, queryName=self.folder
            )

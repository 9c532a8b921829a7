"""Message topics backed by a Kafka broker or a directory of Parquet files.

Both backends return ``schemas.RECORDS_SCHEMA``, so jobs can use them interchangeably.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    current_timestamp,
    expr,
    input_file_name,
    lit,
)

from glyphtide.schemas import IMAGE_TOPIC, RECORDS_SCHEMA, to_ddl
from glyphtide.sources import files
from glyphtide.sources.commits import CommitLog
from glyphtide.sources.parquet import (
    from_rows,
    from_tuples,
    get_writer_options,
    read_files,
    stream_files,
)
from glyphtide.sources.scratch import broadcast_if_small, get_checkpoint_dir

END_OFFSETS_SCHEMA = {"partition_id": "bigint", "end_offset": "bigint"}
START_OFFSETS_SCHEMA = {"partition_id": "bigint", "start_offset": "bigint"}

# Kafka constants for the earliest offset and the LogAppendTime timestamp type.
_EARLIEST_OFFSET = -2
_LOG_APPEND_TIME = 1


class Topic(ABC):
    """A partitioned log of records."""

    spark: SparkSession
    name: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all currently retained records as a batch DataFrame."""

    @abstractmethod
    def stream(
        self, start: DataFrame | None = None, max_records: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame with at most ``max_records`` records per micro-batch.

        ``start`` follows ``START_OFFSETS_SCHEMA``. Omitted partitions start at the earliest offset.
        """

    @abstractmethod
    def end_offsets(self) -> DataFrame:
        """Return the next offset to be written in each partition, as ``END_OFFSETS_SCHEMA``."""

    @abstractmethod
    def following_ends(self) -> AbstractContextManager[Callable[[], DataFrame]]:
        """Return a context manager that yields a function for polling end offsets cheaply."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append each message's ``msg_key`` and ``msg_value``. ``message_no`` must count from 0."""

    @abstractmethod
    def clear(self) -> None:
        """Empty the topic and reset its offsets to 0."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet files under ``path``, which other topics may share.

    New files contain at most ``segment_records`` records. A stream never splits a file across
    micro-batches, so this is also the smallest usable micro-batch size limit.
    """

    spark: SparkSession
    path: str
    name: str = IMAGE_TOPIC
    partitions: int = 8
    segment_records: int = 1_000

    def read(self) -> DataFrame:
        return self._scan(self._folder()).filter(col("topic") == self.name)

    def stream(
        self, start: DataFrame | None = None, max_records: int | None = None
    ) -> DataFrame:
        if max_records is None:
            records = stream_files(self.spark, self._folder(), RECORDS_SCHEMA)
        else:
            records = self._bounded_stream(max_records)
        records = records.filter(col("topic") == self.name)
        if start is None:
            return records
        joined_df = records.join(broadcast_if_small(start), "partition_id", "left")
        offset_filter = "start_offset IS NULL OR msg_offset >= start_offset"
        return joined_df.filter(offset_filter).select(*RECORDS_SCHEMA)

    def end_offsets(self) -> DataFrame:
        return self._ends(self.read())

    @contextmanager
    def following_ends(self) -> Iterator[Callable[[], DataFrame]]:
        """Yield an end offset polling function that scans only files added since its last call."""
        folder = self._folder()
        seen_files = set()
        end_offsets = {}

        def poll_end_offsets() -> DataFrame:
            all_records = self._scan(folder)
            if new_files := files.list_input_files(all_records, folder) - seen_files:
                records = (
                    read_files(self.spark, folder, new_files, RECORDS_SCHEMA)
                    if seen_files
                    else all_records
                )
                for partition, offset in self._ends(records).collect():
                    end_offsets[partition] = max(
                        offset, end_offsets.get(partition, offset)
                    )
                seen_files.update(new_files)
            return from_tuples(self.spark, END_OFFSETS_SCHEMA, end_offsets.items())

        yield poll_end_offsets

    def publish(self, messages: DataFrame) -> None:
        partitioned_df = messages.withColumn(
            "partition_id", col("message_no") % self.partitions
        )
        # At most one row per configured partition, so this is safe to broadcast.
        end_offsets = self.end_offsets().filter(
            col("partition_id").between(0, self.partitions - 1)
        )
        records = partitioned_df.join(
            broadcast(end_offsets), "partition_id", "left"
        ).withColumns(
            {
                "msg_offset": expr(
                    f"nvl(end_offset, 0) + message_no DIV {self.partitions}"
                ),
                "topic": lit(self.name),
                "broker_timestamp": current_timestamp(),
                "timestamp_type": lit(_LOG_APPEND_TIME),
            }
        )
        self.mirror(records)

    def mirror(self, records: DataFrame) -> None:
        """Append records, preserving their existing partitions, offsets and timestamps."""
        writer = records.select(*RECORDS_SCHEMA).write.option(
            "maxRecordsPerFile", self.segment_records
        )
        writer.options(**get_writer_options(records)).mode("append").parquet(
            self._folder()
        )

    def clear(self) -> None:
        """Switch to a new, empty directory. Nothing is deleted, and other topics are unaffected."""
        self._restarts.add_empty()

    def split(self, max_records: int, path: str) -> "FolderTopic":
        """Return self if no file exceeds ``max_records``, else a copy in smaller files at ``path``."""
        if self._largest_file() <= max_records:
            return self
        records_per_core = max(
            1, max_records // self.spark.sparkContext.defaultParallelism
        )
        topic_copy = replace(self, path=path, segment_records=records_per_core)
        topic_copy.mirror(self.read())
        return topic_copy

    @property
    def _restarts(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_restarts/{self.name}")

    def _folder(self) -> str:
        if files.is_file(self.spark, self.path):
            return self.path
        return self._restarts.newest_folder() or self.path

    def _scan(self, folder: str) -> DataFrame:
        if not files.exists(self.spark, folder):
            return from_rows(self.spark, RECORDS_SCHEMA, [])
        return self.spark.read.schema(to_ddl(RECORDS_SCHEMA)).parquet(
            folder, recursiveFileLookup=True
        )

    def _ends(self, records: DataFrame) -> DataFrame:
        topic_records = records.filter(col("topic") == self.name)
        return topic_records.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("end_offset")
        )

    def _largest_file(self) -> int:
        """Return the maximum record count per file, across all topics. Reads only Parquet footers."""
        counts_by_file = self._scan(self._folder()).groupBy(input_file_name()).count()
        return counts_by_file.agg(F.max("count")).first()[0] or 0

    def _bounded_stream(self, max_records: int) -> DataFrame:
        """Limit files per trigger to stay within ``max_records``, and fail on an oversized file."""
        max_file_records = max(
            self._largest_file(), min(self.segment_records, max_records), 1
        )
        if max_file_records > max_records:
            raise ValueError(
                f"a micro-batch must fit a file of {max_file_records} records"
            )
        records = stream_files(
            self.spark,
            self._folder(),
            RECORDS_SCHEMA,
            maxFilesPerTrigger=max_records // max_file_records,
        )
        is_within_limit = col("_metadata.row_index") < max_file_records
        error_message = f"a file of more than {max_file_records} records could overfill the micro-batch"
        return records.filter(assert_true(is_within_limit, error_message).isNull())


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    Partitions are split by offset range, so even a single-partition or skewed topic uses all
    cores. ``options`` are passed to the connector unchanged.
    """

    FORMAT = "kafka"

    spark: SparkSession
    bootstrap_servers: str
    name: str = IMAGE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.FORMAT).options(**self._connection)
        return from_kafka_columns(reader.load(subscribe=self.name))

    def stream(
        self, start: DataFrame | None = None, max_records: int | None = None
    ) -> DataFrame:
        return from_kafka_columns(
            self._subscribe(self.stream_options(start, max_records))
        )

    def stream_options(
        self, start: DataFrame | None, max_records: int | None
    ) -> dict[str, str]:
        """Convert the arguments of ``stream`` to Kafka connector options."""
        options = {
            "startingOffsets": (
                "earliest" if start is None else self._offsets_json(start)
            )
        }
        if max_records is not None:
            options["maxOffsetsPerTrigger"] = str(max_records)
        return options

    def end_offsets(self) -> DataFrame:
        with self.following_ends() as poll_end_offsets:
            return poll_end_offsets()

    @contextmanager
    def following_ends(self) -> Iterator[Callable[[], DataFrame]]:
        """Track end offsets with a query that plans batches from 'latest' but reads no records."""
        writer = self._subscribe({"startingOffsets": "latest"}).writeStream
        writer = writer.foreachBatch(lambda *_: None).trigger(processingTime="1 second")

        def poll_end_offsets() -> DataFrame:
            probe_query.processAllAvailable()
            (source_progress,) = json.loads(probe_query.lastProgress.json)["sources"]
            end_offsets = (source_progress["endOffset"] or {}).get(self.name, {})
            return from_tuples(
                self.spark,
                END_OFFSETS_SCHEMA,
                zip(map(int, end_offsets), end_offsets.values()),
            )

        with files.temporary_folder(
            self.spark, get_checkpoint_dir(self.spark), "probe"
        ) as checkpoint:
            probe_query = writer.start(checkpointLocation=checkpoint)
            try:
                yield poll_end_offsets
            finally:
                probe_query.stop()

    def clear(self) -> None:
        raise RuntimeError(
            "Spark cannot empty a Kafka topic; recreate it with the broker's tools"
        )

    def publish(self, messages: DataFrame) -> None:
        writer = messages.selectExpr("msg_key AS key", "msg_value AS value").write
        writer.format(self.FORMAT).options(**self._connection).save(
            mode="append", topic=self.name
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def _subscribe(self, options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.format(self.FORMAT).options(**self._connection)
        return reader.options(**options).load(subscribe=self.name)

    def _offsets_json(self, start: DataFrame) -> str:
        """Build the ``startingOffsets`` JSON. The connector requires an entry for every partition."""
        partitions = self.end_offsets().join(start, "partition_id", "left")
        offsets = (
            partitions.select(*START_OFFSETS_SCHEMA)
            .fillna(_EARLIEST_OFFSET)
            .orderBy("partition_id")
        )
        return json.dumps({self.name: dict(offsets.collect())})


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``schemas.RECORDS_SCHEMA``."""
    return records.selectExpr(
        "offset AS msg_offset",
        "topic",
        "bigint(partition) AS partition_id",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS broker_timestamp",
        "timestampType AS timestamp_type",
    )

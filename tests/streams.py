"""Input and fault injection helpers for streaming tests."""

import json
import pickle
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from glyphtide.schemas import Schema
from glyphtide.streaming.job import StreamJob
from tests.made_up import START, Rows, write_parquet


def write_input_file(input_dir: str | Path, schema: Schema, rows: Rows) -> None:
    """Atomically add a Parquet file to a stream's input directory."""
    input_dir = Path(input_dir)
    temp_path = input_dir / f".{len(list(input_dir.glob('*.parquet')))}.parquet"
    write_parquet(temp_path, schema, rows)
    temp_path.rename(input_dir / temp_path.name[1:])


def delete_last_commit(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash after writing the batch's output."""
    commits_dir = Path(job.checkpoint, "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def collect_new_rows(stream_df: DataFrame, checkpoint: Path) -> list[tuple]:
    """Return the rows added to the stream since the checkpoint was last used, in sorted order."""
    rows = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint)
    ).awaitTermination()
    return sorted(map(tuple, rows))


def make_fake_kafka_connector(log_file: Path, n_partitions: int) -> type[DataSource]:
    """Create a fake source and sink with the Kafka connector's schema, options and offsets.

    No broker is needed: messages are stored in one file and assigned to partitions round-robin.
    """

    def read_log():
        return pickle.loads(log_file.read_bytes()) if log_file.exists() else []

    def read_records(topic):
        return [
            (key, value, topic, index % n_partitions, index // n_partitions, START, 1)
            for index, (_, key, value) in enumerate(
                row for row in read_log() if row[0] == topic
            )
        ]

    class Reader(DataSourceReader):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            yield from read_records(self.topic)

    class StreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.topic = options["subscribe"]
            self.start = options["startingOffsets"]

        def initialOffset(self):
            return (
                self.latestOffset()
                if self.start == "latest"
                else json.loads(self.start)
            )

        def latestOffset(self):
            partition_ids = [record[3] for record in read_records(self.topic)]
            return {
                self.topic: {
                    str(n): partition_ids.count(n) for n in range(n_partitions)
                }
            }

        def partitions(self, start, end):
            return [
                InputPartition(
                    (int(partition), range(start[self.topic][partition], end_offset))
                )
                for partition, end_offset in end[self.topic].items()
            ]

        def read(self, partition):
            partition_id, offsets = partition.value
            for row in read_records(self.topic):
                if row[3] == partition_id and row[4] in offsets:
                    yield row

    class CommitMessage(WriterCommitMessage):
        def __init__(self, entries):
            self.entries = entries

    class Writer(DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def write(self, rows):
            return CommitMessage([(self.topic, row.key, row.value) for row in rows])

        def commit(self, messages):
            temp_path = log_file.with_suffix(".new")
            temp_path.write_bytes(
                pickle.dumps(sum((msg.entries for msg in messages), read_log()))
            )
            temp_path.replace(log_file)

    class StandInConnector(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return Reader(self.options["subscribe"])

        def streamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options["topic"])

    return StandInConnector

"""Exactly-once streaming ingestion from a topic into the sample table."""

from collections.abc import Iterator
from typing import Literal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, sha2, when
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.operators import recovery
from glyphtide.operators.messages import (
    parse_records,
    add_ingest_metadata,
    validate_records,
)
from glyphtide.schemas import (
    INGESTED_SAMPLES_SCHEMA,
    RECORD_POSITION_SCHEMA,
    RECORDS_SCHEMA,
)
from glyphtide.sources import files
from glyphtide.sources.commits import AppendTable, SnapshotTable
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import broadcast_if_small, cached
from glyphtide.sources.topics import START_OFFSETS_SCHEMA, Topic
from glyphtide.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

StartFrom = Literal["earliest", "latest"] | DataFrame


class LostCheckpointError(RuntimeError):
    """The table was written with a different checkpoint, so it would skip new micro-batches."""


class Ingest(StreamJob):
    """Writes one row per record, including malformed and resent records, without a shuffle.

    ``start_from`` is 'earliest', 'latest' or a DataFrame with ``START_OFFSETS_SCHEMA``. It applies
    only to the first run; later runs resume from the checkpoint. Each micro-batch contains at most
    ``max_records`` records.

    If the table has historical data, records already present in that history are skipped. They
    are matched by content once, using the records the topic retains at the start of the first run.
    """

    SCHEMA = INGESTED_SAMPLES_SCHEMA

    def __init__(
        self,
        topic: Topic,
        table: SampleTable,
        folder: str,
        start_from: StartFrom = "earliest",
        max_records: int | None = None,
    ):
        if isinstance(start_from, str) and start_from not in ("earliest", "latest"):
            raise ValueError(f"cannot start from {start_from!r}")
        super().__init__(topic.spark, folder)
        self.topic = topic
        self.table = table
        self._start_from = start_from
        self._max_records = max_records

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.table.sink(add_ingest_metadata(parse_records(self._records())))

    def _records(self) -> DataFrame:
        """Return the source stream. Start offsets are persisted so 'latest' is resolved only once."""
        offsets_table = SnapshotTable(
            self.spark, f"{self.folder}/start_offsets", START_OFFSETS_SCHEMA
        )
        ingested_positions = SnapshotTable(
            self.spark, f"{self.folder}/in_history", RECORD_POSITION_SCHEMA
        )
        if not files.exists(self.spark, f"{self.checkpoint}/metadata"):
            if self.table.has_streamed_rows():
                raise LostCheckpointError(
                    f"the checkpoint of {self.table.path} is gone; recover it into a new table"
                )
            if isinstance(self._start_from, DataFrame):
                offsets_table.replace(self._start_from)
            elif self._start_from == "latest":
                offsets_table.replace(
                    self.topic.end_offsets().toDF(*START_OFFSETS_SCHEMA)
                )
            if self.table.history is not None:
                ingested_positions.replace(
                    recovery.find_stored_records(
                        self.topic.read(), self.table.older().read()
                    )
                )

        start_offsets = offsets_table.read() if offsets_table.log.numbers() else None
        records = self.topic.stream(start_offsets, self._max_records)
        if ingested_positions.log.numbers():
            return records.join(
                broadcast_if_small(ingested_positions.read()),
                [*RECORD_POSITION_SCHEMA],
                "left_anti",
            )
        return records


class ValidatingIngest(Ingest):
    """Writes valid messages and quarantines invalid ones with their payload and rejection reason."""

    SCHEMA = INGESTED_SAMPLES_SCHEMA | {"value_bytes": "bigint"}

    @property
    def quarantine(self) -> AppendTable:
        """The table of records that failed validation."""
        return AppendTable(
            self.spark,
            f"{self.folder}/quarantine",
            RECORDS_SCHEMA | {"verdict": "string"},
        )

    def _writer(self) -> DataStreamWriter:
        is_valid = col("verdict") == "ok"
        validated_df = add_ingest_metadata(
            validate_records(self._records())
        ).withColumns(
            {
                "value_bytes": octet_length("msg_value"),
                "msg_value": when(~is_valid, col("msg_value")),
            }
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.table.append(batch_df.where(is_valid), batch_id)
                self.quarantine.append(batch_df.where(~is_valid), batch_id)

        return validated_df.writeStream.foreachBatch(write_batch)


class DeduplicatingIngest(Ingest):
    """Writes one row per distinct message value, regardless of how far apart duplicates arrive.

    There is no watermark, so the state holds one hash for every distinct message seen. Duplicates
    are dropped before parsing.
    """

    SCHEMA = INGESTED_SAMPLES_SCHEMA | {"value_sha256": "string"}
    settings = ROCKSDB_STATE_SETTINGS

    def _writer(self) -> DataStreamWriter:
        hashed_df = (
            self._records()
            .where(col("msg_value").isNotNull())
            .select(
                *RECORD_POSITION_SCHEMA,
                "msg_value",
                sha2("msg_value", 256).alias("value_sha256"),
            )
        )
        deduplicated_df = hashed_df.mapInPandas(
            _deduplicate_within_batches, hashed_df.schema
        ).dropDuplicates(["value_sha256"])
        messages = parse_records(
            deduplicated_df, keep=[*RECORD_POSITION_SCHEMA, "value_sha256"]
        )
        return self.table.sink(add_ingest_metadata(messages))


def _deduplicate_within_batches(
    frames: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side aggregation, so all duplicates from a producer that
    keeps resending a message would otherwise be shuffled to a single task.
    """
    for frame in frames:
        yield frame.drop_duplicates("value_sha256")

"""Split latency into send and wait time with a stream-stream join of topic records and samples."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.times import (
    MILLISECOND,
    elapsed,
    from_event_time,
    has_plausible_produce_time,
    produce_time,
    to_event_time,
)
from glyphtide.operators.messages import parse_records
from glyphtide.schemas import RECORD_POSITION_SCHEMA
from glyphtide.sources.commits import SnapshotTable
from glyphtide.sources.parquet import read_or_empty
from glyphtide.sources.scratch import broadcast_if_small
from glyphtide.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

MAX_WAIT_SECONDS = 600

HOT_KEYS_SCHEMA = {"label": "int", "produce_timestamp": "double", "spread": "int"}

_MESSAGE_KEY = ["label", "produce_timestamp"]
# Both streams arrive in event-time order, but rows with the same timestamp may span micro-batches.
_WATERMARK_MARGIN = "1 second"


def _filter_joinable(rows: DataFrame) -> DataFrame:
    return rows.filter(col("label").isNotNull() & has_plausible_produce_time())


def hot_messages(samples: DataFrame, rows_per_part: int = 1_000) -> DataFrame:
    """Return the message keys with too many rows to join in one task, as ``HOT_KEYS_SCHEMA``.

    ``spread`` is the number of salt buckets per join side. It grows with the key's row count and
    is capped once there are enough bucket pairs to use every core.
    """
    max_buckets = math.ceil(
        math.sqrt(samples.sparkSession.sparkContext.defaultParallelism)
    )
    num_buckets = least(ceil(count("*") / rows_per_part), lit(max_buckets))
    grouped_samples = _filter_joinable(samples).groupBy(*_MESSAGE_KEY)
    return grouped_samples.agg(num_buckets.alias("spread")).filter("spread > 1")


class DeliveryLatency(StreamJob):
    """Joins records to samples ingested within ten minutes and computes send and wait latency.

    Watermarks on both streams limit the join state to about ten minutes of data. To avoid skew
    from a producer that keeps resending a message, ``hot`` keys are salted into ``spread`` buckets
    per side and each bucket pair is joined independently. Other keys are not replicated. The hot
    keys are persisted on the first run because the state partitioning depends on them.
    """

    SCHEMA = RECORD_POSITION_SCHEMA | {
        "sample_id": "bigint",
        "send_ms": "double",
        "wait_ms": "double",
    }
    # An inner join emits nothing when only the watermark moves, so eviction can wait for new rows.
    settings = ROCKSDB_STATE_SETTINGS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }

    def __init__(
        self,
        records: DataFrame,
        samples: DataFrame,
        folder: str,
        hot: DataFrame | None = None,
    ):
        super().__init__(records.sparkSession, folder)
        self._records = records
        self._samples = samples
        self._hot = hot
        self._path = f"{folder}/pairs"

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self._path, self.SCHEMA)

    def _writer(self) -> DataStreamWriter:
        hot_keys = self._saved_hot_messages()
        sent_df = (
            parse_records(
                self._records,
                _MESSAGE_KEY,
                [*RECORD_POSITION_SCHEMA, "broker_timestamp"],
            )
            .withColumn("appended", to_event_time("broker_timestamp"))
            .select(*_MESSAGE_KEY, *RECORD_POSITION_SCHEMA, "appended")
            .transform(
                _salt_hot_keys,
                hot_keys,
                "record_part",
                "row_part",
                *RECORD_POSITION_SCHEMA,
            )
            .withWatermark("appended", _WATERMARK_MARGIN)
            .alias("sent")
        )
        stored_df = (
            self._samples.withColumn("ingested", to_event_time("ingest_timestamp"))
            .select(*_MESSAGE_KEY, "sample_id", "ingested")
            .transform(_salt_hot_keys, hot_keys, "row_part", "record_part", "sample_id")
            .withWatermark("ingested", _WATERMARK_MARGIN)
            .alias("stored")
        )
        join_keys = [*_MESSAGE_KEY, "record_part", "row_part"]
        key_conditions = [
            col(f"sent.{key}") == col(f"stored.{key}") for key in join_keys
        ]
        time_range_condition = expr(
            f"ingested >= appended AND ingested <= appended + INTERVAL {MAX_WAIT_SECONDS} SECONDS"
        )
        joined_df = sent_df.join(stored_df, [*key_conditions, time_range_condition])
        latencies = joined_df.select("sent.*", "sample_id", "ingested").select(
            *RECORD_POSITION_SCHEMA,
            "sample_id",
            elapsed(produce_time(), from_event_time("appended"), MILLISECOND).alias(
                "send_ms"
            ),
            elapsed("appended", "ingested", MILLISECOND).alias("wait_ms"),
        )
        return latencies.writeStream.format("parquet").option("path", self._path)

    def _saved_hot_messages(self) -> DataFrame:
        hot_keys_table = SnapshotTable(
            self.spark, f"{self.folder}/hot_messages", HOT_KEYS_SCHEMA
        )
        if self._hot is not None and self.last_batch_id() is None:
            hot_keys_table.replace(self._hot)
        return broadcast_if_small(hot_keys_table.read())


def _salt_hot_keys(
    rows: DataFrame, hot: DataFrame, own: str, other: str, *identity: str
) -> DataFrame:
    """Hash each joinable row to a salt in column ``own`` and replicate it for every ``other`` salt."""
    num_buckets = coalesce("spread", lit(1))
    return (
        _filter_joinable(rows)
        .join(hot, _MESSAGE_KEY, "left")
        .withColumn(own, pmod(F.hash(*identity), num_buckets))
        .withColumn(other, explode(sequence(lit(0), num_buckets - 1)))
        .drop("spread")
    )

"""Monitoring metrics, updated incrementally from the stream to avoid rescanning the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.numeric import floor_to
from glyphtide.functions.times import MINUTE
from glyphtide.operators import health
from glyphtide.sources.commits import SnapshotTable, UpsertTable
from glyphtide.sources.scratch import materialize
from glyphtide.streaming.job import StreamJob

# Sentinel ledger timestamp for rows in completed minutes. It precedes every real ingest time.
_COMPACTED_TIME = -(2**62)


class MonitorSnapshots(StreamJob):
    """Maintains one snapshot per ingest minute, as of that minute's latest ingest time.

    Rows must arrive in ingest order. State between micro-batches is kept in a ledger. Rows that
    are no longer recent are compacted into at most two entries, so the ledger's size depends on
    the last 30 seconds of traffic, not on the size of the table.
    """

    SCHEMA = {
        "minute_start": "timestamp",
        "snapshot_time": "timestamp",
        "new_records": "bigint",
        "persisted": "bigint",
        "avg_latency_all": "double",
        "avg_latency_recent": "double",
    }

    def __init__(self, samples: DataFrame, folder: str):
        super().__init__(samples.sparkSession, folder)
        self._samples = samples
        self._table = UpsertTable(
            self.spark, f"{folder}/snapshots", self.SCHEMA, ["minute_start"]
        )
        self._ledger = SnapshotTable(
            self.spark, f"{folder}/ledger", health.LEDGER_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("minute_start")

    def _writer(self) -> DataStreamWriter:
        return health.build_ledger(self._samples).writeStream.foreachBatch(
            self._advance
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_from = col("seen_from")
        stale_from = col("stale_from")
        entries = batch_df.union(self._ledger.read(before=batch_id))
        minute_stats = materialize(
            entries.filter(seen_from != _COMPACTED_TIME)
            .groupBy(
                timestamp_micros(floor_to(seen_from, MINUTE)).alias("minute_start")
            )
            .agg(
                timestamp_micros(F.max(seen_from)).alias("snapshot_time"),
                F.sum("row_count").alias("new_records"),
            )
        )
        self._table.upsert(
            health.readings(entries, minute_stats, "snapshot_time"), batch_id
        )

        (watermark,) = minute_stats.agg(unix_micros(F.max("snapshot_time"))).first()
        watermark = _COMPACTED_TIME if watermark is None else watermark
        in_open_minute = seen_from >= watermark - watermark % MINUTE
        compacted_times = {
            "seen_from": when(in_open_minute, watermark).otherwise(_COMPACTED_TIME),
            "stale_from": when(stale_from > watermark, stale_from),
        }
        self._ledger.replace(
            health.merge_ledger_entries(entries.withColumns(compacted_times)), batch_id
        )

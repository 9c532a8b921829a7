"""Sessionization of ingest activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, when
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.numeric import finite_or_null
from glyphtide.functions.times import SECOND, elapsed, floor_time
from glyphtide.sources.commits import UpsertTable
from glyphtide.streaming.job import StreamJob


class IngestSessions(StreamJob):
    """Groups rows, arriving in ingest order, into sessions with no gap over ``gap_seconds``.

    Spark's session windows need a grouping key and would send all rows to one task. Instead, each
    micro-batch is pre-aggregated to one span per ``gap_seconds`` bucket, which is too short to
    contain a session boundary. That leaves at most 1,440 spans per day at the default gap,
    regardless of volume. The spans are then merged into sessions, along with the last stored
    session, which is the only one that can still be extended.
    """

    SCHEMA = {
        "first_ingest": "timestamp",
        "last_ingest": "timestamp",
        "row_count": "bigint",
        "max_latency_ms": "double",
    }

    def __init__(self, samples: DataFrame, folder: str, gap_seconds: int = 60):
        super().__init__(samples.sparkSession, folder)
        self._samples = samples
        self._gap_seconds = gap_seconds
        self._table = UpsertTable(
            self.spark, f"{folder}/sessions", self.SCHEMA, ["first_ingest"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        span_columns = [
            "ingest_timestamp",
            "ingest_timestamp",
            lit(1),
            finite_or_null("latency_ms"),
        ]
        spans = self._samples.select(*span_columns).toDF(*self.SCHEMA)
        return spans.writeStream.foreachBatch(self._extend)

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        open_session = (
            self._table.read(before=batch_id).orderBy(desc("first_ingest")).limit(1)
        )
        time_bucket = floor_time("last_ingest", self._gap_seconds * SECOND)
        spans = _merge_spans(batch_df.union(open_session), time_bucket)

        window = Window.orderBy("last_ingest")
        gap = elapsed(lag("last_ingest").over(window), "first_ingest")
        flagged_df = spans.withColumn(
            "opens", when(gap <= self._gap_seconds, 0).otherwise(1)
        )
        sessionized_df = flagged_df.withColumn(
            "session_no", F.sum("opens").over(window)
        )
        self._table.upsert(_merge_spans(sessionized_df, col("session_no")), batch_id)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged_df = spans.groupBy(group_key.alias("group")).agg(
        F.min("first_ingest").alias("first_ingest"),
        F.max("last_ingest").alias("last_ingest"),
        F.sum("row_count").alias("row_count"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )
    return merged_df.drop("group")

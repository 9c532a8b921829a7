"""Stateful streaming aggregations backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.numeric import finite_or_null, safe_divide
from glyphtide.functions.times import from_event_time, produce_second, to_event_time
from glyphtide.operators import latency
from glyphtide.operators.health import RECENT_SECONDS
from glyphtide.operators.messages import parse_records
from glyphtide.operators.throughput import REPORT_SECONDS
from glyphtide.schemas import to_ddl
from glyphtide.sources.commits import UpsertTable
from glyphtide.sources.parquet import read_or_empty
from glyphtide.streaming.job import StreamJob


class LabelCounts(StreamJob):
    """Counts records per label directly from a topic, parsing only each message's label."""

    SCHEMA = {"label": "int", "record_count": "bigint", "last_seen": "timestamp"}

    def __init__(self, records: DataFrame, folder: str):
        super().__init__(records.sparkSession, folder)
        self._records = records
        self._table = UpsertTable(
            self.spark, f"{folder}/counts", self.SCHEMA, ["label"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        counts = (
            parse_records(self._records, fields=["label"], keep=["broker_timestamp"])
            .groupBy("label")
            .agg(
                count("*").alias("record_count"),
                F.max("broker_timestamp").alias("last_seen"),
            )
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._table.upsert)


class RecentLatency(StreamJob):
    """Computes mean latency over 30-second sliding windows of produce time.

    There is no watermark, so arbitrarily late rows still update their windows. State grows by
    one small row per ten seconds, regardless of throughput.
    """

    SCHEMA = {
        "window_start": "timestamp",
        "row_count": "bigint",
        "avg_latency_ms": "double",
    }

    def __init__(self, samples: DataFrame, folder: str):
        super().__init__(samples.sparkSession, folder)
        self._samples = samples
        self._table = UpsertTable(
            self.spark, f"{folder}/windows", self.SCHEMA, ["window_start"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        windows = (
            latency.timed(self._samples)
            .select(produce_second().alias("produced"), "latency_ms")
            .groupBy(
                window(
                    "produced", f"{RECENT_SECONDS} seconds", f"{REPORT_SECONDS} seconds"
                )
            )
            .agg(
                count("*").alias("row_count"), avg("latency_ms").alias("avg_latency_ms")
            )
            .withColumn("window_start", col("window.start"))
        )
        return windows.writeStream.outputMode("update").foreachBatch(self._table.upsert)


class IngestWindows(StreamJob):
    """Computes throughput and latency over 10-second tumbling windows of ingest time.

    Rows must arrive in ingest time order. Each window is appended to the table once, when the
    watermark passes its end.
    """

    SCHEMA = {
        "window_start": "timestamp",
        "row_count": "bigint",
        "records_per_second": "double",
        "avg_latency_ms": "double",
        "max_latency_ms": "double",
    }
    # Count, sum and max buffers equal their results, so open windows can be read directly from state.
    _TOTALS = {
        "row_count": "bigint",
        "timed": "bigint",
        "total": "double",
        "highest": "double",
    }
    _STATE_FIELDS = ["count", "count", "sum", "max"]

    def __init__(self, samples: DataFrame, folder: str):
        super().__init__(samples.sparkSession, folder)
        self._samples = samples
        self._path = f"{folder}/windows"

    def finished(self) -> DataFrame:
        """Return the finalized windows."""
        return read_or_empty(self.spark, self._path, self.SCHEMA)

    def read(self) -> DataFrame:
        """Return the finalized windows plus the open window from the checkpointed state."""
        finalized_windows = self.finished()
        batch_id = self.last_batch_id()
        if batch_id is None:
            return finalized_windows
        state = self.spark.read.format("statestore").load(
            self.checkpoint, batchId=batch_id
        )
        if state.schema["value"].dataType.names != self._STATE_FIELDS:
            raise RuntimeError(
                f"this release of Spark keeps windows as {state.schema['value']}"
            )
        totals = col("value").cast(f"struct<{to_ddl(self._TOTALS)}>").alias("totals")
        open_windows = self._report(
            state.select("key.window", totals).select("window", "totals.*")
        )
        return finalized_windows.union(
            open_windows.join(finalized_windows, "window_start", "left_anti")
        )

    def _writer(self) -> DataStreamWriter:
        latency_ms = finite_or_null("latency_ms")
        totals = (
            self._samples.withColumn("ingested", to_event_time("ingest_timestamp"))
            .withWatermark("ingested", "0 seconds")
            .groupBy(window("ingested", f"{REPORT_SECONDS} seconds"))
            .agg(count("*"), count(latency_ms), F.sum(latency_ms), F.max(latency_ms))
            .toDF("window", *self._TOTALS)
        )
        return (
            self._report(totals)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def _report(self, totals: DataFrame) -> DataFrame:
        throughput = col("row_count") / REPORT_SECONDS
        window_start = from_event_time("window.start")
        columns = [
            window_start,
            "row_count",
            throughput,
            safe_divide("total", "timed"),
            "highest",
        ]
        return totals.select(*columns).toDF(*self.SCHEMA)

"""Streaming trigger that fires when enough new rows are available for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.pixels import is_usable
from glyphtide.operators.incremental import MIN_NEW_SAMPLES
from glyphtide.operators.triggers import TriggerProgress, compute_training_ranges
from glyphtide.sources.commits import AppendTable
from glyphtide.streaming.job import StreamJob


def to_count(samples: DataFrame) -> DataFrame:
    """Select the ingest timestamp of each usable row of a batch or streaming DataFrame."""
    return samples.filter(is_usable()).select("ingest_timestamp")


class TrainingTrigger(StreamJob):
    """Appends a trigger each time ``threshold`` rows from ``to_count`` are pending.

    Rows must arrive in ingest order. Each commit contains both a micro-batch's triggers and an
    unfired range for the rows still pending, so the two stay consistent. Micro-batches use even
    commit numbers and ``close`` uses odd ones.
    """

    SCHEMA = {
        "trigger_no": "bigint",
        "resume_from": "timestamp",
        "last_timestamp": "timestamp",
        "new_samples": "bigint",
        "fired": "boolean",
    }

    def __init__(
        self, ingest_times: DataFrame, folder: str, threshold: int = MIN_NEW_SAMPLES
    ):
        super().__init__(ingest_times.sparkSession, folder)
        self._rows = ingest_times
        self._threshold = threshold
        self._table = AppendTable(self.spark, f"{folder}/triggers", self.SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read().filter("fired").drop("fired")

    def close(self) -> None:
        """Finalize the latest ingest timestamp and fire a trigger if the threshold is met.

        Call this only after the job has stopped. A running job does the same when a row with a
        later timestamp arrives.
        """
        last_commit = self._table.log.numbers()[-1:]
        ready_range = self._table.read(last_commit).filter(
            f"NOT fired AND new_samples >= {self._threshold}"
        )
        if not ready_range.isEmpty():
            next_range = ready_range.withColumns(
                {
                    "trigger_no": col("trigger_no") + 1,
                    "resume_from": col("last_timestamp"),
                    "new_samples": lit(0),
                }
            )
            self._table.append(
                ready_range.withColumn("fired", lit(True)).union(next_range),
                last_commit[0] + 1,
            )

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(self._advance)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_no = 2 * batch_id
        pending_range = self._table.read_last(before=commit_no).filter("NOT fired")
        progress_rows = pending_range.select(
            "trigger_no", unix_micros("resume_from")
        ).collect()
        row_counts = (
            batch_df.withColumn("row_count", lit(1))
            .union(pending_range.select("last_timestamp", "new_samples"))
            .groupBy("ingest_timestamp")
            .agg(F.sum("row_count").alias("row_count"))
        )
        progress = (
            TriggerProgress(*progress_rows[0]) if progress_rows else TriggerProgress()
        )
        self._table.append(
            compute_training_ranges(row_counts, progress, self._threshold), commit_no
        )

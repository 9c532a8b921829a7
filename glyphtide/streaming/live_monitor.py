"""Live monitoring of a running ingestion job."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.times import SECOND, to_micros
from glyphtide.operators import health
from glyphtide.operators.throughput import REPORT_SECONDS
from glyphtide.sources.commits import AppendTable
from glyphtide.sources.parquet import from_rows
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.topics import Topic
from glyphtide.streaming.job import StreamJob

RETRY_SECONDS = 5

Report = dict[str, Any]

_log = logging.getLogger(__name__)


class _IncrementalLedger(StreamJob):
    """Aggregates the table's new files into a small ledger, compacted as of ``now``."""

    def __init__(self, table: SampleTable, folder: str, now: datetime):
        super().__init__(table.spark, f"{folder}/edition-{table.edition()}")
        self._table = table
        self._now = now
        self._versions = AppendTable(
            self.spark, f"{self.folder}/entries", health.LEDGER_SCHEMA
        )

    def read(self) -> DataFrame:
        batch_id = self.last_batch_id()
        return self._versions.read([] if batch_id is None else [batch_id])

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_df = self._versions.read([batch_id - 1] if batch_id else [])
            self._versions.append(
                health.compact_ledger(previous_df.union(batch_df), self._now), batch_id
            )

        return health.build_ledger(self._table.stream()).writeStream.foreachBatch(
            process_batch
        )


class LiveMonitor:
    """Reports progress, throughput and latency, and stores the reports under ``folder``.

    Each report scans only the files written since the previous one, regardless of their
    timestamps; a small ledger summarizes the older files. Both the ledger and the throughput
    calculation resume after a restart.
    """

    SCHEMA = {
        "tick_no": "bigint",
        "report_time": "timestamp",
        "produced": "bigint",
        "persisted": "bigint",
        "sync_percent": "double",
        "new_records": "bigint",
        "records_per_second": "double",
        "avg_latency_all": "double",
        "avg_latency_recent": "double",
    }

    def __init__(self, topic: Topic, table: SampleTable, folder: str):
        self._topic = topic
        self._table = table
        self._reports = AppendTable(table.spark, f"{folder}/reports", self.SCHEMA)
        self._ledger_folder = f"{folder}/ledger"
        self._end_offsets: Callable[[], DataFrame] | None = None
        self._previous: tuple[int, int, int] | None = None

    def read(self) -> DataFrame:
        """Return all stored reports."""
        return self._reports.read()

    def tick(self, now: datetime | None = None) -> Report:
        """Compute, store and return one report. Throughput is null in the first report."""
        now = now or datetime.now(UTC)
        ledger = _IncrementalLedger(self._table, self._ledger_folder, now)
        ledger.drain()
        end_offsets = (self._end_offsets or self._topic.end_offsets)()
        metrics = health.summarise(
            end_offsets, health.compact_ledger(ledger.read(), now)
        ).first()
        report = (
            dict.fromkeys(self.SCHEMA)
            | metrics.asDict()
            | {"tick_no": 1, "report_time": now}
        )

        if previous := self._previous or self._last_stored():
            prev_tick_no, prev_persisted, prev_micros = previous
            seconds = (to_micros(now) - prev_micros) / SECOND
            report["tick_no"] = prev_tick_no + 1
            report["new_records"] = max(0, metrics.persisted - prev_persisted)
            report["records_per_second"] = (
                report["new_records"] / seconds if seconds > 0 else 0.0
            )
        self._reports.append(
            from_rows(self._table.spark, self.SCHEMA, [report]), report["tick_no"]
        )
        self._previous = report["tick_no"], metrics.persisted, to_micros(now)
        return report

    def _last_stored(self) -> tuple[int, int, int] | None:
        last_report = self._reports.read_last()
        return last_report.select(
            "tick_no", "persisted", unix_micros("report_time")
        ).first()

    @contextmanager
    def _following_topic(self) -> Iterator[None]:
        with self._topic.following_ends() as self._end_offsets:
            try:
                yield
            finally:
                self._end_offsets = None

    def watch(
        self,
        stop: threading.Event,
        on_report: Callable[[Report], None] = _log.info,
        interval_seconds: float = REPORT_SECONDS,
        retry_seconds: float = RETRY_SECONDS,
    ) -> None:
        """Report until ``stop`` is set. Failures are logged and retried after ``retry_seconds``."""
        with ExitStack() as connection:
            while True:
                next_report_at = time.monotonic() + interval_seconds
                try:
                    if self._end_offsets is None:
                        connection.enter_context(self._following_topic())
                    on_report(self.tick())
                    wait_seconds = max(0, next_report_at - time.monotonic())
                except Exception:
                    _log.exception(
                        "reading failed; retrying in %s seconds", retry_seconds
                    )
                    connection.close()
                    wait_seconds = retry_seconds
                if stop.wait(wait_seconds):
                    return

    @contextmanager
    def in_background(self) -> Iterator[None]:
        """Monitor in a background thread while the block runs, then store a final report."""
        stop = threading.Event()
        with ThreadPoolExecutor(max_workers=1) as pool:
            pool.submit(self.watch, stop)
            try:
                yield
            finally:
                stop.set()
        self.tick()

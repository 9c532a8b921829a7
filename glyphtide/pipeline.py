"""The end-to-end pipeline, with all of its state under one root directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from glyphtide.functions.pixels import is_usable
from glyphtide.learning.registry import Registry
from glyphtide.learning.trainer import Challenger, Trainer
from glyphtide.operators import recovery
from glyphtide.schemas import PRODUCTION, RECORDS_SCHEMA
from glyphtide.sources.commits import CommitLog
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import broadcast_if_small
from glyphtide.sources.topics import START_OFFSETS_SCHEMA, Topic
from glyphtide.streaming.ingest import Ingest, StartFrom
from glyphtide.streaming.job import stop_jobs_under
from glyphtide.streaming.live_monitor import LiveMonitor
from glyphtide.streaming.retraining import Retraining


@dataclass(frozen=True)
class Pipeline:
    """The sample table, model registry, monitoring reports and checkpoints for one topic.

    ``history`` points to an existing table whose rows are treated as part of the sample table,
    without being copied, until the pipeline is reset.
    """

    topic: Topic
    root: str
    ingest_kind: type[Ingest] = Ingest
    history: str | None = None

    @property
    def folder(self) -> str:
        """The active state directory: the one created by the latest reset, or else the root."""
        return self._resets.newest_folder() or self.root

    @property
    def table(self) -> SampleTable:
        """The sample table."""
        folder = self.folder
        history = self.history if folder == self.root else None
        return SampleTable(
            self.topic.spark, f"{folder}/samples", self.ingest_kind.SCHEMA, history
        )

    @property
    def registry(self) -> Registry:
        """The model registry."""
        return Registry(self.topic.spark, f"{self.folder}/registry")

    @property
    def monitor(self) -> LiveMonitor:
        """The monitor for the topic and the sample table."""
        return LiveMonitor(self.topic, self.table, f"{self.folder}/monitor")

    def ingest(
        self, start_from: StartFrom = "earliest", max_records: int | None = None
    ) -> Ingest:
        """Create the job that streams the topic into the sample table."""
        folder = f"{self.folder}/ingest"
        return self.ingest_kind(self.topic, self.table, folder, start_from, max_records)

    def bootstrap(self) -> Challenger | None:
        """Ingest all available records, train a model on them and promote it to champion."""
        self.ingest().drain()
        trainer = Trainer(self.registry, force_training=True, force_promotion=True)
        return trainer.run_round(self.table.read())

    @contextmanager
    def learning(
        self, interval_seconds: float = 0
    ) -> Iterator[tuple[StreamingQuery, StreamingQuery]]:
        """Ingest continuously while the context is open, retraining at most once per interval.

        Yields the ingest and retraining streaming queries.
        """
        retraining = Retraining(
            self.table, Trainer(self.registry), f"{self.folder}/retraining"
        )
        with self.ingest().running() as ingest_query, retraining.running(
            interval_seconds
        ) as retraining_query:
            yield ingest_query, retraining_query

    def rebuild(self) -> None:
        """Populate a new pipeline from the topic's retained records, keeping broker timestamps."""
        self._preload(lambda records: recovery.rebuild(records, self.table))

    def recover(self, source_table: SampleTable) -> None:
        """Populate a new pipeline from a table that lost its checkpoint, backfilling any gaps."""
        self._preload(
            lambda records: recovery.backfill(records, source_table.read(), self.table)
        )

    def inventory(self) -> DataFrame:
        """Return one row of summary counts for the topic, sample table and registry."""
        model = self.registry.model()
        production_versions = model.versions().filter(col("stage") == PRODUCTION)
        subqueries = {
            "produced": self.topic.end_offsets().agg(
                coalesce(F.sum("end_offset"), lit(0))
            ),
            "run_count": model.runs.agg(count("*")),
            "version_count": model.all_versions.agg(count("*")),
            "weights_count": model.weights.agg(count("*")),
            "champion_version": production_versions.agg(F.max("version_no")),
        }
        table_counts = self.table.read().agg(
            count("*").alias("persisted"), count_if(is_usable()).alias("usable_rows")
        )
        return table_counts.withColumns(
            {name: df.scalar() for name, df in subqueries.items()}
        )

    def reset(self, keep_topic: bool = False) -> None:
        """Stop the pipeline's streams and start over with no records, rows, runs or models.

        Nothing is deleted: the pipeline switches to a new directory, so a reset is safe to repeat
        and the old state can still be inspected. With ``keep_topic``, the topic is re-ingested from
        its earliest offset.
        """
        stop_jobs_under(self.topic.spark, self.root)
        if not keep_topic:
            self.topic.clear()
        self._resets.add_empty()

    @property
    def _resets(self) -> CommitLog:
        return CommitLog(self.topic.spark, f"{self.root}/resets")

    def _preload(self, load: Callable[[DataFrame], object]) -> None:
        """Call ``load`` on the records before the current end offsets, then ingest from there."""
        if self.ingest_kind is not Ingest:
            raise ValueError("only a table of all messages can be filled in one batch")
        if self.table.has_streamed_rows() or not self.table.read().isEmpty():
            raise FileExistsError(
                f"{self.table.path} is in use; reset it or choose a new root"
            )
        end_offsets = broadcast_if_small(
            self.topic.end_offsets().toDF(*START_OFFSETS_SCHEMA)
        )
        backlog = (
            self.topic.read()
            .join(end_offsets, "partition_id")
            .filter("msg_offset < start_offset")
        )
        load(backlog.select(*RECORDS_SCHEMA))
        self.ingest(start_from=end_offsets).drain()

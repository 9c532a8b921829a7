"""An index of previously seen line hashes, stored as LSM-style levels of sorted runs.

Batch n adds run n..n. Once a level has ``fan_in`` runs, they are compacted into one run at the
next level, so each batch joins against a logarithmic number of runs and each hash is rewritten a
logarithmic number of times. A run is a bucketed, sorted Parquet table, so Spark can sort-merge
join it without shuffling historical data. Runs are committed by atomic rename and are immutable.
Compacted runs are retained on disk so that any batch can be replayed.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from glyphtide.sources import files

_SCHEMA = "line_hash binary, doc_id bigint"
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)")


class Run(NamedTuple):
    """A sorted run of the hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    buckets: int


class LineRuns:
    """Manages the sorted runs under ``path``. Supports only one writer at a time.

    New runs have ``buckets`` files, defaulting to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path
        self.fan_in = fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def next_batch(self) -> int:
        """Return the number of the next batch to add."""
        return max((run.last + 1 for run in self._stored()), default=0)

    def live(self, before_batch: int) -> list[Run]:
        """Return the fewest runs covering exactly the batches below ``before_batch``, oldest first."""
        live_runs = []
        for run in sorted(self._stored(), key=lambda run: (run.first, -run.last)):
            if run.last < before_batch and (
                not live_runs or run.first > live_runs[-1].last
            ):
                live_runs.append(run)
        return live_runs

    def add(self, hashes: DataFrame, batch: int) -> DataFrame:
        """Store and return the rows of ``hashes`` not seen in any earlier batch.

        ``hashes`` has one row per ``line_hash``, with the ``doc_id`` containing the line. This is
        idempotent: adding the same batch number again returns the original result.
        """
        if batch > self.next_batch():
            raise ValueError(
                f"batch {self.next_batch()} must be added before batch {batch}"
            )
        batch_run = next(
            (run for run in self._stored() if run.first == run.last == batch), None
        )
        if batch_run is None:
            unseen = hashes.select("line_hash", "doc_id")
            for run in self.live(batch):
                unseen = unseen.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            batch_run = self._write(unseen, batch, batch)
        self._compact(batch + 1)
        return self._read(batch_run)

    def read(self, runs: Sequence[Run]) -> DataFrame:
        """Read the hashes from one or more runs, each with the ``doc_id`` that retains the line."""
        return reduce(DataFrame.unionByName, map(self._read, runs))

    def _compact(self, n_batches: int) -> None:
        """Merge the latest runs into one at the highest level completed by ``n_batches``."""
        span = 1
        while n_batches % (span * self.fan_in) == 0:
            span *= self.fan_in
        runs_to_merge = [
            run for run in self.live(n_batches) if run.first >= n_batches - span
        ]
        if len(runs_to_merge) > 1:
            self._write(
                self.read(runs_to_merge), runs_to_merge[0].first, runs_to_merge[-1].last
            )

    def _stored(self) -> list[Run]:
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, files.child_names(self.spark, self.path)
        )
        return [Run(*map(int, match.groups())) for match in matches if match]

    def _folder(self, run: Run) -> str:
        return f"{self.path}/batches-{run.first}-{run.last}-buckets-{run.buckets}"

    def _write(self, hashes: DataFrame, first: int, last: int) -> Run:
        run = Run(first, last, self.buckets)
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        writer = hashes.repartition(run.buckets, "line_hash").write.format("parquet")
        with self._table_name() as name:
            writer.bucketBy(run.buckets, "line_hash").sortBy("line_hash").saveAsTable(
                name, path=staging_path
            )
        if not files.move_folder(self.spark, staging_path, self._folder(run)):
            raise RuntimeError(f"{self._folder(run)} was written by someone else")
        return run

    def _read(self, run: Run) -> DataFrame:
        location = self._folder(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

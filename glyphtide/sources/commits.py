"""Parquet tables with atomic, numbered commits.

Each commit is written to a hidden staging directory and then renamed to ``commit=<number>``, so
readers never see partial writes. Like Structured Streaming checkpoints, this requires an atomic
rename. Streams use the micro-batch ID as the commit number, which makes retries idempotent.
Nothing is ever overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from glyphtide.schemas import Schema, to_ddl
from glyphtide.sources import files
from glyphtide.sources.parquet import from_rows

_COMMIT_PREFIX = "commit="


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write has no effect and is safe to retry."""


class CommitLog:
    """A log of numbered commit directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def numbers(self, before: int | None = None) -> list[int]:
        """Return completed commit numbers in ascending order, optionally only those below ``before``."""
        names = files.child_names(self.spark, self.path)
        commits = [
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        ]
        return sorted(
            commit_no for commit_no in commits if before is None or commit_no < before
        )

    def folder(self, commit_no: int) -> str:
        """Return the directory path for a commit."""
        return f"{self.path}/{_COMMIT_PREFIX}{commit_no:010d}"

    def commit(
        self, write_fn: Callable[[str, int], None], commit_no: int | None = None
    ) -> None:
        """Call ``write_fn(staging_dir, commit_no)``, then publish the staging directory atomically.

        ``commit_no`` defaults to the next available number. An explicit number that already exists
        is treated as a retry, and the original commit is kept. ``write_fn`` still runs on a retry,
        because a stateful stream only saves its state if each micro-batch is fully evaluated.
        """
        is_idempotent = commit_no is not None
        if commit_no is None:
            commit_no = max(self.numbers(), default=-1) + 1
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        write_fn(staging_dir, commit_no)
        if (
            not files.move_folder(self.spark, staging_dir, self.folder(commit_no))
            and not is_idempotent
        ):
            raise ConcurrentWriteError(
                f"{self.folder(commit_no)} was written by someone else"
            )

    def add_empty(self) -> None:
        """Create an empty commit."""
        self.commit(lambda staging_dir, _: files.make_folder(self.spark, staging_dir))

    def newest_folder(self) -> str | None:
        """Return the latest commit's directory, or None if there are no commits."""
        return next(map(self.folder, reversed(self.numbers())), None)


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.schema = schema
        self.log = CommitLog(spark, path)

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.schema.items()
        ]
        return df.selectExpr(*casts)

    def _write(self, df: DataFrame, commit_no: int | None) -> None:
        self.log.commit(
            lambda staging_dir, _: self._conform(df).write.parquet(staging_dir),
            commit_no,
        )

    def _read(self, commits: Sequence[int], schema: Schema) -> DataFrame:
        if not commits:
            return from_rows(self.spark, schema, [])
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self.log.folder, commits)
        )


class AppendTable(_CommittedTable):
    """An append-only table in which each commit adds rows."""

    def append(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Append ``df`` atomically."""
        self._write(df, commit_no)

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, or all commits by default."""
        return self._read(
            self.log.numbers() if commits is None else commits, self.schema
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest commit, or the latest one preceding ``before``."""
        return self.read(self.log.numbers(before)[-1:])


class SnapshotTable(_CommittedTable):
    """A table in which each commit is a full snapshot."""

    def replace(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Atomically replace the table contents with ``df``."""
        self._write(df, commit_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one preceding commit ``before``."""
        return self._read(self.log.numbers(before)[-1:], self.schema)


class UpsertTable(_CommittedTable):
    """A merge-on-read table with one row per key and last-write-wins semantics.

    Each commit stores only the changed rows. To bound the merge cost, the first commit in each
    interval of ``FOLD_EVERY`` commit numbers is compacted into a full snapshot, so readers never
    scan earlier commits.
    """

    FOLD_EVERY = 32
    _COMMIT_NO = "commit_no"

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def upsert(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Upsert ``df`` atomically. Keys must be unique within ``df``."""

        def write_changes(staging_dir: str, assigned_no: int) -> None:
            changes_df = self._conform(df).withColumn(
                self._COMMIT_NO, lit(assigned_no).cast("long")
            )
            prior_commits = self._live_commits(before=assigned_no)
            if (
                prior_commits
                and prior_commits[0] // self.FOLD_EVERY < assigned_no // self.FOLD_EVERY
            ):
                changes_df = self._latest_per_key(
                    self._writes(prior_commits).unionByName(changes_df)
                )
            changes_df.write.parquet(staging_dir)

        self.log.commit(write_changes, commit_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally using only commits preceding ``before``."""
        commits = self._live_commits(before)
        changes_df = self._writes(commits)
        return (
            self._latest_per_key(changes_df) if len(commits) > 1 else changes_df
        ).drop(self._COMMIT_NO)

    def written_by(self, commit_no: int) -> DataFrame:
        """Return the rows inserted or updated by the given commit."""
        return (
            self._writes([commit_no])
            .filter(col(self._COMMIT_NO) == commit_no)
            .drop(self._COMMIT_NO)
        )

    def _live_commits(self, before: int | None) -> list[int]:
        commits = self.log.numbers(before)
        latest_interval = max(commits, default=0) // self.FOLD_EVERY
        return [
            commit_no
            for commit_no in commits
            if commit_no // self.FOLD_EVERY == latest_interval
        ]

    def _writes(self, commits: Sequence[int]) -> DataFrame:
        return self._read(commits, {**self.schema, self._COMMIT_NO: "bigint"})

    def _latest_per_key(self, changes_df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self.keys).orderBy(desc(self._COMMIT_NO))
        ranked_df = changes_df.withColumn("recency", row_number().over(recency_window))
        return ranked_df.filter("recency = 1").drop("recency")

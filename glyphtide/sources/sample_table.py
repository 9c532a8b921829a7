"""The sample table, which stores one row per ingested message."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.times import ingest_date, instant, utc_date
from glyphtide.schemas import INGEST_DATE, INGESTED_SAMPLES_SCHEMA, Schema, to_ddl
from glyphtide.sources import files
from glyphtide.sources.commits import AppendTable, CommitLog
from glyphtide.sources.parquet import (
    from_tuples,
    read_files,
    read_or_empty,
    stream_files,
)

# Alongside its data, each rewrite stores a manifest of the ingested files it supersedes.
_COVERED_FILES_SCHEMA = {"file": "string"}
_COVERED_FOLDER = "_covered/files"
# Each rewrite also stores a marker directory named after the latest full-table replacement, if any.
_BASE_FOLDER = "_base"


@dataclass(frozen=True)
class SampleTable:
    """A Parquet table that ingestion appends to and maintenance jobs rewrite.

    Ingested files are stored directly under ``path``, partitioned by UTC ingest date. Any other
    Parquet file or directory with the same columns can also be read. A rewrite never modifies
    these files; it commits new files with a manifest of the ones they supersede. Readers union the
    rewritten files with all remaining ingested files, regardless of timestamp, so ingestion can
    continue during compaction.

    ``history`` is the path of an older, finalized table that this one extends. It is read in place.
    """

    spark: SparkSession
    path: str
    schema: Schema = field(default_factory=INGESTED_SAMPLES_SCHEMA.copy)
    history: str | None = None

    def exists(self) -> bool:
        """Return whether the table path exists or a history table is configured."""
        return self.history is not None or files.exists(self.spark, self.path)

    def has_streamed_rows(self) -> bool:
        """Return whether a stream has committed a micro-batch to this table."""
        entries = files.child_names(self.spark, f"{self.path}/_spark_metadata")
        return any(name[0].isdigit() for name in entries) or bool(
            self._appends.log.numbers()
        )

    def read(self) -> DataFrame:
        """Read all committed rows, or return an empty DataFrame if the table doesn't exist.

        The result includes ``ingest_date`` to allow partition pruning.
        """
        commits = self._rewrite_numbers()
        base = self._base(commits)
        if commits:
            paths = [
                self._rewrites.folder(commit_no)
                for commit_no in commits
                if commit_no >= (base or 0)
            ]
            reader = self.spark.read.option("basePath", self._rewrites.path)
            rewritten_df = self._dated(
                reader.schema(to_ddl(self.schema)).parquet(*paths)
            )
            df = rewritten_df.union(self._read_files(self._uncovered_files(commits)))
        else:
            df = self._dated(read_or_empty(self.spark, self.path, self.schema))
        if self.history is not None and base is None:
            df = self.older().read().union(df)
        return df

    def older(self) -> "SampleTable":
        """Return the table at ``history``."""
        table = SampleTable(self.spark, self.history, self.schema)
        if not table.exists():
            raise FileNotFoundError(f"there is no stored table at {self.history}")
        return table

    def edition(self) -> int:
        """Return a version number that changes on each full replacement. Each version is append-only."""
        base = self._base(self._rewrite_numbers())
        return 0 if base is None else base + 1

    def stream(self) -> DataFrame:
        """Stream every row once: first the rows from ``read``, then each newly committed micro-batch.

        Compaction does not affect the stream. Its checkpoint is valid only for the current ``edition``.
        """
        commits = self._rewrite_numbers()
        base = self._base(commits)
        df = stream_files(self.spark, self.path, self.schema)
        if base is not None:
            superseded_files_df = self._covered(
                [commit_no for commit_no in commits if commit_no <= base]
            )
            with_file_df = df.withColumn(
                "file", files.relative_input_file(self.spark, self.path)
            )
            appended_df = with_file_df.join(
                superseded_files_df, "file", "left_anti"
            ).select(*self.schema)
            return stream_files(
                self.spark, self._rewrites.folder(base), self.schema
            ).union(appended_df)
        return df if self.history is None else self.older().stream().union(df)

    def sink(self, samples: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends with exactly-once semantics.

        Spark's file sink records each completed micro-batch's files in a metadata log. Readers use
        that log, so files from incomplete writes are never visible.
        """
        writer = samples.select(*self.schema, ingest_date()).writeStream.outputMode(
            "append"
        )
        return (
            writer.format("parquet").partitionBy(INGEST_DATE).option("path", self.path)
        )

    def append(self, samples: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once, for ingestion jobs that write to multiple sinks.

        Write to a table through either this method or ``sink``, never both.
        """
        self._appends.append(samples, batch_id)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table contents with ``df``. Ingestion must be stopped first."""

        def write_snapshot(staging_dir: str, commit_no: int) -> None:
            self._write(
                df,
                staging_dir,
                self._uncovered_files(self._rewrite_numbers()),
                base=commit_no,
            )

        self._rewrites.commit(write_snapshot)

    def rearrange_ingested(
        self,
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame, DataFrame], None],
    ) -> None:
        """Atomically replace the rows ingested since the last rewrite with ``transform(original_df)``.

        ``validate(original_df, rewritten_df)`` runs on the staged files before they become visible
        and can raise to abort the commit. A rejected or interrupted rewrite leaves the table unchanged.
        """

        def write_and_validate(staging_dir: str, _: int) -> None:
            commits = self._rewrite_numbers()
            input_files = self._uncovered_files(commits)
            original_df = self._read_files(input_files)
            self._write(
                transform(original_df), staging_dir, input_files, self._base(commits)
            )
            validate(original_df, read_or_empty(self.spark, staging_dir, self.schema))

        self._rewrites.commit(write_and_validate)

    @property
    def _appends(self) -> AppendTable:
        return AppendTable(self.spark, self.path, self.schema)

    @property
    def _rewrites(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_rewrites")

    def _rewrite_numbers(self) -> list[int]:
        return [] if files.is_file(self.spark, self.path) else self._rewrites.numbers()

    def _write(
        self,
        df: DataFrame,
        staging_dir: str,
        superseded_files: set[str],
        base: int | None,
    ) -> None:
        df.select(*self.schema, ingest_date()).write.partitionBy(INGEST_DATE).parquet(
            staging_dir
        )
        manifest_df = from_tuples(
            self.spark, _COVERED_FILES_SCHEMA, [(name,) for name in superseded_files]
        )
        manifest_df.coalesce(1).write.parquet(f"{staging_dir}/{_COVERED_FOLDER}")
        if base is not None:
            files.make_folder(self.spark, f"{staging_dir}/{_BASE_FOLDER}/{base}")

    def _base(self, commits: Sequence[int]) -> int | None:
        if not commits:
            return None
        latest_dir = self._rewrites.folder(commits[-1])
        markers = files.child_names(self.spark, f"{latest_dir}/{_BASE_FOLDER}")
        return int(markers[0]) if markers else None

    def _covered(self, commits: Sequence[int]) -> DataFrame:
        manifest_paths = [
            f"{self._rewrites.folder(commit_no)}/{_COVERED_FOLDER}"
            for commit_no in commits
        ]
        return self.spark.read.schema(to_ddl(_COVERED_FILES_SCHEMA)).parquet(
            *manifest_paths
        )

    def _uncovered_files(self, commits: Sequence[int]) -> set[str]:
        ingested_files = files.list_input_files(
            read_or_empty(self.spark, self.path, self.schema), self.path
        )
        if ingested_files and commits:
            ingested_files.difference_update(
                self._covered(commits).toArrow()["file"].to_pylist()
            )
        return ingested_files

    def _read_files(self, relative_paths: set[str]) -> DataFrame:
        return self._dated(
            read_files(self.spark, self.path, relative_paths, self.schema)
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        date_col = col(INGEST_DATE) if INGEST_DATE in df.columns else ingest_date()
        return df.select(*self.schema, date_col)


def filter_ingested_after(samples: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows ingested strictly after ``watermark``, pruning older partitions and row groups."""
    if INGEST_DATE in samples.columns:
        samples = samples.filter(col(INGEST_DATE) >= utc_date(instant(watermark)))
    return samples.filter(col("ingest_timestamp") > instant(watermark))

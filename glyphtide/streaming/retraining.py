"""Automatic retraining triggered by newly ingested rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.times import from_micros, to_micros
from glyphtide.learning.examples import EXAMPLES_SCHEMA, to_examples
from glyphtide.learning.trainer import EncodedRows, Trainer
from glyphtide.operators.incremental import get_usable_rows_since
from glyphtide.sources.commits import AppendTable, SnapshotTable
from glyphtide.sources.parquet import from_tuples
from glyphtide.sources.sample_table import SampleTable, filter_ingested_after
from glyphtide.streaming.job import StreamJob

_TIMESTAMPED_EXAMPLES_SCHEMA = EXAMPLES_SCHEMA | {"ingest_timestamp": "timestamp"}
_WATERMARK_SCHEMA = {"micros": "bigint"}


class Retraining(StreamJob):
    """Runs a training round whenever the number of new usable rows reaches the trainer's minimum.

    New rows are counted from the latest version's watermark, whether or not it was promoted.
    Using the champion's watermark would retrain on every micro-batch once a challenger is rejected.

    Each stored row is read and encoded once. Rounds that follow a rejected challenger reuse the
    same rows, but read them from the encoded examples, which are an eighth of the size.
    """

    def __init__(self, table: SampleTable, trainer: Trainer, folder: str):
        super().__init__(table.spark, f"{folder}/edition-{table.edition()}")
        self._table = table
        self._trainer = trainer

    def read(self) -> DataFrame:
        """Return the model's versions with the metrics of their training runs."""
        return self._trainer.registry.model(self._trainer.model_name).lineage()

    def _writer(self) -> DataStreamWriter:
        watermark = self._first_watermark()
        examples_table = AppendTable(
            self.spark, f"{self.folder}/examples", _TIMESTAMPED_EXAMPLES_SCHEMA
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            examples_table.append(batch_df, batch_id)
            self._retrain_if_due(EncodedRows(examples_table.read(), watermark))

        new_examples = to_examples(
            get_usable_rows_since(self._table.stream(), watermark), "ingest_timestamp"
        )
        return new_examples.writeStream.foreachBatch(process_batch)

    def _first_watermark(self) -> datetime:
        """Return the champion's watermark as of the job's first run. Older rows are never encoded."""
        watermark_table = SnapshotTable(
            self.spark, f"{self.folder}/first_watermark", _WATERMARK_SCHEMA
        )
        if not watermark_table.log.numbers():
            start = self._trainer.registry.model(
                self._trainer.model_name
            ).starting_point()
            watermark_table.replace(
                from_tuples(
                    self.spark, _WATERMARK_SCHEMA, [(to_micros(start.resume_from),)]
                )
            )
        return from_micros(watermark_table.read().first().micros)

    def _retrain_if_due(self, encoded: EncodedRows) -> None:
        """Retrain if enough rows are new. Uses only stored state, so batch replays are safe."""
        latest_watermark = unix_micros(max_by("last_timestamp", "version_no"))
        (trained_until,) = self.read().agg(latest_watermark).first()
        new_examples = filter_ingested_after(
            encoded.examples, from_micros(trained_until or 0)
        )
        min_rows = self._trainer.rows_needed
        # Stop counting at the threshold; the trainer still uses all new rows.
        if new_examples.limit(min_rows).count() == min_rows:
            self._trainer.run_round(self._table.read(), encoded)

"""Online learning: evaluate on each hour's rows first, then train on them."""

from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.functions.draws import DEFAULT_SEED
from glyphtide.functions.numeric import floor_to
from glyphtide.functions.pixels import is_usable
from glyphtide.functions.times import HOUR, from_micros
from glyphtide.learning import shards, training
from glyphtide.learning.examples import EXAMPLES_SCHEMA, to_examples
from glyphtide.learning.network import Adam
from glyphtide.sources.commits import AppendTable
from glyphtide.sources.parquet import from_rows, from_tuples
from glyphtide.sources.scratch import cached
from glyphtide.streaming.job import StreamJob

_HOURS_PER_COMMIT = 24


def to_learn_from(samples: DataFrame) -> DataFrame:
    """Convert the usable rows of a batch or streaming DataFrame to ``OnlineLearner`` input."""
    return to_examples(samples.filter(is_usable()), "ingest_timestamp")


class OnlineLearner(StreamJob):
    """Trains a copy of the ``frozen`` network for one epoch on each ingest hour's usable rows.

    ``examples`` must come from ``to_learn_from``, in ingest order. Rows of the latest hour are
    buffered in a table until a row from a later hour arrives, so results don't depend on
    micro-batch boundaries. Each hour's result includes the optimizer state, and a backlog is
    committed a day at a time. A restart resumes from the last committed hour, even in the middle
    of a micro-batch.
    """

    SCHEMA = {
        "hour_start": "timestamp",
        "row_count": "bigint",
        "frozen_accuracy": "double",
        "online_accuracy": "double",
        "weights": "array<double>",
    }
    _RESUME = {"hour": "bigint", "batch_id": "bigint", "state": "array<double>"}
    _WAITING = EXAMPLES_SCHEMA | {"hour": "bigint"}

    def __init__(self, examples: DataFrame, frozen: np.ndarray, folder: str):
        super().__init__(examples.sparkSession, folder)
        self._rows = examples
        self._frozen = frozen
        self._hours = AppendTable(
            self.spark, f"{folder}/hours", self.SCHEMA | self._RESUME
        )
        self._waiting = AppendTable(self.spark, f"{folder}/waiting", self._WAITING)

    def read(self) -> DataFrame:
        return self._hours.read().select(*self.SCHEMA)

    def close(self) -> None:
        """Finalize the latest hour and train on it. Call this only after the job has stopped."""
        for batch_id in self._waiting.log.numbers()[-1:]:
            self._advance(
                from_rows(self.spark, self._WAITING, []), batch_id, is_final=True
            )

    def _writer(self) -> DataStreamWriter:
        hour = floor_to(unix_micros("ingest_timestamp"), HOUR)
        examples = self._rows.withColumn("hour", hour).select(*self._WAITING)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._advance(batch_df, batch_id)

        return examples.writeStream.foreachBatch(process_batch)

    def _advance(
        self, batch_df: DataFrame, batch_id: int, is_final: bool = False
    ) -> None:
        checkpoint = (
            self._hours.read_last().select(*self._RESUME).orderBy(desc("hour")).first()
        )
        # Rows buffered before the last micro-batch to complete an hour have already been trained on.
        buffered_ids = self._waiting.log.numbers(before=None if is_final else batch_id)
        pending_ids = [
            i for i in buffered_ids if checkpoint is None or i >= checkpoint.batch_id
        ]
        examples = batch_df.union(self._waiting.read(pending_ids))
        state = Adam.starting_at(self._frozen)
        if checkpoint is not None:
            examples = examples.filter(col("hour") > checkpoint.hour)
            state = Adam.from_vector(np.array(checkpoint.state))

        counts_by_hour = dict(sorted(examples.groupBy("hour").count().collect()))
        if counts_by_hour and not is_final:
            open_hour, _ = counts_by_hour.popitem()
            self._waiting.append(batch_df.filter(col("hour") == open_hour), batch_id)
        if counts_by_hour:
            with shards.dealt_apart(examples, "hour", counts_by_hour) as shards_by_hour:
                for chunk in batched(shards_by_hour.items(), _HOURS_PER_COMMIT):
                    state = self._learn(dict(chunk), state, batch_id)

    def _learn(
        self, shards_by_hour: dict[int, shards.Shards], state: Adam, batch_id: int
    ) -> Adam:
        """Evaluate and train on each hour in one pass, then commit and return the new state."""
        results = []
        for hour, hour_shards in shards_by_hour.items():
            score_sums, state_sum = hour_shards.sum(
                training.make_scoring_fn([self._frozen, state.weights], held_out=False),
                training.make_local_epoch_fn(state, DEFAULT_SEED),
            )
            frozen_score, online_score = training.Score.from_sum(score_sums)
            state = training.average_state(state_sum)
            metrics = (
                from_micros(hour),
                frozen_score.rows,
                frozen_score.accuracy,
                online_score.accuracy,
            )
            results.append((*metrics, state.weights, hour, batch_id, state.to_vector()))
        self._hours.append(
            from_tuples(self.spark, self._hours.schema, results).coalesce(1)
        )
        return state

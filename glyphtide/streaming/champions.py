"""Track each model's champion version from a stream of stage changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.operators import stages
from glyphtide.schemas import PRODUCTION, VERSION_KEY
from glyphtide.sources.commits import UpsertTable
from glyphtide.streaming.job import StreamJob


class CurrentChampions(StreamJob):
    """Tracks each model's highest Production version as ``changes`` are applied to ``versions``.

    State holds the latest change per version. It is a max aggregate, so out-of-order and duplicate
    events don't affect the result. Each micro-batch upserts only the affected models.
    """

    SCHEMA = {
        "model_name": "string",
        "champion_version": "bigint",
        "production_count": "bigint",
    }
    _OVERRIDES = {"model_name": "string", "version_no": "bigint", "new_stage": "string"}

    def __init__(self, changes: DataFrame, versions: DataFrame, folder: str):
        super().__init__(changes.sparkSession, folder)
        self._changes = changes
        self._versions = versions
        self._overrides = UpsertTable(
            self.spark, f"{folder}/stages", self._OVERRIDES, VERSION_KEY
        )
        self._table = UpsertTable(
            self.spark, f"{folder}/champions", self.SCHEMA, ["model_name"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        # Commit 0 holds the initial champions, so micro-batch commits start at 1.
        if not self._table.log.numbers():
            self._table.upsert(_aggregate_champions(self._versions), 0)
        latest_changes = (
            stages.filter_valid_changes(self._changes)
            .groupBy(*VERSION_KEY)
            .agg(stages.latest_change()["stage"].alias("new_stage"))
        )
        return latest_changes.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, latest_changes: DataFrame, batch_id: int) -> None:
        self._overrides.upsert(latest_changes, batch_id)
        affected_models = (
            self._overrides.written_by(batch_id).select("model_name").distinct()
        )
        joined_df = self._versions.join(self._overrides.read(), VERSION_KEY, "left")
        champions = _aggregate_champions(
            joined_df.withColumn("stage", coalesce("new_stage", "stage"))
        )
        self._table.upsert(
            champions.join(affected_models, "model_name", "left_semi"), batch_id + 1
        )


def _aggregate_champions(versions: DataFrame) -> DataFrame:
    production_version = when(col("stage") == PRODUCTION, col("version_no"))
    return versions.groupBy("model_name").agg(
        F.max(production_version).alias("champion_version"),
        count(production_version).alias("production_count"),
    )

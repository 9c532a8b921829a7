"""Streaming classification of incoming messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from glyphtide.learning import scoring
from glyphtide.learning.models import ModelVersion
from glyphtide.operators.messages import parse_records
from glyphtide.schemas import PIXEL_COLUMNS, RECORD_POSITION_SCHEMA
from glyphtide.sources.parquet import read_or_empty
from glyphtide.streaming.job import StreamJob


class MessagePredictions(StreamJob):
    """Appends one row per record with the prediction from ``version``, or null for an invalid image.

    To serve a new champion model, restart the job with that version and the same folder.
    """

    SCHEMA = RECORD_POSITION_SCHEMA | {
        "version_no": "bigint",
        "label": "int",
        "prediction": "int",
        "correct": "boolean",
    }

    def __init__(self, records: DataFrame, version: ModelVersion, folder: str):
        super().__init__(records.sparkSession, folder)
        self._records = records
        self._version = version
        self._path = f"{folder}/predictions"

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self._path, self.SCHEMA)

    def _writer(self) -> DataStreamWriter:
        messages = parse_records(self._records, fields=[*PIXEL_COLUMNS, "label"])
        version_no = lit(self._version.version_no).cast("bigint").alias("version_no")
        predictions = scoring.predict(
            messages,
            [*RECORD_POSITION_SCHEMA, version_no, "label"],
            prediction=self._version.weights,
        )
        evaluated_df = predictions.withColumn(
            "correct", col("prediction") == col("label")
        )
        return evaluated_df.writeStream.format("parquet").option("path", self._path)
